"""Entry points for the artist network analyses, which read the playlist fetches in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.plans.network import credits
from tracklake.sources.tables import Tables


def artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every credited artist's tracks, including guest and compilation credits."""
    return credits.artist_credits(Tables(spark, data_dir).playlist_fetches)


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into connected components based on shared track credits."""
    graph = credits.build_credit_graph(Tables(spark, data_dir).playlist_fetches)
    return credits.find_collaboration_groups(graph)


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank centrality in the graph of shared track credits."""
    graph = credits.build_credit_graph(Tables(spark, data_dir).playlist_fetches)
    return credits.compute_artist_influence(graph)
