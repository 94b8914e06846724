"""Approximate aggregates. Each scans the song table once and shuffles bounded sketches, not IDs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    inline_outer,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from tracklake.functions.dates import week_start
from tracklake.operators.frames import drop_null_rows
from tracklake.schemas import ENTITIES

PERCENTILES = (5, 25, 50, 75, 95, 99)

# 2**14 registers give a standard error of 0.8%. Low-cardinality sketches stay small and exact.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# The count error of a frequent-items sketch is below 4 * total rows / tracked items.
_SKETCH_CAPACITY_FACTOR = 20
# Task sketches are merged in this many groups first, so no single task receives them all.
_MERGE_GROUPS = 256


def estimate_daily_reach(song: DataFrame) -> DataFrame:
    """Estimate distinct songs, albums and artists per day and over a trailing 7-day window."""
    summaries = [
        struct(
            lit(entity.table).alias("entity"),
            count(entity.id_column).alias("row_count"),
            _distinct_sketch(entity.id_column).alias("sketch"),
        )
        for entity in ENTITIES
    ]
    daily_sketches = (
        song.groupBy(to_date("snapshot_at").alias("snapshot_date"))
        .agg(array(*summaries).alias("summaries"))
        .select("snapshot_date", inline_outer("summaries"))
    )
    window_7d = (
        Window.partitionBy("entity")
        .orderBy(unix_date("snapshot_date"))
        .rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "snapshot_date",
        "entity",
        "row_count",
        hll_sketch_estimate("sketch").alias("distinct_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window_7d)).alias(
            "distinct_7d"
        ),
    )


def artist_contributions(song: DataFrame) -> DataFrame:
    """Return each artist's exact row count and approximate distinct song and snapshot counts."""
    return (
        drop_null_rows(song, "artist_id")
        .groupBy("artist_id")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_estimate(_distinct_sketch("song_id")).alias("song_count"),
            hll_sketch_estimate(_distinct_sketch("snapshot_id")).alias(
                "snapshot_count"
            ),
        )
    )


def estimate_track_quantiles(
    song: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate weekly percentiles of song duration and popularity."""
    metric_values = song.withColumn(
        "week_start", week_start(col("snapshot_at"))
    ).unpivot("week_start", ["duration_ms", "popularity"], "metric", "value")
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        drop_null_rows(metric_values, "value")
        .groupBy("week_start", "metric")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", explode(estimates).alias("percentile", "estimate"))
        .select("week_start", "metric", "percentile", "value_count", "estimate")
    )


def find_frequent_artists(song: DataFrame, share: float = 0.005) -> DataFrame:
    """Return all artists with at least ``share`` of the rows, and none with under half of that.

    The threshold is midway between the two bounds, so its margin to each exceeds the sketch error.
    """
    threshold = 0.75 * share
    top_k = math.ceil(1 / threshold)
    max_items_tracked = top_k * _SKETCH_CAPACITY_FACTOR
    return (
        drop_null_rows(song, "artist_id")
        .select(
            "artist_id", pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("group")
        )
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(artist_id, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .select(inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_rows")
        .toDF("artist_id", "row_estimate", "total_rows")
        .where(col("row_estimate") >= threshold * col("total_rows"))
    )


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch, hashing values first because the sketch would skip empty strings."""
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, _REGISTER_BITS)
