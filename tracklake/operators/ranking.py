"""Top-k selection and global ranking without moving a whole table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    spark_partition_id,
)

from tracklake.operators.joins import lookup_join
from tracklake.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, order: Order, k: int, rank_column: str) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Only those rows move to a single partition."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, rank_column: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in ``rank_column``.

    Spark also applies the rank filter before the shuffle, so each task shuffles at most ``k`` rows
    per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= k)


def number_rows(df: DataFrame, order: Order, output_column: str) -> DataFrame:
    """Add a global, 1-based row number in ``order`` as the bigint ``output_column``.

    A distributed sort numbers the rows within each range partition. The result is materialized so
    that task retries cannot change the numbers. Each partition is then offset by the row count of
    the preceding partitions. The offset table has one row per shuffle partition.
    """
    sorted_rows = materialize(
        df.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("size").over(Window.orderBy("_range"))
    offsets = (
        sorted_rows.groupBy("_range")
        .agg(count("*").alias("size"), F.max("_serial").alias("last_serial"))
        .select("_range", (cumulative_count - col("last_serial")).alias("_shift"))
    )
    return sorted_rows.join(broadcast(offsets), "_range").select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_column)
    )


def rank_descending(df: DataFrame, measure: str, rank_column: str) -> DataFrame:
    """Rank rows by descending ``measure``. Ties share a rank, and nulls get a null rank."""
    numbered = number_rows(
        df, [desc_nulls_last(measure), F.hash(*df.columns)], rank_column
    )
    ranks = numbered.groupBy(measure).agg(F.min(rank_column).alias(rank_column))
    return lookup_join(numbered.drop(rank_column), ranks, measure, how="left").select(
        *df.columns, rank_column
    )
