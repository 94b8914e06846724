"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union ``dfs`` by name, keeping duplicates. ``fill_missing`` sets missing columns to null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return reduce(lambda acc, name: acc.where(col(name).isNotNull()), columns, df)


def count_rows_per_frame(dfs: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return one row per DataFrame, with its name in ``name_column`` and its ``row_count``."""
    return union_all(
        df.agg(lit(name).alias(name_column), count("*").alias("row_count"))
        for name, df in dfs.items()
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``null_count`` and ``row_count`` for every column, in one pass."""
    null_counts = [count_if(col(name).isNull()).alias(name) for name in df.columns]
    return (
        df.agg(count("*").alias("row_count"), *null_counts)
        .unpivot("row_count", df.columns, "column_name", "null_count")
        .select("column_name", "null_count", "row_count")
    )
