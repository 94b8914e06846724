"""Merge ordered observations into consecutive runs (gaps and islands)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def merge_runs(
    segments: DataFrame,
    keys: Sequence[str],
    start: str,
    block: Column,
    continues: Callable[[WindowSpec], Column],
    totals: Sequence[Column],
    number: str,
) -> DataFrame:
    """Merge each key's adjacent segments into runs, numbered from 1 in the ``number`` column.

    Segments are ordered by ``start``. ``continues`` takes that window and returns whether a segment
    extends the previous one. ``totals`` aggregate several segments into one with the same columns.

    Segments are merged within each ``block``, a contiguous range of ``start``, then across blocks.
    This spreads a skewed key over its blocks, so only its pre-merged runs reach a single task.
    """
    segments = segments.withColumn("_block", block)
    for partition_keys in ([*keys, "_block"], list(keys)):
        window = Window.partitionBy(*partition_keys).orderBy(start)
        segments = (
            segments.withColumn("_begins", when(continues(window), 0).otherwise(1))
            .withColumn(number, F.sum("_begins").over(window).cast("int"))
            .groupBy(*partition_keys, number)
            .agg(*totals)
        )
    return segments
