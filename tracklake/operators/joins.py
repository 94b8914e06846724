"""Join helpers that limit fan-out and handle skew on tables with duplicate keys.

The warehouse holds about one row per id and snapshot, so a plain join on ids grows quadratically
or cubically with the history. Jobs first deduplicate each side, keeping the row count as a weight
where duplicates matter, and then join with :func:`lookup_join`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

# Products of duplicate counts overflow 64 bits long before table row counts do.
WEIGHT = "decimal(38,0)"

_BLOCK_SIZE = 64

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Hash table overhead per row, excluding the row's values.
_ROW_OVERHEAD_BYTES = 48


def count_occurrences(
    rows: DataFrame, columns: Sequence[str], name: str = "copies"
) -> DataFrame:
    """Return the distinct combinations of ``columns``, with their row counts as ``name``."""
    return rows.groupBy(*columns).agg(count("*").alias(name))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to ``lookup``, which has few rows per key.

    Adaptive query execution (AQE) broadcasts ``lookup`` if it is small at runtime, and otherwise
    splits skewed partitions of ``rows`` across tasks. Splitting requires both sides to be read
    directly from a shuffle, which is not the case when ``lookup`` was just grouped by the join key
    or the result is grouped by it next. Also joining on the key's hash forces dedicated shuffles.
    """
    key_hash = F.hash(*[col(key).cast("string") for key in keys])
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized or cached ``table`` if it is small enough.

    AQE would also detect this, but only after the other side's shuffle has started, which is
    expensive when that side holds whole documents.
    """
    return broadcast(table) if fits_broadcast(table) else table


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized or cached ``table`` is small enough to broadcast."""
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= MAX_BROADCAST_BYTES


def block_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, where output far exceeds input.

    AQE sizes tasks by their input, so it would assign such a key to a single task. Instead, each
    key's rows in ``other`` are salted into blocks, ``rows`` is replicated once per block, and the
    blocks are distributed over all partitions.
    """
    block_counts = other.groupBy(*keys).agg(
        ceil(count("*") / _BLOCK_SIZE).alias("_blocks")
    )
    assigned_block = pmod(xxhash64(*other.columns), "_blocks")
    all_blocks = explode(sequence(lit(0), col("_blocks") - 1))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        lookup_join(side, block_counts, *keys)
        .withColumn("_block", block)
        .repartition(num_partitions, *keys, "_block")
        for side, block in ((rows, all_blocks), (other, assigned_block))
    )
    return left.join(right, [*keys, "_block"]).drop("_blocks", "_block")


def weighted_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join two deduplicated DataFrames and multiply their ``copies`` weights."""
    joined = lookup_join(
        rows, lookup.withColumnRenamed("copies", "_detail_copies"), key
    )
    weight = col("copies").cast(WEIGHT) * col("_detail_copies")
    columns = rows.drop("copies").columns + lookup.drop(key, "copies").columns
    return joined.select(*columns, weight.alias("copies"))


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``keys`` do not occur in ``other``, treating nulls as equal."""
    other_keys = other.select(*[col(key).alias(f"_known_{key}") for key in keys])
    join_conditions = [col(key).eqNullSafe(col(f"_known_{key}")) for key in keys]
    return rows.join(other_keys, join_conditions, "left_anti")


def deduplicate_by_key(
    documents: DataFrame, key: str, duplicate_keys: DataFrame
) -> DataFrame:
    """Keep one document per ``key``, shuffling only those whose key is in ``duplicate_keys``."""
    if duplicate_keys.isEmpty():
        return documents
    duplicate_keys = broadcast_if_small(duplicate_keys)
    deduplicated = documents.join(duplicate_keys, key, "left_semi").dropDuplicates(
        [key]
    )
    return documents.join(duplicate_keys, key, "left_anti").unionByName(deduplicated)
