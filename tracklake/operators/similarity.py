"""An exact self-join of sets by Jaccard similarity.

It uses the prefix and position filters of Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for
Near Duplicate Detection" (2008). With members sorted by ascending frequency, two sets can only be
similar if both have a long enough suffix starting at their first common member. Frequent members
sort last, where suffixes are short, so they generate few false-positive candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
)

from tracklake.operators.joins import block_join, count_occurrences, lookup_join
from tracklake.sources.scratch import materialize

# Prevents floating-point error from flooring an integer bound to the next lower integer.
_FLOAT_TOLERANCE = 1e-6


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of ``sets`` with a Jaccard similarity of at least ``threshold``.

    ``sets`` has an ``id`` and an array of distinct ``members``. The result has ``id_a < id_b``, the
    sizes of their intersection and union as ``shared`` and ``combined``, and ``jaccard``. Identical
    sets are deduplicated to their smallest id for matching, then expanded back to all their ids.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    sets = materialize(sets.select("id", sort_array("members").alias("members")))
    unique_sets = materialize(sets.groupBy("members").agg(F.min("id").alias("id")))
    id_mapping = materialize(
        lookup_join(sets, unique_sets.toDF("members", "original"), "members").select(
            "original", "id"
        )
    )
    candidates = _generate_candidate_pairs(
        materialize(_build_prefix_index(unique_sets, threshold))
    )
    pairs = _verify_candidate_pairs(candidates, unique_sets, threshold)
    for side in ("a", "b"):
        pairs = block_join(pairs, id_mapping.toDF(side, f"id_{side}"), side)
    return pairs.where((col("a") != col("b")) | (col("id_a") < col("id_b"))).select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "shared",
        "combined",
        "jaccard",
    )


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index the members that could be a set's first common member with a similar set.

    ``reach`` is the maximum size of that other set: the overlap of similar sets is at least
    ``threshold / (1 + threshold)`` of their summed sizes, and must fit in the suffix starting at
    this member.
    """
    members = sets.select(
        "id", size("members").alias("size"), explode("members").alias("member")
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("holders"), "member")
    suffix_length = row_number().over(frequency_window)
    return (
        lookup_join(
            members, count_occurrences(members, ["member"], "holders"), "member"
        )
        .where(col("holders") > 1)
        .withColumn(
            "reach",
            floor(suffix_length * (1 + 1 / threshold) + _FLOAT_TOLERANCE) - col("size"),
        )
        .where(col("reach") + _FLOAT_TOLERANCE >= threshold * col("size"))
        .select("id", "member", "size", "reach")
    )


def _generate_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Return pairs ``a``, ``b`` whose sizes are within each other's ``reach`` at a common member.

    Postings are bucketed by member, size and reach. Each posting is tested against buckets rather
    than individual postings, so pairs that fail the filter are never generated.
    """
    bucket_keys = ["member", "small_size", "small_reach"]
    small_postings = postings.where(col("reach") >= col("size")).toDF(
        "small_id", *bucket_keys
    )
    probes = (
        lookup_join(postings, small_postings.select(*bucket_keys).distinct(), "member")
        .where(col("size").between(col("small_size"), col("small_reach")))
        .where(col("small_size") <= col("reach"))
    )
    return (
        block_join(probes, small_postings, *bucket_keys)
        .where(struct("size", "id") > struct("small_size", "small_id"))
        .select(col("small_id").alias("a"), col("id").alias("b"))
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidates that meet ``threshold``, plus a self-pair for each non-empty set."""
    pairs = candidates.union(sets.select("id", "id"))
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, sets.select("id", "members").toDF(side, f"members_{side}"), side
        )
    return (
        pairs.withColumn(
            "shared", size(array_intersect("members_a", "members_b")).cast("long")
        )
        .withColumn("combined", size("members_a") + size("members_b") - col("shared"))
        .withColumn("jaccard", try_divide("shared", "combined"))
        .where(col("jaccard") >= threshold)
        .select("a", "b", "shared", "combined", "jaccard")
    )
