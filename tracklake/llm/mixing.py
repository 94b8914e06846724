"""Curriculum-based data mixing, with source weights that vary over the course of training.

Training time is normalised to [0, 1]. The integral of a source's weight determines its share of the
word budget, and the integral up to a given time is its cumulative demand. Each source's documents
are sorted in a seeded order, repeated once per epoch. A document is positioned at the time when the
cumulative demand reaches its midpoint. Sorting by position interleaves the sources as scheduled.

This module uses only built-in Spark functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    col,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tracklake.llm.documents import word_count
from tracklake.operators.joins import broadcast_if_small, lookup_join
from tracklake.sources.scratch import materialize

PLACEMENT_COLUMNS = ("size", "source_size", "target", "positions")


def place_documents(
    documents: DataFrame,
    schedule: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Compute how many times each document is sampled and its positions in the training order.

    ``schedule`` maps each ``source`` to ``weights`` at evenly spaced times from the start to the
    end of training. Weights are linearly interpolated, and a single weight is constant. Null is a
    valid source. Unlisted sources and null or negative weights are treated as zero weight. If a
    source has multiple rows, the greatest ``weights`` array is used.

    The total word budget is ``budget`` times the corpus word count. Each source is capped at
    ``max_epochs`` times its own word count, and the excess is redistributed to the other sources by
    weight. Each source ends up within half a document of its target.

    Returns one row per input row, including duplicates: ``columns`` packed into the struct ``row``,
    the ``size`` in words, the source's ``source_size`` and ``target``, and ``positions``, with one
    value in [0, 1] for each time it is sampled. Texts that are null or have no words are never
    sampled.
    """
    # Split the seeded order into slices so that a large source can be summed in parallel. Slices
    # are contiguous hash ranges, so the slice count does not affect the result.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows = documents.select(
        struct(*columns).alias("row"),
        struct("source").alias("stream"),
        word_count().alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    ).withColumn("slice", shiftright("draw", 62 - num_partitions.bit_length()))
    slice_sizes = materialize(
        rows.groupBy("stream", "slice").agg(F.sum("size").alias("size"))
    )
    source_targets = _compute_source_targets(slice_sizes, schedule, budget, max_epochs)
    slice_offsets = slice_sizes.select(
        "stream",
        "slice",
        _cumulative_word_offset(["stream"], "slice").alias("slice_start"),
    )
    plan = broadcast_if_small(
        materialize(lookup_join(slice_offsets, source_targets, "stream"))
    )

    # Compute word offsets first so the join can reuse that shuffle when the plan is large.
    with_offsets = rows.withColumn(
        "before", _cumulative_word_offset(["stream", "slice"], "draw")
    )
    midpoint = col("slice_start") + col("before") + col("size") / 2
    midpoints = array(
        *[midpoint + epoch * col("source_size") for epoch in range(max_epochs)]
    )
    sampled = F.filter(
        midpoints, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled, lambda offset: _time_at_demand_share(offset / col("target"))
    )
    placed = with_offsets.join(plan, ["stream", "slice"]).withColumn(
        "positions", positions
    )
    return placed.select("row", *PLACEMENT_COLUMNS)


def sort_for_training(placed: DataFrame) -> DataFrame:
    """Return each document's original columns once per position, globally sorted by position."""
    exploded = placed.select("row", explode("positions").alias("position"))
    return exploded.orderBy("position", "row.source", "row.doc_id").select("row.*")


def _cumulative_word_offset(keys: list[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _compute_source_targets(
    slice_sizes: DataFrame, schedule: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's size, target, ``weights`` and cumulative ``demand`` at each knot."""
    source_weights = schedule.groupBy(struct("source").alias("stream")).agg(
        F.max(col("weights").cast("array<double>")).alias("weights")
    )
    weights = col("weights")
    knots = when(size(weights) > 1, weights).otherwise(array_repeat(get(weights, 0), 2))

    def accumulate_area(areas: Column, index: Column) -> Column:
        return array_append(
            areas, areas[index - 1] + (weights[index - 1] + weights[index]) / 2
        )

    knot_indices = sequence(lit(1), size(weights) - 1)
    sources = materialize(
        slice_sizes.groupBy("stream")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "stream", "left")
        .withColumn(
            "weights", transform(knots, lambda weight: greatest(weight, lit(0.0)))
        )
        .withColumn("demand", aggregate(knot_indices, array(lit(0.0)), accumulate_area))
    )
    mean_weight = element_at("demand", -1) / (size("demand") - 1)
    limit = (max_epochs * col("source_size")).cast("double")
    scale = _words_per_weight(sources, mean_weight, limit, budget)
    return sources.withColumn("target", least(mean_weight * scale, limit))


def _words_per_weight(
    sources: DataFrame, weight: Column, limit: Column, budget: float
) -> float:
    """Compute words per unit weight by iteratively redistributing the excess of capped sources."""
    scale = 0.0
    while True:
        capped = weight * scale >= limit
        remaining = F.sum(
            budget * col("source_size") - when(capped, limit).otherwise(0.0)
        )
        new_scale = sources.agg(
            try_divide(remaining, F.sum(when(~capped, weight)))
        ).first()[0]
        if new_scale is None or not new_scale > scale * (1 + 1e-12):
            return scale
        scale = new_scale


def _time_at_demand_share(share: Column) -> Column:
    """Solve for the time when a source's piecewise quadratic demand hits ``share`` of its total."""
    weights = col("weights")
    demand = col("demand")
    area = share * element_at(demand, -1)
    segment = size(F.filter(demand, lambda knot_demand: knot_demand < area)) - 1
    remainder = area - demand[segment]
    w0 = weights[segment]
    w1 = weights[segment + 1]
    weight_at_time = sqrt(greatest(w0 * w0 + 2 * (w1 - w0) * remainder, lit(0.0)))
    return (segment + 2 * remainder / (w0 + weight_at_time)) / (size(demand) - 1)
