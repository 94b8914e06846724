"""Split an ordered table into contiguous shards, minimizing the size of the largest shard.

Spark sorts the rows and indexes the atomic groups by cumulative byte offset. Binary search finds
the minimum feasible capacity, filling the shards greedily in each iteration. An iteration only
looks up the group where each shard would overflow, so it reads a few index pages, not every group.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    struct,
)

from tracklake.llm.ragged import find_run_starts
from tracklake.llm.tasks import get_shuffle_partitions
from tracklake.operators.ranking import number_rows
from tracklake.sources.scratch import materialize

# A page is sized for the first number of average groups, capped so it fits at most the second.
_USUAL_GROUPS_PER_PAGE = 256
_MOST_GROUPS_PER_PAGE = 32_768
_PAGES_PER_READ = 64
_CACHED_GROUPS = 1 << 20


def shard_rows(
    rows: DataFrame,
    num_shards: int,
    group_key: Column,
    size: Column,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Assign each row a ``shard`` below ``num_shards`` and a zero-based ``slot`` within the shard.

    Rows are sorted by ``group_key`` (nulls first), then by ``order``; ties get consecutive slots.
    A group is never split. The boundaries minimize the size of the largest shard, measured as the
    sum of ``size``. Shards are balanced within that capacity, and none is empty unless there are
    fewer groups than shards.

    A size that is null or below 1 counts as 1. Duplicate rows are preserved. Input columns named
    ``shard`` or ``slot`` are replaced, and all others are kept.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = rows.select(
        struct("*").alias("row"),
        group_key.alias("group"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        *[key.alias(f"order_{i}") for i, key in enumerate(order)],
    )
    numbered = number_rows(packed, packed.drop("row", "size").columns, "number")
    row_count = numbered.count()
    # Row number buckets ("stretch"): few enough to broadcast metadata, each small enough for a task.
    bucket_size = row_count // (8 * get_shuffle_partitions(rows)) + 1
    shard_starts = (
        _find_shard_boundaries(_GroupIndex(numbered, bucket_size), num_shards)
        if row_count
        else []
    )
    bounds = [*shard_starts, row_count + 1]
    shard_ranges = rows.sparkSession.createDataFrame(
        [
            (bucket, shard, start, end)
            for shard, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False))
            for bucket in range(start // bucket_size, end // bucket_size + 1)
        ],
        "stretch long, shard int, first long, end long",
    )
    sharded = (
        numbered.withColumn("stretch", expr(f"number div {bucket_size}"))
        .join(broadcast(shard_ranges), "stretch")
        .where((col("first") <= col("number")) & (col("number") < col("end")))
    )
    input_cols = [
        col("row")[name].alias(name) for name in rows.drop("shard", "slot").columns
    ]
    return sharded.select(
        *input_cols, "shard", (col("number") - col("first")).alias("slot")
    )


class _Group(NamedTuple):
    start: int
    end: int
    first_row: int


class _GroupIndex:
    """Materialized index of groups by cumulative offset, with pages loaded on demand."""

    def __init__(self, numbered: DataFrame, bucket_size: int) -> None:
        groups = materialize(
            numbered.groupBy("group")
            .agg(F.min("number").alias("first_row"), F.sum("size").alias("size"))
            .select(
                "first_row",
                "size",
                expr(f"first_row div {bucket_size}").alias("stretch"),
            )
        )
        self.length, self.largest, smallest, self.count = groups.agg(
            F.sum("size"), F.max("size"), F.min("size"), count("*")
        ).first()
        self._page_size = min(
            _USUAL_GROUPS_PER_PAGE * self.length // self.count,
            _MOST_GROUPS_PER_PAGE * smallest,
        )
        bucket_offset = F.sum("size").over(Window.orderBy("stretch")) - col("size")
        buckets = groups.groupBy("stretch").agg(F.sum("size").alias("size"))
        running_size = F.sum("size").over(
            Window.partitionBy("stretch").orderBy("first_row")
        )
        pages = expr(
            f"sequence(start div {self._page_size}, (end - 1) div {self._page_size})"
        )
        self._table = materialize(
            groups.join(
                broadcast(buckets.select("stretch", bucket_offset.alias("before"))),
                "stretch",
            )
            .withColumn("end", col("before") + running_size)
            .withColumn("start", col("end") - col("size"))
            .select(explode(pages).alias("page"), *_Group._fields)
        )
        self._pages: dict[int, np.ndarray] = {}

    def group_at(self, offset: int, stride: int = 0) -> _Group:
        """Return the group containing ``offset``. Cache misses prefetch at ``stride`` intervals."""
        if offset // self._page_size not in self._pages:
            self._read([offset + step * stride for step in range(_PAGES_PER_READ)])
        page = self._pages[offset // self._page_size]
        return _Group(*page[np.searchsorted(page[:, 0], offset, "right") - 1].tolist())

    def _read(self, offsets: list[int]) -> None:
        if sum(map(len, self._pages.values())) > _CACHED_GROUPS:
            self._pages.clear()
        missing_pages = {
            offset // self._page_size for offset in offsets
        } - self._pages.keys()
        page_rows = self._table.where(col("page").isin(missing_pages)).toArrow()
        page_rows = page_rows.sort_by([("page", "ascending"), ("start", "ascending")])
        page_ids = page_rows["page"].to_numpy()
        starts = find_run_starts(page_ids)
        groups = np.column_stack(
            [page_rows[name].to_numpy() for name in _Group._fields]
        )
        self._pages.update(
            zip(page_ids[starts].tolist(), np.split(groups, starts[1:]), strict=True)
        )


def _fits_in_shards(index: _GroupIndex, num_shards: int, capacity: int) -> bool:
    """Return whether all groups fit when each shard is filled greedily up to ``capacity``."""
    start = 0
    for remaining_shards in range(num_shards, 0, -1):
        if index.length - start <= capacity:
            return True
        if index.length - start > remaining_shards * capacity:
            break
        start = index.group_at(start + capacity, capacity).start
    return False


def _find_min_capacity(index: _GroupIndex, num_shards: int) -> int:
    avg_size = -(-index.length // num_shards)
    low = max(avg_size, index.largest)
    high = avg_size + index.largest
    while low < high:
        mid = (low + high) // 2
        low, high = (
            (low, mid) if _fits_in_shards(index, num_shards, mid) else (mid + 1, high)
        )
    return low


def _find_shard_boundaries(index: _GroupIndex, num_shards: int) -> list[int]:
    """Return the first row number of each shard.

    Greedy filling would leave the last shards underfilled. Instead, each boundary is placed as
    close as possible to an even split of the remaining data, provided that the current shard stays
    within capacity, the rest fits in the later shards, and each of those gets at least one group.
    """
    num_shards = min(num_shards, index.count)
    capacity = _find_min_capacity(index, num_shards)
    # Earliest and latest feasible start offsets of the last 0, 1, 2, ... shards.
    earliest, latest = [index.length], [index.length]
    for _ in range(num_shards - 1):
        min_start = earliest[-1] - capacity
        earliest.append(
            index.group_at(min_start - 1, -capacity).end if min_start > 0 else 0
        )
        latest.append(index.group_at(latest[-1] - 1).start)

    first_groups = [index.group_at(0)]
    for remaining_shards in range(num_shards - 1, 0, -1):
        start = first_groups[-1].start
        target_size = (index.length - start) // (remaining_shards + 1)
        target_group = index.group_at(start + target_size, target_size)
        boundary = min(
            target_group.start,
            target_group.end,
            key=lambda offset: abs(offset - start - target_size),
        )
        max_boundary = index.group_at(
            min(start + capacity, latest[remaining_shards]), capacity
        ).start
        first_groups.append(
            index.group_at(
                min(
                    max(boundary, earliest[remaining_shards], first_groups[-1].end),
                    max_boundary,
                ),
                target_size,
            )
        )
    return [group.first_row for group in first_groups]
