"""Tests for minimax sharding against a dynamic programming reference."""

import random
import zlib
from collections import Counter
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import create_df
from tracklake.llm import queries, recipe, sharding
from tracklake.llm.sharding import shard_rows


def optimal_max_shard_size(sizes, shards):
    @cache
    def minimize_max_size(start, remaining):
        if remaining == 1:
            return sum(sizes[start:])
        cuts = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:cut]), minimize_max_size(cut, remaining - 1))
            for cut in cuts
        )

    return minimize_max_size(0, shards)


def assert_contiguous_slots(assignments):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (n, slot) for n in range(len(sizes)) for slot in range(sizes[n])
    ]


@pytest.mark.parametrize(
    ("seed", "shards"), [(0, 1), (1, 5), (2, 9), (3, 17), (4, 200)]
)
def test_contiguous_sharding_minimizes_max_shard_size(spark, monkeypatch, seed, shards):
    monkeypatch.setattr(sharding, "_USUAL_GROUPS_PER_PAGE", 4)
    rng = random.Random(seed)
    rows = [(rng.randrange(80), rng.randrange(1, 100), n) for n in range(200)]
    # Odd seeds add a hot key that holds a third of the rows.
    rows += [(79 // seed, 30, 200 + n) for n in range(100 * (seed % 2))]
    df = create_df(spark, "key int, bytes int, n int", rows)
    sharded_df = shard_rows(df, shards, col("key"), col("bytes"), [col("n")])
    actual = sorted(collect_rows(sharded_df, "shard", "slot", "key", "n", "bytes"))

    assert [row[2:4] for row in actual] == sorted((key, n) for key, _, n in rows)
    assert_contiguous_slots([row[:2] for row in actual])
    group_sizes, shard_sizes = Counter(), Counter()
    for shard, _, key, _, size in actual:
        group_sizes[key] += size
        shard_sizes[shard] += size
    assert len({(row[0], row[2]) for row in actual}) == len(group_sizes)
    assert len(shard_sizes) == min(shards, len(group_sizes))
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        list(group_sizes.values()), len(shard_sizes)
    )


def test_spreads_slack_evenly_across_shards(spark):
    sharded_df = shard_rows(spark.range(41), 10, col("id"), lit(None))
    assert sorted(Counter(collect_rows(sharded_df, "shard")).values()) == [4] * 9 + [5]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_preserves_edge_case_rows_and_columns(spark, rows):
    df = documents(spark, rows)
    stale_df = df.withColumns({"shard": lit("old"), "slot": lit("old")})
    sharded_df = shard_rows(
        stale_df, 4, col("text"), recipe.stored_size(), [col("doc_id")]
    )
    assert sharded_df.dtypes == [*df.dtypes, ("shard", "int"), ("slot", "bigint")]
    assert_same_rows(sharded_df.drop("shard", "slot"), collect_rows(df))
    assert_contiguous_slots(collect_rows(sharded_df, "shard", "slot"))


def test_job_colocates_duplicate_texts_in_40_shards(spark, sample_dir):
    texts = {
        n: text.encode()
        for n, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    report = queries.balanced_shards(spark, sample_dir).collect()
    expected = [
        (n, len(text) + 16, zlib.crc32(text), "bytes") for n, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in report], expected)
    assert_contiguous_slots([(row.shard, row.slot) for row in report])
    assert len({row.shard for row in report}) == 40
    assert len({(texts[row.doc_id], row.shard) for row in report}) == len(
        set(texts.values())
    )
