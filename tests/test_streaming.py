"""Tests that streaming results match batch results regardless of input order or interruptions."""

import random
import time
from pathlib import Path

import pytest

from tests.support import rows
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.odd_data import EdgeCaseDataGenerator
from tracklake.sources.store import Store
from tracklake.streaming import queries, sql


def make_input_batches(num_batches):
    """Randomly split the edge-case dataset into ``num_batches`` input batches."""
    rng = random.Random(6)
    tables = {
        name: rng.sample(table, len(table))
        for name, table in EdgeCaseDataGenerator(2).tables().items()
    }
    return [
        {name: table[i::num_batches] for name, table in tables.items()}
        for i in range(num_batches)
    ]


def test_stream_matches_batch_result_across_compactions(
    spark, data, output_dir, monkeypatch
):
    monkeypatch.setattr("tracklake.sources.keyed_table._MAX_CHANGES", 1)
    monkeypatch.setattr("tracklake.sources.tables._BYTES_PER_CORE", 1)
    for batch in make_input_batches(3):
        data.add(song=batch["song"])
    result_df = queries.stream_current_songs(spark, data.path, output_dir)
    assert_matches_sql(result_df, sql.STREAM_CURRENT_SONGS, data.path)
    assert len(Store(spark, output_dir).batches("fold")) == 3
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/song_status"), collect_rows(result_df)
    )


def test_aggregation_state_is_stored_on_disk_without_changing_session_conf(
    spark, data, output_dir
):
    original_conf = spark.conf.getAll
    queries.stream_current_songs(spark, data.add(song=[rows.song("s1")]), output_dir)
    assert list(Path(output_dir).rglob("*.changelog"))
    assert spark.conf.getAll == original_conf


def read_artist_figures(spark):
    if not spark.catalog.tableExists("flow.artist_figures"):
        return []
    return collect_rows(spark.table("flow.artist_figures"))


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "the stream did not get there in time"
        time.sleep(0.3)
