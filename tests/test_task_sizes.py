"""Tests that cached document partitions stay bounded in size regardless of file compression.

All documents are synthetic.
"""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import rows
from tracklake.plans.maintenance import merges
from tracklake.registry import JOBS
from tracklake.session import cached
from tracklake.sources import tables

NUM_DOCUMENTS = 120
MAX_SHARE = 24

SNAPSHOTS = [rows.snapshot(run, [rows.item("s1")]) for run in range(NUM_DOCUMENTS)]


@pytest.fixture
def run_bounded(spark, data, monkeypatch):
    """Run a job on one file of equal-sized documents; check partition sizes cached by ``modules``."""
    partition_sizes = []

    def cached_spy(documents_df):
        partition_counts_df = documents_df.groupBy(spark_partition_id()).count()
        partition_sizes.extend(row["count"] for row in partition_counts_df.collect())
        return cached(documents_df)

    def run_job(job, modules, **input_tables):
        [documents] = input_tables.values()
        max_bytes = MAX_SHARE * len(documents[0]["body"])
        monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 2)
        monkeypatch.setattr(tables, "_MAX_TASK_TEXT_BYTES", max_bytes)
        for module in modules:
            monkeypatch.setattr(module, "cached", cached_spy)
        result = JOBS[job](spark, data.add(**input_tables)).collect()
        assert (
            sum(partition_sizes) == NUM_DOCUMENTS * len(modules)
            and max(partition_sizes) <= MAX_SHARE
        )
        return result

    return run_job


@pytest.mark.parametrize("snapshots", [[], SNAPSHOTS])
def test_small_partitions_are_not_repartitioned(spark, data, snapshots):
    documents_df = tables.Tables(spark, data.add(raw_snapshots=snapshots)).scan(
        "raw_snapshots"
    )
    assert tables.repartition_by_size(documents_df, "snapshot_id") is documents_df


@pytest.mark.parametrize(
    ("job", "module", "column"),
    [("merge_staged_albums", merges, "album_id")],
)
def test_staged_files_are_parsed_in_bounded_partitions(
    run_bounded, job, module, column
):
    keys = [f"a{i:03d}" for i in range(NUM_DOCUMENTS)]
    files = [
        rows.staged(
            f"album_data/{key}", rows.ALBUM_HEADER, f"{key},Album,2024-03-08,10,"
        )
        for key in keys
    ]
    assert (
        sorted(row[column] for row in run_bounded(job, [module], staged_files=files))
        == keys
    )
