"""Test that jobs do not drop or duplicate data when chained, rerun or given real files.

The input files are synthetic.
"""

import json
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from tests.support import rows
from tests.support.frames import get_executed_plan
from tracklake.plans.maintenance.queries import compact_warehouse
from tracklake.plans.quality.queries import list_staged_files, table_counts
from tracklake.sources.store import Store
from tracklake.sources.tables import Tables
from tracklake.streaming.runner import await_all, for_each_document_batch


def artist_file(run):
    return rows.staged(
        f"artist_data/{run}", rows.ARTIST_HEADER, f"r{run},Ana,", run=run
    )


def test_stream_does_not_shuffle_files_with_unique_keys(
    spark, data, output_dir, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    for run in range(spark.sparkContext.defaultParallelism):
        data.add(staged_files=[artist_file(run)])
    plans = []

    def capture_plan(batch_df):
        plans.append(get_executed_plan(batch_df.select(length("body"))))

    tables = Tables(spark, data.path)
    store = Store(spark, output_dir)
    await_all(for_each_document_batch(tables, "staged_files", capture_plan, store))
    assert plans and not any("Exchange" in plan for plan in plans)
