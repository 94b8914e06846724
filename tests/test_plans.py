"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support.frames import get_executed_plan
from tracklake.operators.joins import lookup_join
from tracklake.operators.normalize import decode_snapshots, extract_entities
from tracklake.operators.staged_records import (
    OnError,
    extract_loadable_records,
    parse_files,
)
from tracklake.registry import JOBS
from tracklake.schemas import SONG

READ_ONLY_PACKAGES = ("dashboard", "trends", "estimates", "quality", "playlists")
REPORTS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[-2] in READ_ONLY_PACKAGES
]


@pytest.fixture
def small_dir(samples):
    return str(samples / "sf0.001")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_workers_and_cross_joins(spark, small_dir, name):
    plan = get_executed_plan(JOBS[name](spark, small_dir))
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )


def test_snapshot_is_parsed_once_without_shuffle(spark, small_dir):
    snapshots = decode_snapshots(
        spark.read.parquet(f"{small_dir}/raw_snapshots.parquet")
    )
    for records in extract_entities(snapshots).values():
        plan = get_executed_plan(records)
        assert "Exchange" not in plan and plan.count('{"document":') == 1


@pytest.mark.parametrize("on_error", OnError)
def test_staged_file_is_parsed_once_without_shuffle(spark, small_dir, on_error):
    files = parse_files(spark.read.parquet(f"{small_dir}/staged_files.parquet"), [SONG])
    plan = get_executed_plan(extract_loadable_records(files, SONG, on_error))
    assert "Exchange" not in plan and plan.count("regexp_extract_all(body") == 1
    assert "StringStartsWith(file_key" in plan


def test_lookup_join_handles_skew_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 999).alias("key")
    skewed_df = spark.range(100_000, numPartitions=8).select("id", join_key)
    joined = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(
        joined.groupBy("key").agg(F.sum(col("id") / col("count")))
    )


@pytest.mark.parametrize(
    "name", ["top_songs_per_artist", "daily_top_artists", "weekly_popularity_movers"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, name):
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(JOBS[name](spark, small_dir))
    )


@pytest.mark.parametrize("name", ["missed_refreshes", "artist_credits"])
def test_unused_payload_fields_are_pruned(spark, small_dir, configure, name):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    schemas = re.findall(
        "ReadSchema: (.*)", get_executed_plan(JOBS[name](spark, small_dir))
    )
    assert schemas and not any("external_urls" in schema for schema in schemas)
