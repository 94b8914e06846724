"""Date-dependent jobs, pinned to a fixed reporting period so that runs are comparable.

The period is the two weeks starting Monday 13 January 2025. For other dates, call the underlying
jobs directly.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tracklake.plans.dashboard import queries as dashboard
from tracklake.plans.maintenance import queries as maintenance

PERIOD_START = datetime(2025, 1, 13)
LAST_DAY = PERIOD_START.date() + timedelta(days=13)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten views as of the period's last day."""
    return dashboard.publish_views(spark, data_dir, as_of=LAST_DAY)


def live_catalog_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ten catalog views before and after the period's loads."""
    return dashboard.live_catalog_views(
        spark, data_dir, as_of=LAST_DAY, cutoff=PERIOD_START
    )


def new_vs_old_songs_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new and old songs as of the period's last day."""
    return dashboard.new_vs_old_songs_performance(spark, data_dir, as_of=LAST_DAY)


def dashboard_slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aggregates for the dashboard filters as of the period's last day."""
    return dashboard.dashboard_slicer_totals(spark, data_dir, as_of=LAST_DAY)


def upsert_current_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the period's loads into the song records that were current at the period's start."""
    return maintenance.upsert_current_songs(spark, data_dir, cutoff=PERIOD_START)


def incremental_album_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the album performance view with the period's loads."""
    return maintenance.incremental_album_performance(
        spark, data_dir, cutoff=PERIOD_START
    )
