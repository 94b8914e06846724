"""Gap detection for scheduled playlist refreshes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lag, when

from tracklake.functions.dates import seconds_between
from tracklake.functions.payloads import has_items
from tracklake.operators.frames import drop_null_rows

REFRESH_INTERVAL_SECONDS = 8 * 3600
MAX_GAP_SECONDS = 12 * 3600


def missed_refreshes(playlist_fetches: DataFrame) -> DataFrame:
    """Find gaps of over 12 hours between a playlist's successful fetches, with failure counts.

    A gap cannot fit inside a 12-hour slot, so fetches are pre-aggregated by slot and only one row
    per slot is sorted. A gap's failure count is the difference between two running totals.
    """
    window = Window.partitionBy("playlist_id").orderBy("slot")
    prior_failures = F.sum("failed").over(window) - col("failed")
    slots = _aggregate_fetches_by_slot(playlist_fetches).withColumns(
        {
            name: prior_failures + col(name)
            for name in ("failed_before_first", "failed_by_last")
        }
    )
    failed_calls = col("failed_before_first") - lag("failed_by_last").over(window)
    gaps = drop_null_rows(slots, "first_good").select(
        "playlist_id",
        lag("last_good").over(window).alias("gap_start"),
        col("first_good").alias("gap_end"),
        failed_calls.alias("failed_calls"),
    )
    gap_seconds = seconds_between(col("gap_start"), col("gap_end"))
    missed_runs = (
        floor(
            (floor(gap_seconds) + REFRESH_INTERVAL_SECONDS / 2)
            / REFRESH_INTERVAL_SECONDS
        )
        - 1
    )
    return gaps.where(gap_seconds > MAX_GAP_SECONDS).select(
        "playlist_id",
        "gap_start",
        "gap_end",
        missed_runs.alias("missed_runs"),
        "failed_calls",
    )


def _aggregate_fetches_by_slot(playlist_fetches: DataFrame) -> DataFrame:
    """Find the first and last success per playlist and slot, and count the failures up to each."""
    fetched_at = col("fetched_at")
    is_failed = ~col("good")
    slot = F.window(fetched_at, f"{MAX_GAP_SECONDS} seconds")["start"]
    slot_window = Window.partitionBy("playlist_id", "slot")
    succeeded_at = when(col("good"), fetched_at)
    return (
        playlist_fetches.select(
            "playlist_id", "fetch_id", fetched_at, has_items().alias("good")
        )
        .distinct()
        .withColumn("slot", slot)
        .withColumn("first_good", F.min(succeeded_at).over(slot_window))
        .withColumn("last_good", F.max(succeeded_at).over(slot_window))
        .groupBy("playlist_id", "slot", "first_good", "last_good")
        .agg(
            count_if(is_failed).alias("failed"),
            count_if(is_failed & (fetched_at < col("first_good"))).alias(
                "failed_before_first"
            ),
            count_if(is_failed & (fetched_at <= col("last_good"))).alias(
                "failed_by_last"
            ),
        )
    )
