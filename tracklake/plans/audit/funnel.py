"""Track each run through the four pipeline stages to find where it was dropped or delayed."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode_outer,
    transform,
    when,
    zeroifnull,
)

from tracklake.functions.dates import seconds_between
from tracklake.functions.payloads import item_values
from tracklake.operators.frames import union_all
from tracklake.operators.normalize import flatten_items, decode_snapshots
from tracklake.operators.staged_records import parse_files
from tracklake.schemas import ENTITIES, SONG, Entity

DELAY_THRESHOLD_SECONDS = 3600

# Maps each stage to the completion label used in output column names.
_STAGES = {
    "fetch": "fetched",
    "landing": "landed",
    "staging": "staged",
    "load": "loaded",
}


def build_snapshot_funnel(
    playlist_fetches: DataFrame,
    raw_snapshots: DataFrame,
    staged_files: DataFrame,
    warehouse: Mapping[Entity, DataFrame],
) -> DataFrame:
    """Return each run's completion time and distinct song count per stage, plus any failures.

    Staging and load are complete once all three entities have arrived. ``lost_stage`` is the stage
    after the last completed one, and ``delayed_stage`` is the first that took more than an hour.
    """
    events = _build_stage_events(
        playlist_fetches, raw_snapshots, staged_files, warehouse
    )
    stage_metrics = (
        events.select("*", posexplode_outer("song_ids").alias("position", "song_id"))
        .groupBy("snapshot_id", "stage", "part")
        .agg(
            F.min("at").alias("at"),
            count_distinct("song_id").alias("songs"),
            count_if(col("rejected") & (zeroifnull("position") == 0)).alias("rejected"),
        )
    )

    def get_stage_value(stage: str, column: str) -> Column:
        return when(col("stage") == stage, col(column))

    def get_completion_time(stage: str) -> Column:
        required_parts = len(ENTITIES) if stage in ("staging", "load") else 1
        return when(
            count(get_stage_value(stage, "at")) == required_parts,
            F.max(get_stage_value(stage, "at")),
        )

    completed_at = {stage: get_completion_time(stage) for stage in _STAGES}
    lost_stage = lit("fetch")
    for stage, next_stage in pairwise([*_STAGES, None]):
        lost_stage = when(completed_at[stage].isNotNull(), next_stage).otherwise(
            lost_stage
        )
    delayed_stages = [
        when(
            seconds_between(completed_at[prev_stage], completed_at[stage])
            > DELAY_THRESHOLD_SECONDS,
            stage,
        )
        for prev_stage, stage in pairwise(_STAGES)
    ]
    return stage_metrics.groupBy("snapshot_id").agg(
        *[completed_at[stage].alias(f"{label}_at") for stage, label in _STAGES.items()],
        lost_stage.alias("lost_stage"),
        coalesce(*delayed_stages).alias("delayed_stage"),
        *[
            zeroifnull(F.sum(get_stage_value(stage, "songs"))).alias(f"songs_{label}")
            for stage, label in _STAGES.items()
        ],
        F.sum("rejected").alias("rejected_files"),
    )


def _build_stage_events(
    playlist_fetches: DataFrame,
    raw_snapshots: DataFrame,
    staged_files: DataFrame,
    warehouse: Mapping[Entity, DataFrame],
) -> DataFrame:
    """Return one event per API call, snapshot, staged file and warehouse row, with its song ids."""

    def to_events(df: DataFrame, stage: str, **columns: Column) -> DataFrame:
        aliased_columns = [column.alias(name) for name, column in columns.items()]
        return df.select("snapshot_id", lit(stage).alias("stage"), *aliased_columns)

    records = col("records")
    table = col("table_name")
    valid_ids = transform(
        records, lambda record: when(~record["is_bad"], record["fields"][0])
    )
    events = [
        to_events(
            playlist_fetches,
            "fetch",
            at=when(col("payload").isNotNull(), col("fetched_at")),
            song_ids=item_values("track.id"),
        ),
        to_events(
            decode_snapshots(raw_snapshots),
            "landing",
            at=col("landed_at"),
            song_ids=flatten_items(col("playlists"))["track"]["id"],
        ),
        to_events(
            parse_files(staged_files).where(col("snapshot_id").isNotNull()),
            "staging",
            part=table,
            at=col("modified_at"),
            song_ids=when(table == SONG.table, valid_ids),
            rejected=array_contains(records["is_bad"], True),
        ),
    ]
    for entity, df in warehouse.items():
        song_columns = {"song_ids": array("song_id")} if entity is SONG else {}
        events.append(
            to_events(
                df, "load", part=lit(entity.table), at=col("loaded_at"), **song_columns
            )
        )
    return union_all(events, fill_missing=True)
