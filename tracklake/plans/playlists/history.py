"""Change history of playlists across consecutive states.

A playlist has one state for each run that fetched its item list. An empty list counts as a state;
a failed call or a missed run does not.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    inline,
    lag,
    map_from_arrays,
    map_zip_with,
    max_by,
    min_by,
    struct,
    transform,
    when,
)

from tracklake.functions.arrays import first_per_key
from tracklake.functions.payloads import item_fields
from tracklake.operators.joins import lookup_join
from tracklake.operators.ranking import number_rows
from tracklake.operators.runs import merge_runs
from tracklake.plans.playlists.contents import (
    FETCH_ORDER,
    get_latest_successful_fetches,
)

_STATES_PER_BLOCK = 1024


def build_playlist_states(playlist_fetches: DataFrame) -> DataFrame:
    """Build playlist states, each with a ``songs`` array of ``song_id``, ``pos``, ``popularity``.

    Duplicate songs keep their first position. ``state_no`` is assigned in one distributed sort and
    is consecutive within a playlist, which avoids a per-playlist window over a long history.
    """
    items = transform(
        item_fields(song_id="track.id", popularity="track.popularity"),
        lambda item, position: item.withField("pos", position),
    )
    songs = first_per_key(
        F.filter(items, lambda item: item["song_id"].isNotNull()),
        lambda item: item["song_id"],
    )
    states = get_latest_successful_fetches(
        playlist_fetches, ["playlist_id", "snapshot_id"], songs=songs
    )
    return number_rows(states, ["playlist_id", *FETCH_ORDER], "state_no")


def detect_playlist_changes(states: DataFrame) -> DataFrame:
    """Return the songs that entered, left or moved between consecutive playlist states."""
    positions = map_from_arrays("songs.song_id", "songs.pos")
    previous_states = states.select(
        "playlist_id",
        (col("state_no") + 1).alias("state_no"),
        positions.alias("old_positions"),
    )
    position_pairs = map_zip_with(
        "old_positions",
        positions,
        lambda _, old, new: struct(old.alias("old_pos"), new.alias("new_pos")),
    )
    old = col("move.old_pos")
    new = col("move.new_pos")
    change = when(old.isNull(), "entered").when(new.isNull(), "left").otherwise("moved")
    return (
        states.join(previous_states, ["playlist_id", "state_no"])
        .select(
            "playlist_id",
            "snapshot_id",
            explode(position_pairs).alias("song_id", "move"),
        )
        .where(~old.eqNullSafe(new))
        .select(
            "playlist_id", "snapshot_id", "song_id", change.alias("change"), old, new
        )
    )


def compute_playlist_stays(
    states: DataFrame, states_per_block: int = _STATES_PER_BLOCK
) -> DataFrame:
    """Return one row per stay: a run of consecutive playlist states that contain a song."""
    appearances = states.select("*", inline("songs")).select(
        "playlist_id",
        "song_id",
        col("pos").alias("best_pos"),
        *[
            col(source_column).alias(f"{prefix}_{name}")
            for prefix in ("first", "last")
            for name, source_column in (
                ("state", "state_no"),
                ("seen_at", "fetched_at"),
                ("popularity", "popularity"),
            )
        ],
    )
    stays = merge_runs(
        appearances,
        keys=["playlist_id", "song_id"],
        start="first_state",
        block=floor(col("first_state") / states_per_block),
        continues=lambda window: col("first_state")
        == lag("last_state").over(window) + 1,
        totals=[
            F.min("first_state").alias("first_state"),
            F.max("last_state").alias("last_state"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            min_by("first_popularity", "first_state").alias("first_popularity"),
            max_by("last_popularity", "last_state").alias("last_popularity"),
            F.min("best_pos").alias("best_pos"),
        ],
        number="stay_no",
    )
    latest_states = states.groupBy("playlist_id").agg(
        F.max("state_no").alias("newest_state")
    )
    return lookup_join(stays, latest_states, "playlist_id").select(
        "playlist_id",
        "song_id",
        "stay_no",
        "first_seen_at",
        "last_seen_at",
        "first_popularity",
        "last_popularity",
        (col("last_state") - col("first_state") + 1).alias("state_count"),
        "best_pos",
        (col("last_state") == col("newest_state")).alias("ongoing"),
    )
