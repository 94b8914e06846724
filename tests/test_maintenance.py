"""Test that merges and rebuilds are idempotent and tolerate interruptions and out-of-order data."""

from datetime import timedelta

import pytest

from tests.support import rows
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.faults import stopped_before_move
from tracklake.plans.dated import PERIOD_START
from tracklake.plans.maintenance import queries, rebuilds, sql
from tracklake.plans.maintenance.merges import (
    AlbumDimension,
    AlbumPerformance,
    CurrentSongs,
)
from tracklake.sources.store import Store
from tracklake.sources.tables import Tables

# The first run that is loaded after the cutoff.
LATER_RUN = 21


@pytest.mark.parametrize(
    ("name", "table", "options"),
    [
        ("upsert_current_songs", "current_songs", {"cutoff": PERIOD_START}),
        ("merge_staged_albums", "album_dimension", {}),
        ("current_catalog", "current_catalog", {}),
    ],
)
def test_job_is_idempotent(spark, odd_dir, output_dir, name, table, options):
    getattr(queries, name)(spark, odd_dir, output_dir, **options)
    rerun_df = getattr(queries, name)(spark, odd_dir, output_dir, **options)
    assert_matches_sql(rerun_df, getattr(sql, name.upper()), odd_dir)
    parquet_df = spark.read.parquet(f"{output_dir}/{table}")
    assert_same_rows(parquet_df.select(rerun_df.columns), collect_rows(rerun_df))


def test_merge_without_cutoff_resumes_from_watermark(spark, data, output_dir):
    queries.upsert_current_songs(
        spark, data.add(song=[rows.song("first", LATER_RUN)]), output_dir
    )
    # Only rows timestamped up to a day before the last merged row can still arrive late.
    data.add(
        song=[
            rows.song("read before", 0),
            rows.song("slow", LATER_RUN - 1),
            rows.song("new", 30),
        ]
    )
    merged = queries.upsert_current_songs(spark, data.path, output_dir)
    assert_same_rows(merged.select("song_id"), [("first",), ("slow",), ("new",)])


def test_interrupted_merge_is_atomic(spark, data, output_dir):
    data.add(
        song=[
            rows.song("late row", 1, popularity=10),
            rows.song("late row", 0, popularity=11, loaded_at=rows.run_time(LATER_RUN)),
            rows.song("newer row", 1, popularity=20),
            rows.song("newer row", LATER_RUN, popularity=None),
            rows.song("new song", LATER_RUN, popularity=30),
        ]
    )

    def read_current_songs():
        table = CurrentSongs(Store(spark, output_dir)).table
        return table.read().select("song_id", "popularity", "action")

    with stopped_before_move("/_commits/", skip=1):
        queries.upsert_current_songs(spark, data.path, output_dir, PERIOD_START)
    assert_same_rows(
        read_current_songs(), [("late row", 10, "kept"), ("newer row", 20, "kept")]
    )
    with stopped_before_move("/current_songs_changes/"):
        queries.upsert_current_songs(spark, data.path, output_dir, PERIOD_START)
    assert_same_rows(
        read_current_songs(),
        [
            ("late row", 10, "kept"),
            ("newer row", None, "updated"),
            ("new song", 30, "inserted"),
        ],
    )


def album_file(run, name):
    return rows.staged(
        f"album_data/{run}",
        rows.ALBUM_HEADER,
        f"a1,{name},2024-03-08,10,",
        "x",
        run=run,
    )


def test_late_album_file_does_not_overwrite_newer_data(spark, data, output_dir):
    data.add(
        album=[rows.album("a1", name="Same")], staged_files=[album_file(2, "Same")]
    )
    queries.merge_staged_albums(spark, data.path, output_dir)
    data.add(staged_files=[album_file(1, "In between")])
    merged = queries.merge_staged_albums(spark, data.path, output_dir)
    assert collect_rows(merged, "name", "action") == [("Same", "kept")]
    assert AlbumDimension(Store(spark, output_dir)).quarantine().count() == 2


def test_refresh_is_incremental_and_idempotent(spark, data, output_dir):
    data.add(
        album=[
            rows.album("a1"),
            rows.album("a1", LATER_RUN, name=None),
            rows.album("a2", LATER_RUN),
        ],
        song=[
            rows.song("s1", popularity=80),
            rows.song("s2", popularity=5, album_id="a2"),
            rows.song("s1", LATER_RUN, popularity=80),
            rows.song("s3", LATER_RUN, popularity=7),
        ],
    )
    tables = Tables(spark, data.path)
    view = AlbumPerformance(Store(spark, output_dir))
    for run in (0, LATER_RUN, LATER_RUN):
        view.refresh(
            *(
                table.where(f"snapshot_id = {run}")
                for table in (tables.album, tables.song)
            )
        )
    assert_same_rows(
        view.table.read(), [("a1", "Album", 87), ("a1", None, 87), ("a2", "Album", 5)]
    )


def test_reverting_album_name_creates_new_version(spark, data):
    names = ["Old"] * 30 + ["New", "Old"]
    data.add(album=[rows.album("a1", run, name=name) for run, name in enumerate(names)])
    history = queries.album_history(spark, data.path)
    assert_same_rows(
        history.select("version", "name", "valid_to", "observations"),
        [
            (1, "Old", rows.run_time(30), 30),
            (2, "New", rows.run_time(31), 1),
            (3, "Old", None, 1),
        ],
    )


def test_compaction_keeps_earliest_load_and_is_idempotent(spark, data, output_dir):
    original = rows.artist("r1")
    reloaded = original | {"loaded_at": original["loaded_at"] + timedelta(days=1)}
    data.add(
        artist=[reloaded, original, rows.artist("r1", 1), rows.artist("artist_id")]
    )
    metrics = ("rows_before", "header_rows", "duplicate_rows", "rows_after")
    report = queries.compact_warehouse(spark, data.path, output_dir)
    assert collect_rows(report, *metrics) == [(4, 1, 1, 2)]
    compacted = Tables(spark, output_dir).artist.where("snapshot_id = 0")
    assert collect_rows(compacted, "loaded_at") == [(original["loaded_at"],)]
    assert collect_rows(queries.compact_warehouse(spark, output_dir), *metrics) == [
        (2, 0, 0, 2)
    ]


def test_compaction_compares_only_snapshots_with_duplicates(spark, data, monkeypatch):
    data.add(
        artist=[rows.artist("r1", run) for run in (0, 1, 1, 2)]
        + [rows.artist("artist_id")]
    )
    compared_snapshot_ids = []
    original_compact = rebuilds.compact

    def compact_spy(table, entity):
        compared_snapshot_ids.extend(collect_rows(table, "snapshot_id"))
        return original_compact(table, entity)

    monkeypatch.setattr(rebuilds, "compact", compact_spy)
    report = queries.compact_warehouse(spark, data.path)
    assert collect_rows(report, "header_rows", "duplicate_rows", "rows_after") == [
        (1, 1, 3)
    ]
    assert compared_snapshot_ids == [(1,), (1,)]


@pytest.mark.parametrize("broadcast_bytes", [-1, 10_000])
def test_compaction_keeps_distinct_rows_on_hash_collision(
    spark, data, output_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "tracklake.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    # Hashing skips nulls, so these rows collide despite holding the value in different columns.
    null_id = rows.artist(None, artist_name="r1")
    null_name = rows.artist("r1", artist_name=None)
    data.add(artist=[null_id, null_name] + [rows.artist("r2", snapshot_id=None)] * 2)
    queries.compact_warehouse(spark, data.path, output_dir)
    compacted = Tables(spark, output_dir).artist.select("artist_id", "artist_name")
    assert_same_rows(compacted, [(None, "r1"), ("r1", None), ("r2", "Artist")])


def test_compaction_rejects_input_dir_as_output(spark, data):
    with pytest.raises(ValueError, match="another folder"):
        queries.compact_warehouse(spark, data.path, data.path)
