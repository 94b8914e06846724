"""Tests for the audit jobs on pipeline runs with synthetic faults."""

from datetime import date, timedelta

import pytest

from tests.support import rows
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import stopped_before_move
from tracklake.operators.normalize import decode_snapshots
from tracklake.plans.audit import queries, repair
from tracklake.sources.store import Store
from tracklake.sources.tables import Tables


def after(minutes):
    return rows.START + timedelta(minutes=minutes)


def test_funnel_reports_missing_stage_and_first_delayed_stage(spark, data):
    data.add(
        playlist_fetches=[rows.fetch(1, 0, [rows.item("s1"), rows.item("s2")])] * 2
        + [rows.fetch(1, 1, None)],
        raw_snapshots=[rows.snapshot(0, [rows.item("s1")], landed_at=after(60))],
        staged_files=[
            rows.staged(
                "songs_data/0", rows.SONG_HEADER, "s1,,,,,,,", "s2,cut", "s3,cut"
            ),
            rows.staged("album_data/0", modified_at=after(121)),
            rows.staged("artist_data/0"),
            rows.staged("artist_data/0 again", modified_at=after(999)),
            rows.staged("elsewhere/stray", run=2),
        ],
        song=[rows.song("s1"), rows.song(None)],
    )
    assert_same_rows(
        queries.snapshot_funnel(spark, data.path),
        [
            (
                0,
                after(0),
                after(60),
                after(121),
                None,
                "load",
                "staging",
                2,
                1,
                1,
                1,
                1,
            ),
            (1, None, None, None, None, "fetch", None, 0, 0, 0, 0, 0),
        ],
    )


def test_field_census_reports_first_seen_date_per_field_type(spark, data):
    bodies = {
        0: {"A": {"x": [1, 2.5]}, "B": None},
        1: '{"A": NaN}',
        3: {"A": {"x": [True, 7]}},
    }
    data.add(raw_snapshots=[rows.snapshot(run, body) for run, body in bodies.items()])
    monday = date(2025, 1, 6)
    tuesday = date(2025, 1, 7)
    assert_same_rows(
        queries.snapshot_field_census(spark, data.path),
        [
            (monday, "$", "object", 1, 1, monday),
            (monday, "$", "null", 1, 1, monday),
            (monday, "$.x", "array", 1, 1, monday),
            (monday, "$.x[]", "number", 2, 1, monday),
            (tuesday, "$", "object", 1, 1, monday),
            (tuesday, "$.x", "array", 1, 1, monday),
            (tuesday, "$.x[]", "number", 1, 1, monday),
            (tuesday, "$.x[]", "boolean", 1, 1, tuesday),
        ],
    )


def test_repair_reloads_only_faulty_batches_and_is_idempotent(spark, data, output_dir):
    valid_rows = [rows.artist("r1", run, artist_name="Artist r1") for run in range(4)]
    data.add(
        raw_snapshots=[
            rows.snapshot(n, [rows.item("s1")] if n < 3 else "{") for n in range(4)
        ],
        artist=[
            valid_rows[0],
            valid_rows[1],
            valid_rows[1],
            valid_rows[3],
            valid_rows[3],
        ],
    )
    with stopped_before_move("/artist/batch=repaired"):
        queries.repair_warehouse(spark, data.path, output_dir)
    report_df = queries.repair_warehouse(spark, data.path, output_dir)
    assert_same_rows(
        report_df.where("table_name = 'artist'").drop("table_name"),
        [
            (0, 1, 0, 0, "kept", 1),
            (1, 2, 1, 0, "reloaded", 1),
            (2, 0, 0, 1, "reloaded", 1),
        ],
    )
    repaired = Tables(spark, output_dir)
    unchanged_df = repaired.artist.where("snapshot_id IN (0, 3)").select("loaded_at")
    assert_same_rows(
        unchanged_df, [(valid_rows[run]["loaded_at"],) for run in (0, 3, 3)]
    )
    snapshots_df = decode_snapshots(Tables(spark, data.path).raw_snapshots)
    rerun_df = repair.repair_warehouse(snapshots_df, repaired.warehouse, Store(spark))
    assert set(collect_rows(rerun_df, "action")) == {("kept",)}


def test_repair_rejects_input_dir_as_output(spark, data):
    with pytest.raises(ValueError, match="another folder"):
        queries.repair_warehouse(spark, data.path, data.path)
