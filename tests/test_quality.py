"""Tests for data quality checks, using synthetic files with injected errors."""

from collections import Counter
from datetime import timedelta

import pytest

from tests.support import rows
from tests.support.compare import assert_same_rows, query_rows, collect_rows
from tracklake.plans.quality import queries
from tracklake.schemas import ENTITIES
from tracklake.sources.store import Store


def test_validates_snapshots_and_quarantines_invalid_ones(spark, data, output_dir):
    flawed_body = {
        "Down": {"error": {"status": 503}},
        "Up": {"items": [None, rows.item(None), rows.item("s1", album=None)]},
    }
    bodies = [[rows.item("s1")], flawed_body, {"Down": None}, '{"Up": ']
    snapshots = [rows.snapshot(run, body) for run, body in enumerate(bodies)]
    data.add(raw_snapshots=snapshots)
    assert_same_rows(
        queries.validate_snapshots(spark, data.path, output_dir),
        [
            (0, "ok", 1, 0, 1, 0, 0, 0),
            (1, "flawed", 2, 1, 3, 1, 1, 1),
            (2, "empty", 1, 1, 0, 0, 0, 0),
            (3, "invalid", *[None] * 6),
        ],
    )
    quarantine_df = Store(spark, output_dir).current("invalid_snapshots")
    assert collect_rows(quarantine_df, "file_key", "body") == [
        (snapshots[3]["file_key"], bodies[3])
    ]


def test_errors_report_record_number_not_line_number(spark, data, output_dir):
    lines = [
        rows.ALBUM_HEADER,
        'a1,"two\nlines",,,',
        "",
        "a2,x,soon,twelve,",
        "a3",
        rows.ALBUM_HEADER,
    ]
    queries.rejected_rows(
        spark, data.add(staged_files=[rows.staged("album_data/1", *lines)]), output_dir
    )
    error_log_df = Store(spark, output_dir).current("error_log")
    assert_same_rows(
        error_log_df.select("record_no", "reason", "column_name", "fields"),
        [
            (3, "bad_value", "release_date", ["a2", "x", "soon", "twelve", None]),
            (4, "field_count", None, ["a3"]),
            (5, "repeated_header", None, rows.ALBUM_HEADER.split(",")),
        ],
    )


def test_reports_gaps_over_twelve_hours_between_successful_fetches(spark, data):
    def hours_after_start(hours):
        return rows.START + timedelta(hours=hours)

    calls = [
        (0, []),
        (12, []),
        (12, None),
        (13, None),
        (31, None),
        (32, []),
        (32, None),
        (90, None),
    ]
    fetches = [
        rows.fetch(1, run, items, fetched_at=hours_after_start(hours))
        for run, (hours, items) in enumerate(calls)
    ]
    gaps_df = queries.missed_refreshes(spark, data.add(playlist_fetches=fetches * 2))
    assert collect_rows(gaps_df) == [
        (1, hours_after_start(12), hours_after_start(32), 2, 2)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_preview_returns_subset_of_stored_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    preview_rows = collect_rows(queries.preview_tables(spark, data_dir))
    for entity in ENTITIES:
        columns = (
            f"count(*) OVER (), {entity.id_column}, {entity.name_column}, snapshot_id"
        )
        stored_counts = Counter(
            query_rows(data_dir, f"SELECT {columns} FROM {entity.table}")
        )
        preview_counts = Counter(
            row[1:] for row in preview_rows if row[0] == entity.table
        )
        assert preview_counts.total() == 10 and preview_counts <= stored_counts


def test_preview_returns_all_rows_of_small_table(spark, data):
    preview_df = queries.preview_tables(spark, data.add(artist=[rows.artist(None)]))
    assert collect_rows(preview_df) == [("artist", 1, None, "Artist", 0)]
