"""Tests for the dashboard views against hand-computed results for six song rows."""

from datetime import date

import pytest

from tests.support import rows
from tests.support.compare import collect_rows
from tracklake.plans.dashboard import catalog_views, publishing, queries, views
from tracklake.sources.catalog import create_namespace
from tracklake.sources.tables import Tables

AS_OF = date(2024, 11, 11)

SONG_COLUMNS = ("duration_ms", "popularity", "song_added", "album_id", "artist_id")
SONGS = [
    ("s1", 179_999, 80, date(2024, 11, 10), "a1", "r1"),
    ("s1", 179_999, 82, date(2024, 10, 18), "a1", "r1"),
    ("s2", 180_000, 80, date(2024, 10, 22), "a1", "r1"),
    ("s3", 240_000, 80, None, "a2", "r3"),
    ("s4", 59_999, 40, date(2024, 10, 21), "a3", "r2"),
    ("s5", 120_000, 10, date(2024, 11, 10), "a2", "r9"),
]

EXPECTED = {
    "top_5_artists_view": [("Ana", 7), ("Bo", 1)],
    "bottom_5_artists_view": [("Bo", 1), ("Ana", 7)],
    "album_performance_comparison": [
        ("a1", "First", 162),
        ("a2", "Second", 90),
        ("a3", "Third", 40),
    ],
    "album_release_periods": [(date(2024, 3, 1), 172), (None, 40)],
    "listener_engagement_heatmap": [
        ("Sunday", 90),
        ("Monday", 40),
        ("Tuesday", 80),
        ("Friday", 82),
        (None, 80),
    ],
    "artist_contributions": [("Ana", 3), ("Bo", 1)],
    "song_duration_analysis": [(0, 1), (2, 3), (3, 1), (4, 1)],
    "new_vs_old_songs_performance": [("New", 170 / 3, 3), ("Old", 202 / 3, 3)],
    "top_albums_by_total_tracks": [
        ("a1", "First", 10),
        ("a2", "Second", 10),
        ("a3", "Third", 1),
    ],
    "top_bottom_artists": [
        ("Ana", pytest.approx(80.615385), pytest.approx(3.076913), 10),
        ("Bo", 40.0, pytest.approx(0.999983), 1),
    ],
}


@pytest.fixture
def tables(spark, data):
    artists = [
        ("r1", "Ana"),
        ("r1", "Ana"),
        ("r2", "Bo"),
        ("r3", "Ana"),
        ("r4", "Guest"),
    ]
    data.add(
        song=[
            rows.song(key, **dict(zip(SONG_COLUMNS, values, strict=True)))
            for key, *values in SONGS
        ],
        artist=[rows.artist(key, artist_name=name) for key, name in artists],
        album=[
            rows.album("a1", name="First"),
            rows.album("a1", name="First"),
            rows.album("a2", name="Second", release_date=date(2024, 3, 22)),
            rows.album("a3", name="Third", release_date=None, total_tracks=1),
        ],
    )
    return Tables(spark, data.path)


def test_published_views_return_expected_rows_in_order(spark, tables):
    names = publishing.register_views(tables.song, tables.album, tables.artist, AS_OF)
    assert {
        name: collect_rows(spark.sql(f"SELECT * FROM {name}")) for name in names
    } == EXPECTED


def test_top_artists_counts_all_rows_of_each_top_song(tables):
    assert collect_rows(
        views.top_5_artists_view(tables.song, tables.artist, pool=1)
    ) == [("Ana", 4)]


def test_top_songs_breaks_cutoff_ties_by_ascending_id(spark, data):
    ids = [f"s{index:02d}" for index in range(60)]
    top_songs_df = queries.semi_join_top_songs(
        spark, data.add(song=[rows.song(key) for key in reversed(ids)])
    )
    assert sorted(row.song_id for row in top_songs_df.collect()) == ids[:50]


def test_republishing_replaces_views(spark, data, tables, output_dir):
    queries.publish_views(spark, data.path, output_dir)
    data.add(album=[rows.album("a4")])
    assert spark.table("top_albums_by_total_tracks").count() == 3
    counts = dict(collect_rows(queries.publish_views(spark, data.path, output_dir)))
    assert counts["top_albums_by_total_tracks"] == 4
    assert spark.table("top_albums_by_total_tracks").count() == 4


def test_catalog_views_match_session_views_and_reflect_new_loads(
    spark, data, tables, output_dir
):
    create_namespace(spark, "live", output_dir)
    catalog_views.create_views(spark, data.path, "live", AS_OF)
    new_session = spark.newSession()
    assert {
        name: collect_rows(new_session.table(f"live.{name}")) for name in EXPECTED
    } == EXPECTED
    for name in publishing.register_views(tables.song, tables.album, tables.artist):
        assert new_session.table(f"live.{name}").dtypes == spark.table(name).dtypes
    data.add(album=[rows.album("a4")])
    assert new_session.table("live.top_albums_by_total_tracks").count() == 4
