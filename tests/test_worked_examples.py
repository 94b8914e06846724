"""Tests for reports on a small synthetic dataset, with manually computed expected rows.

Run 0 is at midnight on Monday 6 January, and there are three runs per day.
"""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from tests.support import rows
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.folders import DataFolder
from tests.support.jobs import DATED_JOBS
from tracklake.plans.dashboard import star
from tracklake.plans.quality.tables import compute_join_fanout
from tracklake.sources.tables import Tables


def january(day):
    return date(2025, 1, day)


at = rows.run_time
FRIDAY = datetime(2025, 1, 3, 4)

# "rise" has a duplicate row and a row that arrived a week late. "fall" ties with it in the last run.
SONGS = [
    rows.song("rise", 0, popularity=99, loaded_at=at(22)),
    rows.song("rise", 2, popularity=40),
    rows.song("rise", 2, popularity=40),
    rows.song("rise", 21, popularity=60),
    rows.song("fall", 20, popularity=80, album_id="a2", song_added=january(6)),
    rows.song(
        "fall",
        21,
        popularity=60,
        album_id="a2",
        song_added=january(6),
        duration_ms=59_999,
    ),
    rows.song(
        "lost", 21, popularity=None, album_id="gone", artist_id="r2", song_added=None
    ),
    rows.song(None, 21, popularity=100, album_id=None, artist_id=None),
]
# a1 was released exactly 20 days before run 0; a2 was released after its song was added.
ALBUMS = [
    rows.album("a1", 2, release_date=date(2024, 12, 17)),
    rows.album("a1", 21, release_date=date(2024, 12, 17)),
    rows.album("a2", 20, name=None, release_date=january(10)),
]
ARTISTS = [
    rows.artist("r1", 2, artist_name="Bo"),
    rows.artist("r1", 21, artist_name="Bo"),
    rows.artist("r1", 21, artist_name="Ana"),
    rows.artist("artist_id", 21, artist_name="Ana"),
]
DUET = rows.item("s1", ("r1", "r2"), popularity=70)
FETCHES = [
    rows.fetch(1, 0, [rows.item("s2", ("r2",), added_at="soon")]),
    *[rows.fetch(1, 1, [DUET, {"track": None}, rows.item(None, (), duration_ms=None)])]
    * 2,
    rows.fetch(1, 2, None),
]
FILES = [
    rows.staged("album_data/b", "x"),
    rows.staged("album_data/c", "x"),
    rows.staged("album_data/a", "x", run=1),
    rows.staged("songs_data/a", "x"),
    rows.staged("Album_data/é", body=""),
]
X_MD5 = "401b30e3b8b5d629635a5c613cdb7919"
EMPTY_MD5 = "d41d8cd98f00b204e9800998ecf8427e"

EXPECTED = {
    "current_top_songs": [
        (1, "fall", "Song", 60, "r1", "Ana"),
        (2, "rise", "Song", 60, "r1", "Ana"),
    ],
    "daily_top_artists": [
        (january(6), 1, "r1", 1, 40),
        (january(12), 1, "r1", 1, 80),
        (january(13), 1, "r1", 2, 120),
    ],
    "top_songs_per_artist": [
        ("r1", 1, "rise", 99, at(0)),
        ("r1", 2, "fall", 80, at(20)),
    ],
    "artist_performance_comparison": [
        ("r1", 2, 2, 60.0, 239_999 / 120_000, 5, 1),
        ("r2", 1, 1, None, 3.0, 1, None),
    ],
    "song_popularity_trend": [
        ("rise", january(6), 40, None, 40.0),
        ("rise", january(13), 60, 20, 60.0),
        ("fall", january(12), 80, None, 80.0),
        ("fall", january(13), 60, -20, 70.0),
    ],
    "weekly_popularity_movers": [
        (january(13), "up", 1, "rise", 60, 40, 20),
        (january(13), "down", 1, "fall", 60, 80, -20),
    ],
    "recent_releases_vs_older": [
        (january(6), "Recent", 1, 40.0),
        (january(12), "Recent", 1, 80.0),
        (january(13), "Recent", 1, 60.0),
        (january(13), "Older", 1, 60.0),
        (january(13), "Unknown", 1, None),
    ],
    "release_to_playlist_lag": [(january(1), 2, 1, -4, 15)],
    "daily_record_counts": [
        ("song", january(6), 2, 1, 1, 2),
        ("song", january(12), 1, 1, 1, 3),
        ("song", january(13), 5, 2, 1, 8),
        ("album", january(6), 1, 1, 1, 1),
        ("album", january(12), 1, 1, 1, 2),
        ("album", january(13), 1, 1, 0, 3),
        ("artist", january(6), 1, 1, 1, 1),
        ("artist", january(13), 3, 1, 1, 4),
    ],
    "consistency_report": [
        (table, check, violations)
        for table, counts in {
            "song": (1, 4, 1, 0, 1, 1),
            "album": (0, 1, 0, 0),
            "artist": (0, 2, 1, 1),
        }.items()
        for check, violations in zip(
            ["null_key", "repeated_key", "repeated_in_snapshot", "header_row"]
            + ["orphan_album", "orphan_artist"],
            counts,
            strict=False,
        )
    ],
    "incomplete_snapshots": [
        (0, at(0), 1, 0, 0, 1),
        (20, at(20), 1, 1, 0, 0),
        (21, at(21), 4, 1, 3, 2),
    ],
    "join_fanout_report": [("r1", 6, 3, 18, 10, 30), ("r2", 1, 0, 0, 0, 0)],
    "orphan_songs": [("lost", "gone", "r2", True, True, 1, None)],
    "namesake_artists": [
        ("r1", "Bo", 2, 1, 2),
        ("r1", "Ana", 1, 2, 2),
        ("artist_id", "Ana", 1, 2, 1),
    ],
    "list_staged_files": [
        (FILES[0]["file_key"], "b", "album", 2, X_MD5, at(0)),
        (FILES[1]["file_key"], "c", "album", 2, X_MD5, at(0)),
        (FILES[2]["file_key"], "a", "album", 2, X_MD5, at(1)),
        (FILES[3]["file_key"], "a", "song", 2, X_MD5, at(0)),
        (FILES[4]["file_key"], "é", None, 0, EMPTY_MD5, at(0)),
    ],
    "duplicate_staged_files": [
        (FILES[n]["file_key"], "album", FILES[0]["file_key"], 3) for n in (1, 2)
    ],
    "release_drilldown": [
        ("all", None, None, 2, 2, 60.0),
        ("year", 2024, None, 1, 1, 60.0),
        ("year", 2025, None, 1, 1, 60.0),
        ("month", 2024, 12, 1, 1, 60.0),
        ("month", 2025, 1, 1, 1, 60.0),
    ],
    "flatten_playlist_items": [
        (100_000, 0, 0, 1, "s2", 50, "a1", "r2", None),
        (100_010, 0, 1, 1, "s1", 70, "a1", "r1", FRIDAY),
        (100_010, 2, 1, 1, None, 50, "a1", None, FRIDAY),
    ],
    "playlist_profile": [
        (1, 1, "Hits", at(1), 2, 2, 3.0, 60.0),
        (2, 1, "New", None, 0, 0, None, None),
    ],
    "artist_credits": [("r1", 1, 1, 0, 1), ("r2", 2, 1, 1, 1)],
    # The only two songs with a popularity have the same value, so there is no variance to explain.
    "baseline_metrics": [("album_mean", 2, 0.0, None), ("artist_mean", 2, 0.0, None)],
}

# Partial checks for long reports: (filter condition, selected columns, expected rows).
EXCERPTS = {
    "join_song_artist": (
        "popularity = 40",
        ["artist_name", "copies"],
        [("Bo", 4), ("Ana", 2)],
    ),
    "join_album_song": (
        "song_id = 'rise'",
        ["popularity", "copies"],
        [(99, 2), (40, 4), (60, 2)],
    ),
    "join_star": (
        "popularity = 40",
        ["artist_name", "copies"],
        [("Bo", 8), ("Ana", 4)],
    ),
    "training_null_profile": ("null_count > 0", ["*"], [("album_name", 4, 10)]),
    "dashboard_slicer_totals": (
        "song_category != 'All' AND day_of_week != 'All' AND duration_minutes != 'All'",
        ["*"],
        [
            ("New", "Monday", "3", 1, 1, 80.0),
            ("New", "Monday", "0", 1, 1, 60.0),
            ("Old", "Wednesday", "3", 5, 1, 67.8),
            ("Old", "Unknown", "3", 1, 1, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return DataFolder(tmp_path_factory.mktemp("worked")).add(
        song=SONGS,
        album=ALBUMS,
        artist=ARTISTS,
        playlists=[rows.playlist(1, "Hits"), rows.playlist(2, "New")],
        playlist_fetches=FETCHES,
        staged_files=FILES,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, folder, name):
    assert_same_rows(DATED_JOBS[name](spark, folder), EXPECTED[name])


@pytest.mark.parametrize("name", EXCERPTS)
def test_filtered_report_matches_expected_rows(spark, folder, name):
    condition, columns, expected = EXCERPTS[name]
    assert_same_rows(
        DATED_JOBS[name](spark, folder).where(condition).select(*columns), expected
    )


def test_load_alerts_fire_only_above_double_or_below_half_of_baseline(spark, data):
    daily_counts = [4, 8, 3, 0, 1, 7]
    data.add(
        song=[
            rows.song("s1", 3 * day)
            for day, n in enumerate(daily_counts)
            for _ in range(n)
        ]
    )
    alerts_df = DATED_JOBS["load_alerts"](spark, data.path).orderBy("load_date")
    assert collect_rows(alerts_df, "usual_rows", "status") == [
        (None, "ok"),
        (4.0, "ok"),
        (6.0, "ok"),
        (5.0, "silent"),
        (3.75, "low"),
        (3.2, "high"),
    ]


def test_hot_key_join_counts_are_exact_beyond_64_bits(spark, data):
    num_copies = 2_100_000
    data.add(
        song=[rows.song("s1")], album=[rows.album("a1")], artist=[rows.artist("r1")]
    )
    song_df, album_df, artist_df = (
        df.withColumn(
            "copy", explode(sequence(lit(1), col("snapshot_id") + num_copies))
        )
        for df in Tables(spark, data.path).warehouse.values()
    )
    assert num_copies**3 > 2**63
    assert collect_rows(star.join_star(song_df, album_df, artist_df), "copies") == [
        (num_copies**3,)
    ]
    assert collect_rows(
        compute_join_fanout(song_df, album_df, artist_df), "star_rows"
    ) == [(num_copies**3,)]
