"""Test landing, staging and loading. The malformed files are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

from tests.support import rows
from tests.support.compare import assert_same_rows
from tracklake.operators.normalize import decode_snapshots
from tracklake.plans.ingest import queries, sql
from tracklake.sources.tables import Tables

GOOD_SONG = "s1,Song,1000,,50,2025-01-03 04:00:00+00:00,a1,r1"
SONG_FILES = [
    rows.staged("songs_data/good", rows.SONG_HEADER, GOOD_SONG, GOOD_SONG),
    rows.staged(
        "songs_data/header_twice", rows.SONG_HEADER, GOOD_SONG, rows.SONG_HEADER
    ),
    rows.staged(
        "songs_data/number", rows.SONG_HEADER, GOOD_SONG.replace("1000", "3:20")
    ),
    rows.staged("songs_data/short", rows.SONG_HEADER, "s1,Song", GOOD_SONG),
    rows.staged("songs_data/empty"),
    rows.staged("scratch/stray", rows.SONG_HEADER, GOOD_SONG),
]


def test_normalize_songs_keeps_first_occurrence_per_snapshot(spark, data):
    compilation = rows.track_album("a1", artists=[{"id": "various"}])
    document = {
        "Z": {
            "items": [
                rows.item("s1", added_at="2025-01-02T00:00:00Z", album=compilation)
            ]
        },
        "A": {
            "items": [
                rows.item("s1"),
                rows.item("s2", album=rows.track_album("a2", artists=[])),
            ]
        },
    }
    data.add(
        raw_snapshots=[rows.snapshot(0, document), rows.snapshot(1, [rows.item("s1")])]
    )
    songs = queries.normalize_songs(spark, data.path)
    assert_same_rows(
        songs.select("snapshot_id", "song_id", "song_added", "artist_id"),
        [
            (0, "s1", datetime(2025, 1, 2), "various"),
            (0, "s2", datetime(2025, 1, 3, 4), None),
            (1, "s1", datetime(2025, 1, 3, 4), "r1"),
        ],
    )
