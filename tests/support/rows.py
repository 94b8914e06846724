"""Builders for test input rows. All IDs, names and URLs are synthetic."""

import json
from datetime import date, datetime, timedelta

START = datetime(2025, 1, 6)

SONG_HEADER = (
    "song_id,song_name,duration_ms,url,popularity,song_added,album_id,artist_id"
)
ALBUM_HEADER = "album_id,name,release_date,total_tracks,url"
ARTIST_HEADER = "artist_id,artist_name,external_url"


def run_time(run: int) -> datetime:
    """Return a run's start time. Run 0 is on a Monday at midnight; runs are eight hours apart."""
    return START + timedelta(hours=8 * run)


def song(song_id: str | None, run: int = 0, **values: object) -> dict:
    defaults = {
        "song_name": "Song",
        "duration_ms": 180_000,
        "popularity": 50,
        "song_added": date(2025, 1, 1),
        "album_id": "a1",
        "artist_id": "r1",
    }
    return {"song_id": song_id, **defaults, **_load_metadata(run), **values}


def album(album_id: str | None, run: int = 0, **values: object) -> dict:
    defaults = {"name": "Album", "release_date": date(2024, 3, 8), "total_tracks": 10}
    return {"album_id": album_id, **defaults, **_load_metadata(run), **values}


def artist(artist_id: str | None, run: int = 0, **values: object) -> dict:
    return {
        "artist_id": artist_id,
        "artist_name": "Artist",
        **_load_metadata(run),
        **values,
    }


def item(
    song_id: str | None,
    artist_ids: tuple[str | None, ...] = ("r1",),
    added_at: str | None = "2025-01-03T04:00:00Z",
    **values: object,
) -> dict:
    """Build a playlist item. ``values`` override fields of its track."""
    track = {
        "id": song_id,
        "name": "Song",
        "duration_ms": 180_000,
        "popularity": 50,
        "external_urls": {"web": f"https://example.com/track/{song_id}"},
        "artists": [
            {"id": key, "name": f"Artist {key}", "href": None} for key in artist_ids
        ],
        "album": track_album("a1", artists=[{"id": key} for key in artist_ids[:1]]),
    }
    return {"added_at": added_at, "track": track | values}


def track_album(album_id: str | None, **values: object) -> dict:
    defaults = {
        "name": "Album",
        "release_date": "2024-03-08",
        "total_tracks": 10,
        "external_urls": {"web": f"https://example.com/album/{album_id}"},
        "artists": [{"id": "r1"}],
    }
    return {"id": album_id, **defaults, **values}


def playlist(playlist_id: int, name: str, list_pos: int = 0, **values: object) -> dict:
    return {
        "playlist_id": playlist_id,
        "feed_id": 1,
        "list_pos": list_pos,
        "playlist_name": name,
        "playlist_link": f"https://example.com/playlist/p{playlist_id}",
        **values,
    }


def fetch(
    playlist_id: int, run: int, items: list | None, attempt: int = 0, **values: object
) -> dict:
    """Build a playlist fetch row. ``items=None`` represents a failed API call."""
    return {
        "fetch_id": (playlist_id * 10_000 + run) * 10 + attempt,
        "snapshot_id": run,
        "playlist_id": playlist_id,
        "fetched_at": run_time(run) + timedelta(seconds=attempt),
        "payload": None if items is None else {"items": items},
        **values,
    }


def snapshot(run: int, body: str | list | dict, **values: object) -> dict:
    """Build a raw snapshot row from text, one playlist's items, or payloads by playlist name."""
    if isinstance(body, list):
        body = {"Hits": {"items": body}}
    return {
        "snapshot_id": run,
        "file_key": f"raw_data/to_process/raw_{run}.json",
        "snapshot_at": run_time(run),
        "landed_at": run_time(run),
        "body": body if isinstance(body, str) else json.dumps(body),
        **values,
    }


def staged(relative_path: str, *lines: str, run: int = 0, **values: object) -> dict:
    """Build a staged file row for a relative path such as ``songs_data/one``."""
    return {
        "file_key": f"transformed_data/{relative_path}",
        "snapshot_id": run,
        "modified_at": run_time(run),
        "body": "".join(f"{line}\n" for line in lines),
        **values,
    }


def _load_metadata(run: int) -> dict:
    run_start = run_time(run)
    return {
        "snapshot_id": run,
        "snapshot_at": run_start,
        "loaded_at": run_start + timedelta(minutes=1),
    }
