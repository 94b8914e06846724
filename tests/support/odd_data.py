"""A small synthetic dataset with frequent nulls, ties, duplicates and malformed files."""

import json
import random
from datetime import date, timedelta

from tests.support import rows
from tracklake.schemas import ALBUM, ARTIST, SONG, Entity

NAMES = [None, "", "NULL", "0", " x ", "x", "X", 'a "b", c', "two\nlines", "\\"]
# One letter in NFC and NFD forms, and two characters that sort differently in UTF-8 and UTF-16.
NAMES += ["\u00e9", "e\u0301", "\uff5e", "\U0001f3ba"]
RUNS = range(-9, 36)

_DAYS = [
    None,
    date(1970, 1, 1),
    date(2024, 2, 29),
    date(2025, 1, 5),
    date(2025, 1, 6),
    date(2026, 1, 1),
]
_INSTANTS = [
    None,
    "",
    "soon",
    "2025-01-03",
    "2025-03-09T02:30:00Z",
    "2025-01-03T23:30:00.5-02:00",
]
_RELEASES = [
    None,
    "",
    "0000",
    "1600",
    "1999",
    "1999-07",
    "2024-02-29",
    "2023-02-30",
    "2024-11-01 x",
]
_MALFORMED_BODIES = [
    "",
    " ",
    "[]",
    "{}",
    "null",
    '{"A": {"items": [',
    "{} trailing",
    "{'A': null}",
]


class EdgeCaseDataGenerator:
    """Generate edge-case tables deterministically from ``seed``."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        return {
            "playlists": self._playlists(),
            "playlist_fetches": self._with_copies(self._fetches()),
            "raw_snapshots": self._snapshots(),
            "staged_files": self._staged_files(),
            "song": self._warehouse_rows(SONG, 900),
            "album": self._warehouse_rows(ALBUM, 150),
            "artist": self._warehouse_rows(ARTIST, 40),
        }

    def _pick(self, *options: object) -> object:
        return self._random.choice(options)

    def _times(self, max_count: int) -> range:
        return range(self._random.randint(0, max_count))

    def _id(self, prefix: str, cardinality: int, header: str) -> str | None:
        """Return a random ID, skewed so that about a third of all IDs share one hot key."""
        if self._random.random() < 0.1:
            return self._pick(None, "", header, f"{prefix.upper()}1")
        return f"{prefix}{self._pick(0, *[self._random.randrange(cardinality)] * 2)}"

    def _with_copies(self, records: list[dict]) -> list[dict]:
        records = records + self._random.sample(records, len(records) // 8)
        return self._random.sample(records, len(records))

    def _record(self, entity: Entity) -> dict:
        values = {
            "song_id": self._id("s", 90, "song_id"),
            "album_id": self._id("a", 24 if entity is SONG else 20, "album_id"),
            "artist_id": self._id("r", 30, "artist_id"),
            "duration_ms": self._pick(None, -1, 0, 59_999, 60_000, 200_000, 2**31 - 1),
            "popularity": self._pick(None, 0, 100, *range(40, 52)),
            "song_added": self._pick(*_DAYS),
            "name": self._pick(*NAMES, *["Usual"] * 40),
            "release_date": self._pick(*_DAYS, *[date(2024, 12, 20)] * 20),
            "total_tracks": self._pick(None, 1, *[12] * 8),
            "url": self._pick(None, *["https://example.com"] * 4),
        }
        return {name: values.get(name, self._pick(*NAMES)) for name in entity.columns}

    def _warehouse_rows(self, entity: Entity, count: int) -> list[dict]:
        rows_by_key = {}
        for index in range(count):
            record = self._record(entity)
            run = self._pick(*RUNS)
            snapshot_id = (run * 37) % 101
            snapshot_at = rows.run_time(run - run % 4 // 3)
            for _ in range(self._pick(1, 1, 2)):
                loaded_at = snapshot_at + timedelta(
                    seconds=self._pick(-0.5, 20, 3600.9, 3601, 3e5)
                )
                key = index if entity is ARTIST else record[entity.id_column]
                lineage = {"snapshot_id": snapshot_id, "snapshot_at": snapshot_at}
                rows_by_key[key, snapshot_id, loaded_at] = {
                    **record,
                    **lineage,
                    "loaded_at": loaded_at,
                }
        return self._with_copies(list(rows_by_key.values()))

    def _item(self) -> dict | None:
        song = self._record(SONG)
        album = self._record(ALBUM)
        artists = [
            {
                "id": self._id("r", 3000, "artist_id"),
                "name": self._pick(*NAMES),
                "href": None,
            }
            for _ in self._times(2)
        ]
        track_album = rows.track_album(
            album["album_id"],
            name=album["name"],
            release_date=self._pick(*_RELEASES),
            artists=self._pick(
                None, [], [{"id": song["artist_id"]}], [{"id": "r0"}, {"id": "r1"}]
            ),
        )
        item = rows.item(
            self._pick(song["song_id"], song["song_id"], self._id("new", 5, "s1")),
            added_at=self._pick(*_INSTANTS),
            name=song["song_name"],
            duration_ms=song["duration_ms"],
            popularity=song["popularity"],
            album=self._pick(None, *[track_album] * 6),
        )
        item["track"]["artists"] = self._pick(
            None, [None, *artists], artists * 2, artists
        )
        return self._pick(None, {"added_at": None, "track": None}, *[item] * 12)

    def _payload(self) -> dict | None:
        payload = {"items": [self._item() for _ in self._times(9)]}
        return self._pick(None, {"items": None}, *[payload] * 6)

    def _playlists(self) -> list[dict]:
        links = ["https://example.com/p/x?si=1", "https://example.com/p/", "bare"]
        return [
            rows.playlist(
                key, self._pick(*NAMES[1:9]), key % 3, playlist_link=self._pick(*links)
            )
            for key in range(1, 12)
        ]

    def _fetches(self) -> list[dict]:
        return [
            rows.fetch(key, run, None, attempt)
            | {
                "fetched_at": rows.run_time(run) + timedelta(hours=self._pick(0, 0, 4)),
                "payload": self._payload(),
            }
            for key in range(9)
            for run in self._random.sample(range(14), 9)
            for attempt in range(self._pick(1, 1, 2))
        ]

    def _snapshots(self) -> list[dict]:
        documents = [
            json.dumps(
                {name: self._payload() for name in self._random.sample(NAMES[1:], 3)}
                | self._pick({}, {"Down": {"error": {"status": 503}}}),
                indent=self._pick(None, 1),
                ensure_ascii=self._pick(True, False),
            )
            for _ in range(20)
        ]
        return [
            rows.snapshot(run, body)
            for run, body in enumerate(documents + _MALFORMED_BODIES)
        ]

    def _field(self, value: object) -> str:
        if value is None:
            return self._pick("", "  ", "NULL", '"NULL"')
        text = str(value) + (
            self._pick("", " 04:00:00+00:00") if isinstance(value, date) else ""
        )
        quoted = '"' + text.replace('"', '""') + '"'
        if not text or text != text.strip() or set(text) & set('",\n'):
            return quoted
        return self._pick(text, text, f" {text}  ", quoted)

    def _line(self, entity: Entity) -> str:
        fields = [self._field(value) for value in self._record(entity).values()]
        bad_value = self._pick(
            "1.5", "2147483648", '""', '" 1"', "2023-02-30", "2024-1-1"
        )
        bad_rows = [
            fields[:-1],
            [*fields, ""],
            entity.columns,
            [*fields[:2], bad_value, *fields[3:]],
        ]
        return ",".join(self._pick(*bad_rows, [], [" "], *[fields] * 40))

    def _staged_files(self) -> list[dict]:
        files = [
            rows.staged("scratch/stray", rows.SONG_HEADER),
            rows.staged("Songs_data/case", "x"),
        ]
        for entity in (SONG, ALBUM, ARTIST):
            bodies = [
                "\n".join(
                    [
                        ",".join(entity.columns),
                        *[self._line(entity) for _ in self._times(8)],
                    ]
                )
                + self._pick("", "\n")
                for _ in range(14)
            ]
            files += [
                rows.staged(
                    f"{entity.folder}/{index}", run=self._pick(0, 30, 40), body=body
                )
                for index, body in enumerate(
                    ["", "", "\n\n" + bodies[1], bodies[0], *bodies]
                )
            ]
        return files
