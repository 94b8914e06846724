"""Incrementally maintained tables.

Each merge is idempotent, computes only the affected rows and commits them atomically.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tracklake.operators.frames import union_all, drop_null_rows
from tracklake.operators.joins import null_safe_anti_join
from tracklake.operators.latest import (
    RECENCY_COLUMNS,
    get_current_albums,
    current_songs,
    get_latest_records,
)
from tracklake.operators.staged_records import (
    OnError,
    extract_bad_records,
    extract_loadable_records,
    parse_files,
)
from tracklake.plans.dashboard.views import compute_album_totals
from tracklake.schemas import (
    ALBUM,
    BAD_RECORDS,
    INT,
    LONG,
    SONG,
    TEXT,
    TIMESTAMP,
    struct,
)
from tracklake.session import cached
from tracklake.sources.keyed_table import KeyedTable
from tracklake.sources.ledger import Ledger
from tracklake.sources.store import Store
from tracklake.sources.tables import repartition_by_size

# ``loaded_at`` is set when a load starts, so its rows may become visible up to this much later.
_LONGEST_LOAD = timedelta(days=1)


class LoadProgress:
    """Tracks the ``loaded_at`` high watermark of the warehouse rows merged into a table."""

    def __init__(self, table: KeyedTable) -> None:
        self._store = table.store
        self._dataset = f"{table.name}_progress"

    def resume_from(self) -> datetime | None:
        """Return the watermark minus a lookback for late rows, or None if there is no watermark."""
        watermark = self._store.read(self._dataset, struct(loaded_at=TIMESTAMP)).first()
        return watermark and watermark.loaded_at - _LONGEST_LOAD

    def record(self, *merged_dfs: DataFrame) -> None:
        """Advance the watermark. If a job fails before this, its rows are safely merged again."""
        stored = self._store.read(self._dataset, struct(loaded_at=TIMESTAMP))
        load_times = union_all([stored, *[df.select("loaded_at") for df in merged_dfs]])
        watermark = load_times.agg(F.max("loaded_at").alias("loaded_at"))
        self._store.add_version({self._dataset: drop_null_rows(watermark, "loaded_at")})


class CurrentSongs:
    """The latest record for each song, with the merge ``action`` that wrote it."""

    _VALUES = [*SONG.columns[1:], *RECENCY_COLUMNS]

    def __init__(self, store: Store) -> None:
        schema = struct(SONG.table_schema, action=TEXT)
        self.table = KeyedTable(store, "current_songs", schema, ["song_id"])

    def initialize(self, song: DataFrame) -> None:
        """Create the table from warehouse rows if it does not exist."""
        if not self.table.exists():
            self.table.upsert(
                current_songs(song, *self._VALUES).withColumn("action", lit("kept"))
            )

    def merge(self, song: DataFrame) -> None:
        """Upsert newly loaded rows. Late rows from older snapshots never overwrite newer ones."""
        stored = self.table.read().select(
            "song_id", F.struct(*RECENCY_COLUMNS).alias("stored")
        )
        action = when(col("stored").isNull(), "inserted").when(
            F.struct(*RECENCY_COLUMNS) > col("stored"), "updated"
        )
        incoming = current_songs(song, *self._VALUES).join(stored, "song_id", "left")
        self.table.upsert(
            drop_null_rows(incoming.withColumn("action", action), "action")
        )


class AlbumDimension:
    """One row per album, with when its values were last seen and the ``action`` that set them."""

    _VALUES = ALBUM.columns[1:]
    _QUARANTINE = "bad_album_records"
    _ARRIVALS = "album_arrivals"
    _ARRIVAL = struct(ALBUM.schema, seen_at=TIMESTAMP, file_key=TEXT, record_no=LONG)

    def __init__(self, store: Store) -> None:
        schema = struct(ALBUM.schema, seen_at=TIMESTAMP, action=TEXT)
        self.table = KeyedTable(store, "album_dimension", schema, ["album_id"])
        self._files = Ledger(store, "album_files", struct(file_key=TEXT), "file_key")

    def initialize(self, album: DataFrame) -> None:
        """Create the table from warehouse rows if it does not exist."""
        if not self.table.exists():
            albums = get_current_albums(album, *self._VALUES, "snapshot_at")
            self.table.upsert(
                albums.withColumns(
                    {"seen_at": col("snapshot_at"), "action": lit("kept")}
                )
            )

    def quarantine(self) -> DataFrame:
        """Return the quarantined records from the files merged so far."""
        return self.table.store.read(self._QUARANTINE, BAD_RECORDS)

    def merge_files(self, chunks: Iterable[DataFrame]) -> None:
        """Upsert valid records from unprocessed album files and quarantine invalid ones.

        Each chunk of files is parsed, deduplicated to its latest records and committed separately.
        All chunks are then merged together, so the result does not depend on chunk boundaries.

        A newer record with unchanged values only advances ``seen_at``, so that a late-arriving file
        with an intermediate timestamp cannot overwrite it.
        """
        store = self.table.store
        for staged_files in chunks:
            self._take_files(staged_files)
        if store.batches_of(self._ARRIVALS, last=1):
            incoming = self._latest(store.read(self._ARRIVALS, self._ARRIVAL))
            self.table.upsert(self._changes(incoming))
            store.commit(store.next_batch("clear"), {}, {self._ARRIVALS: None})

    def _take_files(self, staged_files: DataFrame) -> None:
        batch = self.table.store.next_batch("arrivals")
        with (
            self._files.unlisted(staged_files) as new_files,
            cached(
                parse_files(repartition_by_size(new_files, "file_key"), [ALBUM])
            ) as parsed,
        ):
            if not parsed.isEmpty():
                records = drop_null_rows(
                    extract_loadable_records(parsed, ALBUM, OnError.CONTINUE),
                    "album_id",
                )
                records = records.withColumnRenamed("modified_at", "seen_at")
                outputs = {
                    self._ARRIVALS: self._latest(records),
                    self._QUARANTINE: extract_bad_records(parsed),
                    self._files.dataset: parsed.select("file_key"),
                }
                self.table.store.commit(batch, outputs)

    def _latest(self, records: DataFrame) -> DataFrame:
        order_by = ["seen_at", "file_key", "record_no"]
        return get_latest_records(
            records, ["album_id"], [*self._VALUES, *order_by], order_by
        )

    def _changes(self, incoming: DataFrame) -> DataFrame:
        values = F.struct(*self._VALUES)
        stored = self.table.read().select(
            "album_id",
            F.struct(values.alias("values"), "seen_at", "action").alias("stored"),
        )
        is_new = col("stored").isNull()
        action = (
            when(is_new, "inserted")
            .when(values.eqNullSafe(col("stored.values")), col("stored.action"))
            .otherwise("updated")
        )
        return (
            incoming.join(stored, "album_id", "left")
            .where(is_new | (col("seen_at") > col("stored.seen_at")))
            .withColumn("action", action)
        )


class AlbumPerformance:
    """The materialized album performance view.

    A sum of distinct values cannot be updated from the sum alone, so each album's distinct names
    and popularity values are stored with it. A refresh appends new values and recomputes only the
    affected albums.
    """

    _NAMES = struct(album_id=TEXT, name=TEXT)
    _SCORES = struct(album_id=TEXT, popularity=INT)
    _KEYS = ["album_id", "album_name"]

    def __init__(self, store: Store) -> None:
        schema = struct(album_id=TEXT, album_name=TEXT, total_popularity=LONG)
        self.table = KeyedTable(store, "album_performance", schema, self._KEYS)

    def refresh(self, album: DataFrame, song: DataFrame) -> None:
        """Refresh the view from newly loaded album and song rows, creating it on the first call."""
        names = self.table.store.read("album_names", self._NAMES)
        scores = self.table.store.read("album_scores", self._SCORES)
        with (
            cached(_find_new_rows(album, names)) as new_names,
            cached(_find_new_rows(song, scores)) as new_scores,
        ):
            affected_ids = new_names.select("album_id").union(
                new_scores.select("album_id")
            )
            totals = compute_album_totals(
                names.join(affected_ids, "album_id", "left_semi").union(new_names),
                scores.join(affected_ids, "album_id", "left_semi").union(new_scores),
            )
            state_updates = {"album_names": new_names, "album_scores": new_scores}
            self.table.upsert(totals, alongside=state_updates)

    def compared_with(self, previous: DataFrame) -> DataFrame:
        """Return the view with ``previous_total`` and ``is_new`` relative to a previous version."""
        join_key = F.struct(*self._KEYS).alias("key")
        previous_totals = previous.select(
            join_key,
            col("total_popularity").alias("previous_total"),
            lit(False).alias("is_new"),
        )
        current = self.table.read().select("*", join_key)
        return (
            current.join(previous_totals, "key", "left")
            .drop("key")
            .fillna(True, "is_new")
        )


def _find_new_rows(rows: DataFrame, stored: DataFrame) -> DataFrame:
    distinct_rows = drop_null_rows(rows, "album_id").select(*stored.columns).distinct()
    return null_safe_anti_join(distinct_rows, stored, stored.columns)
