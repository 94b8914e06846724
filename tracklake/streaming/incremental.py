"""Streaming jobs that need the full row history and persist that state in tables.

Deduplicating or joining without a watermark would keep every row in the state store and send a hot
key to a single task. Instead, each micro-batch runs as a regular batch job. Duplicates and join
matches only occur within a snapshot, so each micro-batch reads only the few previous batches that
contain its snapshots.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, window

from tracklake.operators.frames import drop_null_rows
from tracklake.operators.joins import lookup_join, null_safe_anti_join
from tracklake.schemas import DATE, INT, LONG, TEXT, TIMESTAMP, struct
from tracklake.session import cached
from tracklake.sources.ledger import Ledger
from tracklake.sources.store import Outputs, Store
from tracklake.streaming.figures import REFRESH_INTERVAL

# Maps each snapshot to the batches that contain its previously seen rows.
_INDEX_SCHEMA = struct(snapshot_id=LONG, rows_batch=TEXT)


class SongsWithAlbums:
    """Incremental join of songs to albums from the same snapshot, regardless of arrival order."""

    _DATASET = "songs_with_albums"
    _KEY = ["snapshot_id", "album_id"]
    _SONG = ["song_id", "popularity"]
    _ALBUM = ["album_name", "release_date", "total_tracks"]
    _SCHEMA = struct(
        snapshot_id=LONG,
        song_id=TEXT,
        popularity=INT,
        album_id=TEXT,
        album_name=TEXT,
        release_date=DATE,
        total_tracks=INT,
    )

    def __init__(self, store: Store) -> None:
        self.store = store

    def arrivals(self, song_df: DataFrame, album_df: DataFrame) -> DataFrame:
        """Union the song and album streams, dropping rows with a null ``album_id``."""
        tagged_song_df = song_df.select(
            *self._KEY, *self._SONG, lit(True).alias("is_song")
        )
        tagged_album_df = album_df.withColumnRenamed("name", "album_name").select(
            *self._KEY, *self._ALBUM, lit(False).alias("is_song")
        )
        return drop_null_rows(
            tagged_song_df.unionByName(tagged_album_df, allowMissingColumns=True),
            "album_id",
        )

    def add(self, arrivals: DataFrame, batch: str) -> None:
        """Append the joined rows in which the song or the album is new."""
        with _deduplicate_batch(arrivals, self.store, self._DATASET, batch) as (
            new_df,
            seen_df,
            state_updates,
        ):
            joined_df = self._pairs(new_df, new_df.unionByName(seen_df)).union(
                self._pairs(seen_df, new_df)
            )
            self.store.commit(batch, {self._DATASET: joined_df, **state_updates})

    def read(self) -> DataFrame:
        return self.store.read(self._DATASET, self._SCHEMA)

    def _pairs(
        self, song_source_df: DataFrame, album_source_df: DataFrame
    ) -> DataFrame:
        song_df = song_source_df.where(col("is_song")).select(*self._KEY, *self._SONG)
        album_df = album_source_df.where(~col("is_song")).select(
            *self._KEY, *self._ALBUM
        )
        return lookup_join(song_df, album_df, *self._KEY).select(
            *self._SCHEMA.fieldNames()
        )


class ArtistWindows:
    """Artist popularity over a 24-hour window that slides by one refresh interval.

    Reloaded rows are deduplicated. Each micro-batch appends partial aggregates per artist and
    refresh interval, which are merged into windows on read. A late row therefore appends one row
    instead of updating three windows.
    """

    _DATASET = "artist_intervals"
    _SCHEMA = struct(
        artist_id=TEXT, start=TIMESTAMP, observations=LONG, total=LONG, peak=INT
    )

    def __init__(self, store: Store) -> None:
        self.store = store

    def arrivals(self, song_df: DataFrame) -> DataFrame:
        """Select popularity observations from the song stream, dropping rows with nulls."""
        columns = ["snapshot_id", "snapshot_at", "song_id", "artist_id", "popularity"]
        return drop_null_rows(song_df.select(*columns), *columns)

    def add(self, arrivals: DataFrame, batch: str) -> None:
        """Append partial aggregates for the new observations."""
        with _deduplicate_batch(arrivals, self.store, self._DATASET, batch) as (
            new_df,
            _,
            state_updates,
        ):
            totals_df = new_df.groupBy(
                "artist_id", window("snapshot_at", REFRESH_INTERVAL)
            ).agg(
                col("window.start"),
                count("*").alias("observations"),
                F.sum("popularity").alias("total"),
                F.max("popularity").alias("peak"),
            )
            self.store.commit(
                batch, {self._DATASET: totals_df.drop("window"), **state_updates}
            )

    def read(self) -> DataFrame:
        return (
            self.store.read(self._DATASET, self._SCHEMA)
            .groupBy("artist_id", window("start", "24 hours", REFRESH_INTERVAL))
            .agg(
                col("window.start").alias("window_start"),
                F.sum("observations").alias("observations"),
                (F.sum("total") / F.sum("observations")).alias("avg_popularity"),
                F.max("peak").alias("max_popularity"),
            )
            .drop("window")
        )


@contextmanager
def _deduplicate_batch(
    arrivals: DataFrame, store: Store, dataset: str, batch: str
) -> Iterator[tuple[DataFrame, DataFrame, Outputs]]:
    """Yield new rows, previously seen rows of the batch's snapshots, and state to commit."""
    seen_dataset = f"{dataset}_seen_rows"
    index = Ledger(store, f"{dataset}_seen_snapshots", _INDEX_SCHEMA, "snapshot_id")
    with cached(arrivals.select("snapshot_id").distinct()) as snapshot_ids_df:
        seen_batches = (
            index.entries_for(snapshot_ids_df).select("rows_batch").distinct().collect()
        )
        seen_df = store.read(
            seen_dataset, arrivals.schema, [row.rows_batch for row in seen_batches]
        )
        seen_df = seen_df.join(snapshot_ids_df, "snapshot_id", "left_semi")
        with cached(
            null_safe_anti_join(arrivals.distinct(), seen_df, arrivals.columns)
        ) as new_df:
            entries_df = new_df.select(
                "snapshot_id", lit(batch).alias("rows_batch")
            ).distinct()
            yield new_df, seen_df, {seen_dataset: new_df, index.dataset: entries_df}
