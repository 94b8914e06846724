"""Training and scoring examples. Every example DataFrame includes ``EXAMPLE_COLUMNS``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, when

from tracklake.functions.dates import EPOCH, parse_added_at, parse_release_date
from tracklake.functions.hashing import stable_fraction
from tracklake.functions.tracks import first_artist_id
from tracklake.operators.frames import drop_null_rows
from tracklake.operators.joins import lookup_join
from tracklake.schemas import DATE, INT, TEXT

LABEL = "popularity"
SEED = 42
TEST_FRACTION = 0.2

_SONG_COLUMNS = ["song_id", "song_name", "duration_ms", LABEL, "song_added"]
EXAMPLE_COLUMNS = [
    *_SONG_COLUMNS,
    "album_name",
    "release_date",
    "total_tracks",
    "artist_name",
]

_FILL_VALUES = {INT: 0, TEXT: "0", DATE: EPOCH.date()}


def build_training_frame(
    song: DataFrame, album: DataFrame, artist: DataFrame
) -> DataFrame:
    """Join songs to their albums and artists and return the distinct examples.

    Each table is deduplicated first; otherwise the join output would grow cubically with the
    number of snapshots.
    """
    songs = song.select(*_SONG_COLUMNS, "album_id", "artist_id").distinct()
    albums = album.select(
        "album_id", col("name").alias("album_name"), "release_date", "total_tracks"
    ).distinct()
    artists = artist.select("artist_id", "artist_name").distinct()
    joined = lookup_join(lookup_join(songs, albums, "album_id"), artists, "artist_id")
    return joined.select(*EXAMPLE_COLUMNS).distinct()


def build_song_examples(catalog: DataFrame) -> DataFrame:
    """Return one example per song in the current catalog with a non-null popularity."""
    return drop_null_rows(catalog, LABEL).select(*EXAMPLE_COLUMNS)


def build_item_examples(items: DataFrame, *extra_columns: str) -> DataFrame:
    """Build examples from playlist items (``added_at``, ``track``), dropping null track ids.

    As in the warehouse, the artist is the album's first artist. The artist name is looked up in
    the track's credits.
    """
    artist_id = first_artist_id(col("track.album.artists"))
    credit = get(F.filter("track.artists", lambda artist: artist["id"] == artist_id), 0)
    return drop_null_rows(items, "track.id").select(
        col("track.id").alias("song_id"),
        col("track.name").alias("song_name"),
        "track.duration_ms",
        "track.popularity",
        parse_added_at(col("added_at")).cast(DATE).alias("song_added"),
        col("track.album.name").alias("album_name"),
        parse_release_date(col("track.album.release_date")).alias("release_date"),
        "track.album.total_tracks",
        credit["name"].alias("artist_name"),
        artist_id.alias("artist_id"),
        *extra_columns,
    )


def fill_missing(examples: DataFrame, *columns: str) -> DataFrame:
    """Fill nulls with 0, ``"0"`` or 1970-01-01 by data type, in ``EXAMPLE_COLUMNS`` by default."""
    return examples.withColumns(
        {
            name: coalesce(name, lit(_FILL_VALUES[examples.schema[name].dataType]))
            for name in columns or EXAMPLE_COLUMNS
        }
    )


def train_test_split(
    examples: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column, ``train`` or ``test``, based on a hash of each row's values.

    Rows for the same song can land in both splits, and this leakage makes test metrics optimistic.
    Cross-validation by song gives a stricter estimate.
    """
    is_test = stable_fraction(EXAMPLE_COLUMNS, seed, "split") < test_fraction
    return examples.withColumn("split", when(is_test, "test").otherwise("train"))
