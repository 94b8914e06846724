"""Schemas for each stage of the playlist snapshot pipeline.

Timestamps are stored as ``TIMESTAMP_NTZ`` in UTC, so results do not depend on the session time
zone.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Default ``external_urls`` field to read the URL from. Jobs can override it.
LINK_KEY = "web"


def payload_schema(link_key: str = LINK_KEY) -> StructType:
    """Build the schema of the fields read from the music service's playlist API response."""
    external_urls = struct(**{link_key: TEXT})
    album = struct(
        id=TEXT,
        name=TEXT,
        release_date=TEXT,
        total_tracks=INT,
        external_urls=external_urls,
        artists=ArrayType(struct(id=TEXT)),
    )
    track = struct(
        id=TEXT,
        name=TEXT,
        duration_ms=INT,
        popularity=INT,
        external_urls=external_urls,
        artists=ArrayType(struct(id=TEXT, name=TEXT, href=TEXT)),
        album=album,
    )
    return struct(items=ArrayType(struct(added_at=TEXT, track=track)))


# The API response for one playlist, and all of a run's responses keyed by playlist name.
PAYLOAD = payload_schema()
SNAPSHOT_DOCUMENT = MapType(TEXT, PAYLOAD)

PLAYLISTS = struct(
    playlist_id=LONG, feed_id=LONG, list_pos=INT, playlist_name=TEXT, playlist_link=TEXT
)
PLAYLIST_FETCHES = struct(
    fetch_id=LONG,
    snapshot_id=LONG,
    playlist_id=LONG,
    fetched_at=TIMESTAMP,
    payload=PAYLOAD,
)
RAW_SNAPSHOTS = struct(
    snapshot_id=LONG,
    file_key=TEXT,
    snapshot_at=TIMESTAMP,
    landed_at=TIMESTAMP,
    body=TEXT,
)
STAGED_FILES = struct(file_key=TEXT, snapshot_id=LONG, modified_at=TIMESTAMP, body=TEXT)

# Lineage columns that link a record to the run that fetched it.
SNAPSHOT_TRACE = struct(snapshot_id=LONG, snapshot_at=TIMESTAMP)

UNREADABLE_SNAPSHOTS = struct(SNAPSHOT_TRACE, file_key=TEXT, reason=TEXT, body=TEXT)
BAD_RECORDS = struct(
    file_key=TEXT,
    record_no=LONG,
    table_name=TEXT,
    reason=TEXT,
    column_name=TEXT,
    fields=ArrayType(TEXT),
)
LOAD_HISTORY = struct(
    file_key=TEXT,
    table_name=TEXT,
    status=TEXT,
    rows_parsed=LONG,
    rows_loaded=LONG,
    error_count=LONG,
    first_error_record=LONG,
    first_error_reason=TEXT,
)


@dataclass(frozen=True)
class Entity:
    """A record type extracted from a snapshot: song, album or artist.

    ``label`` is the entity's name in staging paths. ``schema`` lists its source columns in file
    order, starting with the ID and name columns.
    """

    table: str
    label: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def name_column(self) -> str:
        return self.columns[1]

    @property
    def folder(self) -> str:
        return f"{self.label}_data"

    @property
    def table_schema(self) -> StructType:
        return struct(self.schema, SNAPSHOT_TRACE, loaded_at=TIMESTAMP)


SONG = Entity(
    table="song",
    label="songs",
    schema=struct(
        song_id=TEXT,
        song_name=TEXT,
        duration_ms=INT,
        url=TEXT,
        popularity=INT,
        song_added=DATE,
        album_id=TEXT,
        artist_id=TEXT,
    ),
)
ALBUM = Entity(
    table="album",
    label="album",
    schema=struct(
        album_id=TEXT, name=TEXT, release_date=DATE, total_tracks=INT, url=TEXT
    ),
)
ARTIST = Entity(
    table="artist",
    label="artist",
    schema=struct(artist_id=TEXT, artist_name=TEXT, external_url=TEXT),
)
ENTITIES = (SONG, ALBUM, ARTIST)
