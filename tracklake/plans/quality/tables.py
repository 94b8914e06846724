"""Data quality checks for the warehouse tables, whose primary and foreign keys are not enforced."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tracklake.operators.frames import union_all, drop_null_rows
from tracklake.operators.joins import WEIGHT, count_occurrences, lookup_join
from tracklake.schemas import ALBUM, ARTIST, ENTITIES, SONG, Entity
from tracklake.sources.scratch import materialize

WarehouseTables = Mapping[Entity, DataFrame]


def preview(tables: WarehouseTables, n: int = 10) -> DataFrame:
    """Return up to ``n`` arbitrary rows from each table, along with the table's row count."""
    return union_all(
        df.limit(n).select(
            lit(entity.table).alias("table_name"),
            df.agg(F.count("*")).scalar().alias("row_count"),
            col(entity.id_column).alias("entity_id"),
            col(entity.name_column).alias("entity_name"),
            "snapshot_id",
        )
        for entity, df in tables.items()
    )


def daily_record_counts(tables: WarehouseTables) -> DataFrame:
    """Count rows, snapshots, new ids and cumulative rows per table and load date."""
    all_rows = _union_tables(tables)
    keys = ["table_name", "load_date"]
    daily_counts = all_rows.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        count_distinct("snapshot_id").alias("snapshot_count"),
    )
    first_loads = (
        drop_null_rows(all_rows, "id")
        .groupBy("table_name", "id")
        .agg(F.min("load_date").alias("load_date"))
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("load_date")
    return (
        daily_counts.join(count_occurrences(first_loads, keys, "new_ids"), keys, "left")
        .fillna(0, "new_ids")
        .withColumn("total_rows", F.sum("row_count").over(cumulative_window))
    )


def load_alerts(tables: WarehouseTables, factor: float = 2.0) -> DataFrame:
    """Compare each table's daily row count with its average over the previous seven days.

    ``status`` is ``silent`` when no rows were loaded, and ``low`` or ``high`` when the count is off
    by more than a factor of ``factor``. Dates range from a table's first load to the latest load of
    any table, so a stalled loader is detected.
    """
    keys = ["table_name", "load_date"]
    daily_counts = materialize(
        count_occurrences(_union_tables(tables), keys, "row_count")
    )
    max_load_date = daily_counts.agg(F.max("load_date")).scalar()
    date_spine = (
        daily_counts.groupBy("table_name")
        .agg(F.min("load_date").alias("first_day"))
        .withColumn("last_day", max_load_date)
        .select(
            "table_name", explode(sequence("first_day", "last_day")).alias("load_date")
        )
    )
    trailing_window = (
        Window.partitionBy("table_name").orderBy("load_date").rowsBetween(-7, -1)
    )
    row_count = col("row_count")
    baseline = col("usual_rows")
    status = (
        when(row_count == 0, "silent")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("ok")
    )
    return (
        date_spine.join(daily_counts, keys, "left")
        .fillna(0, "row_count")
        .withColumn("usual_rows", avg(row_count).over(trailing_window))
        .withColumn("status", status)
    )


def consistency_report(tables: WarehouseTables) -> DataFrame:
    """Count ``violations`` of each key and referential integrity check; passing checks report 0."""
    row_count = col("copies")
    reports = []
    for entity, df in tables.items():
        key = col(entity.id_column)
        key_counts = df.groupBy(key).agg(
            F.count("*").alias("copies"),
            count_distinct("snapshot_id").alias("snapshots"),
        )
        checks = {
            "null_key": when(key.isNull(), row_count),
            "repeated_key": when(key.isNotNull(), row_count - 1),
            "repeated_in_snapshot": when(key.isNotNull(), row_count - col("snapshots")),
            "header_row": when(key == entity.id_column, row_count),
        }
        reports.append(_count_violations(key_counts, entity, checks))
    for parent in (ALBUM, ARTIST):
        join_key = parent.id_column
        song_counts = count_occurrences(
            drop_null_rows(tables[SONG], join_key), [join_key], "copies"
        )
        orphans = song_counts.join(
            tables[parent].select(join_key).distinct(), join_key, "left_anti"
        )
        reports.append(
            _count_violations(orphans, SONG, {f"orphan_{parent.table}": row_count})
        )
    return union_all(reports)


def incomplete_snapshots(tables: WarehouseTables) -> DataFrame:
    """Find snapshots that are missing from a table or lack albums that their songs reference."""
    all_rows = union_all(
        df.select(
            "snapshot_id",
            "snapshot_at",
            lit(entity.table).alias("table_name"),
            (lit(None) if entity is ARTIST else col("album_id")).alias("album_id"),
        )
        for entity, df in tables.items()
    )
    filters = {
        f"{entity.table}_rows": col("table_name") == entity.table for entity in ENTITIES
    }
    album_is_missing = col("album_id").isNotNull() & (col("album_rows") == 0)
    return (
        all_rows.groupBy("snapshot_id", "album_id")
        .agg(
            F.min("snapshot_at").alias("snapshot_at"),
            *[count_if(condition).alias(name) for name, condition in filters.items()],
        )
        .groupBy("snapshot_id")
        .agg(
            F.min("snapshot_at").alias("snapshot_at"),
            *[F.sum(name).alias(name) for name in filters],
            count_if(album_is_missing).alias("missing_albums"),
        )
        .where((least(*filters) == 0) | (col("missing_albums") > 0))
    )


def compute_join_fanout(
    song: DataFrame, album: DataFrame, artist: DataFrame
) -> DataFrame:
    """Compute per-artist row counts for joins without deduplication, without running those joins.

    The join counts are decimals because they can overflow 64 bits for a heavily skewed artist.
    """
    song_counts = count_occurrences(
        drop_null_rows(song, "artist_id"), ["artist_id", "album_id"], "song_rows"
    )
    album_counts = count_occurrences(album, ["album_id"], "album_rows")
    artist_counts = count_occurrences(artist, ["artist_id"], "artist_rows")
    song_rows = col("song_rows").cast(WEIGHT)
    artist_rows = zeroifnull("artist_rows")
    return (
        lookup_join(song_counts, album_counts, "album_id", how="left")
        .groupBy("artist_id")
        .agg(
            F.sum("song_rows").alias("song_rows"),
            F.sum(song_rows * zeroifnull("album_rows")).alias("pairs"),
        )
        .join(artist_counts, "artist_id", "left")
        .select(
            "artist_id",
            "song_rows",
            artist_rows.alias("artist_rows"),
            (song_rows * artist_rows).alias("song_artist_rows"),
            col("pairs").alias("song_album_rows"),
            (col("pairs") * artist_rows).alias("star_rows"),
        )
    )


def orphan_songs(song: DataFrame, album: DataFrame, artist: DataFrame) -> DataFrame:
    """Find songs that inner joins drop because their album or artist is not in any snapshot."""
    keys = ["song_id", "album_id", "artist_id"]
    songs = (
        drop_null_rows(song, "song_id")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("song_rows"), F.max("popularity").alias("max_popularity")
        )
    )
    for entity, df in ((ALBUM, album), (ARTIST, artist)):
        parent_keys = df.select(
            entity.id_column, lit(False).alias(f"{entity.table}_missing")
        )
        songs = lookup_join(songs, parent_keys.distinct(), entity.id_column, how="left")
    return (
        songs.fillna(True, ["album_missing", "artist_missing"])
        .where(col("album_missing") | col("artist_missing"))
        .select(*keys, "album_missing", "artist_missing", "song_rows", "max_popularity")
    )


def namesake_artists(artist: DataFrame) -> DataFrame:
    """Find artists that grouping by name would merge (shared name) or split (multiple names)."""
    names = count_occurrences(
        drop_null_rows(artist, "artist_id"), ["artist_id", "artist_name"], "artist_rows"
    )
    # Wrap the name in a struct to make the join null-safe.
    names = materialize(names).withColumn("name", struct("artist_name"))
    id_counts = lookup_join(
        names, count_occurrences(names, ["name"], "ids_of_name"), "name"
    )
    return (
        lookup_join(
            id_counts,
            count_occurrences(names, ["artist_id"], "names_of_id"),
            "artist_id",
        )
        .where(greatest("ids_of_name", "names_of_id") > 1)
        .select("artist_id", "artist_name", "artist_rows", "ids_of_name", "names_of_id")
    )


def _union_tables(tables: WarehouseTables) -> DataFrame:
    return union_all(
        df.select(
            lit(entity.table).alias("table_name"),
            col(entity.id_column).alias("id"),
            "snapshot_id",
            to_date("loaded_at").alias("load_date"),
        )
        for entity, df in tables.items()
    )


def _count_violations(
    df: DataFrame, entity: Entity, checks: Mapping[str, Column]
) -> DataFrame:
    totals = [zeroifnull(F.sum(count)).alias(name) for name, count in checks.items()]
    return df.agg(lit(entity.table).alias("table_name"), *totals).unpivot(
        "table_name", list(checks), "check_name", "violations"
    )
