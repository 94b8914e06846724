"""Reconcile warehouse batches against their source snapshots and reload any that differ."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when, zeroifnull

from tracklake.functions.csv_text import NULL_WORD
from tracklake.functions.dates import utc_now
from tracklake.operators.frames import union_all, drop_null_rows
from tracklake.operators.joins import broadcast_if_small
from tracklake.operators.normalize import extract_entities, unreadable_snapshots
from tracklake.schemas import Entity
from tracklake.sources.scratch import materialize
from tracklake.sources.store import Store


def repair_warehouse(
    snapshots: DataFrame, tables: Mapping[Entity, DataFrame], store: Store
) -> DataFrame:
    """Write the tables with mismatched batches reloaded and return a report of all checked batches.

    A batch is one table's rows for one of the decoded ``snapshots``. It is reloaded unless it
    exactly matches the rows that loading the snapshot would produce. All other rows are unchanged.
    The three tables and the unreadable snapshots are committed together.
    """
    snapshots = materialize(snapshots)
    readable_ids = drop_null_rows(snapshots, "playlists").select("snapshot_id")
    outputs = {"unrepairable_snapshots": unreadable_snapshots(snapshots)}
    reports = {}
    for entity, records in extract_entities(snapshots).items():
        loaded = records.withColumn("loaded_at", utc_now()).to(entity.table_schema)
        expected = loaded.replace(NULL_WORD, None)
        stored = tables[entity]
        reports[entity] = materialize(
            _reconcile_rows(stored, expected, entity, readable_ids)
        )
        mismatched_batches = reports[entity].where(col("action") == "reloaded")
        mismatched_batches = broadcast_if_small(
            mismatched_batches.select("snapshot_id")
        )
        unchanged_rows = stored.join(mismatched_batches, "snapshot_id", "left_anti")
        reloaded_rows = expected.join(mismatched_batches, "snapshot_id", "left_semi")
        outputs[_place(entity)] = unchanged_rows.unionByName(reloaded_rows).to(
            entity.table_schema
        )

    written = store.replace_all(outputs)
    return union_all(
        report.join(
            written[_place(entity)].groupBy("snapshot_id").count(),
            "snapshot_id",
            "left",
        )
        .withColumn("rows_after", zeroifnull("count"))
        .drop("count")
        for entity, report in reports.items()
    )


def _place(entity: Entity) -> str:
    return f"{entity.table}/batch=repaired"


def _reconcile_rows(
    stored: DataFrame, expected: DataFrame, entity: Entity, snapshot_ids: DataFrame
) -> DataFrame:
    """Count surplus and missing rows for each of ``snapshot_ids`` using a multiset comparison."""
    tagged_rows = stored.withColumn("is_stored", lit(True)).unionByName(
        expected.withColumn("is_stored", lit(False))
    )
    count_diff = col("stored") - col("expected")
    batch_counts = (
        tagged_rows.groupBy("snapshot_id", *entity.columns)
        .agg(
            count_if("is_stored").alias("stored"),
            count_if(~col("is_stored")).alias("expected"),
        )
        .groupBy("snapshot_id")
        .agg(
            F.sum("stored").alias("rows_before"),
            F.sum(greatest(count_diff, lit(0))).alias("surplus_rows"),
            F.sum(greatest(-count_diff, lit(0))).alias("missing_rows"),
        )
    )
    matches_expected = col("surplus_rows") + col("missing_rows") == 0
    return (
        snapshot_ids.withColumn("table_name", lit(entity.table))
        .join(batch_counts, "snapshot_id", "left")
        .fillna(0)
        .withColumn("action", when(matches_expected, "kept").otherwise("reloaded"))
    )
