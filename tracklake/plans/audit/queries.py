"""Entry points for the audit queries.

Cross-stage comparisons require runs that are still retained at every stage. A data directory
stores these runs in the ``traced_`` counterparts of its tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators.normalize import decode_snapshots
from tracklake.plans.audit import census, funnel, repair
from tracklake.schemas import LINK_KEY
from tracklake.sources.store import Store
from tracklake.sources.tables import TRACED_TABLES, Tables


def snapshot_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each traced run from fetch to warehouse and report where it was lost or delayed."""
    tables = Tables(spark, data_dir, **TRACED_TABLES)
    return funnel.build_snapshot_funnel(
        tables.playlist_fetches,
        tables.raw_snapshots,
        tables.staged_files,
        tables.warehouse,
    )


def snapshot_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile snapshot fields and JSON types per day, including fields not in the schema."""
    return census.profile_json_fields(Tables(spark, data_dir).raw_snapshots)


def repair_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    link_key: str = LINK_KEY,
) -> DataFrame:
    """Write a copy of the traced warehouse, reloading missing, duplicated or incorrect batches."""
    tables = Tables(spark, data_dir, **TRACED_TABLES)
    store = Store(spark, output_dir)
    if store.folder == tables.folder:
        raise ValueError(
            "the repaired copy needs another folder than the warehouse itself"
        )
    snapshots = decode_snapshots(tables.raw_snapshots, link_key)
    return repair.repair_warehouse(snapshots, tables.warehouse, store)
