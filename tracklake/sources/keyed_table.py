"""A persisted table with one current row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tracklake.sources.catalog import create_namespace, parquet_source_sql, namespace_of
from tracklake.sources.store import Outputs, Store, empty_frame

_MAX_CHANGES = 16
# Empty placeholder batch that lets readers infer the schema when no changes are pending.
_NO_CHANGES = "batch=none"


class KeyedTable:
    """A plain Parquet table that supports upserts using merge-on-read.

    Changed rows are first committed to a change log, then compacted into the base table. A batch
    job compacts immediately. A stream compacts only periodically and on termination, so the cost of
    a micro-batch is proportional to its changes. Between compactions, the view created by
    :meth:`create_view` returns the current rows.
    """

    def __init__(
        self, store: Store, name: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        self.store = store
        self.name = name
        self._schema = schema
        self._keys = list(keys)
        self._changes = f"{name}_changes"

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return self.store.files.exists(self.store.path(self.name))

    def read(self) -> DataFrame:
        """Return the current rows. Consume them before the next upsert, which may move files."""
        spark = self.store.spark
        if self._unfolded():
            return spark.sql(self._current_rows_sql())
        return self.store.read(self.name, self._schema)

    def upsert(self, updates_df: DataFrame, alongside: Outputs | None = None) -> None:
        """Upsert ``updates_df`` and write the ``alongside`` outputs in the same commit.

        ``updates_df`` must be unique by key.
        """
        self._commit(updates_df, self.store.next_batch("upsert"), alongside or {})
        self.fold()

    def upsert_lazily(self, updates_df: DataFrame, batch: str) -> None:
        """Upsert a micro-batch with deferred compaction. Batch names must sort chronologically."""
        self._commit(updates_df, batch, {})
        if len(self._unfolded()) >= _MAX_CHANGES:
            self.fold()

    def fold(self) -> None:
        """Compact changes into the base table. Readers see the old or new version, never a mix."""
        if batches := self._unfolded():
            has_changes = not self.store.read(
                self._changes, self._schema, batches
            ).isEmpty()
            replacements = {self.name: self.read()} if has_changes else {}
            self.store.commit(
                self.store.next_batch("fold"), {}, replacements | self._no_changes()
            )

    def create_view(self, namespace: str | None = None) -> str:
        """Create or replace a catalog view of the current rows and return its qualified name."""
        spark = self.store.spark
        namespace = namespace or namespace_of(self.store.folder)
        create_namespace(spark, namespace, self.store.path("_namespace"))
        spark.sql(
            f"CREATE OR REPLACE VIEW {namespace}.{self.name} AS {self._current_rows_sql()}"
        )
        return f"{namespace}.{self.name}"

    def _commit(self, updates_df: DataFrame, batch: str, alongside: Outputs) -> None:
        updates_df = updates_df.select(*self._schema.fieldNames())
        if self.exists():
            self.store.commit(batch, {self._changes: updates_df, **alongside})
        else:
            self.store.commit(
                batch, alongside, {self.name: updates_df} | self._no_changes()
            )

    def _no_changes(self) -> dict[str, DataFrame | None]:
        empty_df = empty_frame(self.store.spark, self._schema)
        return {self._changes: None, f"{self._changes}/{_NO_CHANGES}": empty_df}

    def _unfolded(self) -> list[str]:
        return self.store.batches_of(self._changes)

    def _current_rows_sql(self) -> str:
        table, changes = (
            parquet_source_sql(self.store.path(name))
            for name in (self.name, self._changes)
        )
        columns = ", ".join(self._schema.fieldNames())
        join_condition = " AND ".join(
            f"stored.{key} <=> changed.{key}" for key in self._keys
        )
        row_number = f"row_number() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY batch DESC)"
        return f"""
            SELECT {columns} FROM {table} stored ANTI JOIN {changes} changed ON {join_condition}
            UNION ALL
            SELECT {columns} FROM (SELECT *, {row_number} AS age FROM {changes}) WHERE age = 1
        """
