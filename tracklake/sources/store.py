"""Atomic commits of multiple Spark outputs to one folder.

Spark commits one write at a time, but a job's tables, quarantine and ledger must be committed
together. A job therefore writes its outputs to a temporary folder and commits them with a single
rename into ``_commits``. Each output is then published to ``<dataset>/batch=<name>``, where any
Spark reader sees it as a regular partition. If the job fails before the rename, nothing is visible.
If it fails afterwards, the next job to open the store finishes publishing. An output can also
replace an entire folder, which is archived under ``_replaced``. Nothing is overwritten or deleted.

Like a streaming checkpoint, a store requires atomic renames and a single writer per batch kind.
"""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import count
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracklake.session import run_concurrently
from tracklake.sources.filesystem import FileSystem
from tracklake.sources.scratch import new_scratch_path


class Saveable(Protocol):
    """An object with ``save(path)``, such as a configured ``DataFrameWriter`` or Spark ML model."""

    def save(self, path: str) -> None: ...


# Outputs keyed by dataset name. DataFrames are written as Parquet.
Outputs = Mapping[str, DataFrame | Saveable]

_VERSION = "version"
# Within a commit, this prefixes the name of a replacement and encodes the slashes in its path.
_REPLACES = "+"


def batch_name(kind: str, number: int) -> str:
    """Format a batch name, zero-padded so names of the same kind sort by sequence number."""
    return f"{kind}-{number:09d}"


class Store:
    """A collection of datasets under ``folder``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        folder = folder or new_scratch_path(spark)
        self.spark = spark
        self.files = FileSystem(spark, folder)
        self.folder = self.files.absolute(folder)
        self._publish("*")

    def path(self, dataset: str, batch: str | None = None) -> str:
        """Return the path of a dataset or one of its batch partitions."""
        folder = f"{self.folder}/{dataset}"
        return folder if batch is None else f"{folder}/batch={batch}"

    def batches(self, kind: str = "*") -> list[str]:
        """List the committed batches of the given kind, oldest first."""
        return [
            path.rsplit("/", 1)[1]
            for path in self.files.glob(self._commit(f"{kind}-*"))
        ]

    def batches_of(
        self, dataset: str, kind: str = "*", last: int | None = None
    ) -> list[str]:
        """List a dataset's batches of ``kind``, oldest first, optionally only the ``last`` N."""
        paths = self.files.glob(self.path(dataset, f"{kind}-*"), last)
        return [path.rsplit("=", 1)[1] for path in paths]

    def next_batch(self, kind: str) -> str:
        """Return the next unused batch name of the given kind.

        Call this before reading a ledger. If two runs overlap, the second then fails to commit
        instead of writing duplicate rows.
        """

        def is_unused(number: int) -> bool:
            return not self.has_batch(batch_name(kind, number))

        # Batch numbers are contiguous, so use exponential search to avoid listing every commit.
        upper_bound = next(2**power for power in count() if is_unused(2**power))
        return batch_name(kind, bisect_left(range(upper_bound), True, key=is_unused))

    def has_batch(self, batch: str) -> bool:
        return self.files.exists(self._commit(batch))

    def commit(
        self,
        batch: str,
        outputs: Outputs,
        replacements: Mapping[str, DataFrame | None] | None = None,
    ) -> None:
        """Append ``batch`` to every dataset in ``outputs``, committing nothing if any write fails.

        In the same commit, each folder in ``replacements`` is replaced with the given DataFrame, or
        archived without a replacement if the value is ``None``.
        """
        temp_path = f"{self.folder}/_drafts/{uuid4().hex}"
        writes = {
            f"/{relative_path}".replace("/", _REPLACES): df
            for relative_path, df in (replacements or {}).items()
        }
        writes.update(outputs)
        run_concurrently(
            self.spark,
            [
                partial(self._save, output, f"{temp_path}/{name}")
                for name, output in writes.items()
            ],
        )
        self.files.move(temp_path, self._commit(batch))
        self._publish(batch)

    def move_batch(self, batch: str, source: str, target: str) -> None:
        """Move a batch from one dataset to another with a single rename."""
        self.files.move(self.path(source, batch), self.path(target, batch))

    def read(
        self, dataset: str, schema: StructType, batches: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the current contents of a Parquet dataset, optionally limited to ``batches``.

        If ``schema`` includes a ``batch`` column, it is populated with each row's batch name.
        """
        folder = self.path(dataset)
        paths = (
            [folder]
            if batches is None
            else [self.path(dataset, batch) for batch in batches]
        )
        if not paths or not self.files.exists(folder):
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", folder)
        return reader.parquet(*paths).select(*schema.fieldNames())

    def add_version(self, outputs: Outputs) -> None:
        """Commit a new version of each dataset in ``outputs``.

        A table replaces its previous version, so readers find exactly one version at its path.
        Previous model versions are retained because running jobs may still be using them.
        """
        tables = {
            name: output
            for name, output in outputs.items()
            if isinstance(output, DataFrame)
        }
        models = {name: model for name, model in outputs.items() if name not in tables}
        self.commit(self.next_batch(_VERSION), models, tables)

    def current_path(self, dataset: str) -> str:
        """Return the path of the latest version of a table or model."""
        if not self.files.exists(self.path(dataset)):
            raise FileNotFoundError(
                f"no version of {self.path(dataset)} has been written"
            )
        return self.path(dataset, *self.batches_of(dataset, _VERSION, last=1))

    def current(self, dataset: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.spark.read.parquet(self.current_path(dataset))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write new versions of multiple tables in one commit and read them back."""
        self.add_version(tables)
        return {
            name: self.spark.read.schema(df.schema).parquet(self.path(name))
            for name, df in tables.items()
        }

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of one table and read it back."""
        return self.replace_all({name: df})[name]

    def _commit(self, batch: str) -> str:
        return f"{self.folder}/_commits/{batch}"

    def _save(self, output: DataFrame | Saveable | None, path: str) -> None:
        if output is None:
            self.files.write(path, b"")
        elif isinstance(output, DataFrame):
            output.write.parquet(path)
        else:
            output.save(path)

    def _publish(self, batch_pattern: str) -> None:
        for path in self.files.glob(f"{self._commit(batch_pattern)}/*"):
            _, batch, name = path.rsplit("/", 2)
            try:
                if name.startswith(_REPLACES):
                    self._replace(path, name.replace(_REPLACES, "/"), batch)
                else:
                    self.files.move(path, self.path(name, batch))
            except OSError:
                # Another job opening the store concurrently may have already completed the move.
                if self.files.exists(path):
                    raise

    def _replace(self, source: str, relative_path: str, batch: str) -> None:
        target = f"{self.folder}{relative_path}"
        name = source.rsplit("/", 1)[1]
        archive_path = f"{self.folder}/_replaced/{batch}/{name}"
        # The order of these checks prevents an already published replacement from being mistaken
        # for the old version.
        exists = self.files.exists
        if exists(target) and exists(source) and not exists(archive_path):
            self.files.move(target, archive_path)
        self.files.move(
            source, f"{archive_path}.done" if self.files.is_file(source) else target
        )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame, built so the optimizer can eliminate joins against it."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*nulls).limit(0)
