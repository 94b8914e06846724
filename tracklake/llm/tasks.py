"""Running NumPy code on the Arrow batches of a DataFrame."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tracklake.llm.ragged import iter_chunk_slices, find_run_starts
from tracklake.sources.filesystem import FileSystem
from tracklake.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

# So much text keeps the arrays derived from it within the processor's caches.
_BLOCK_BYTES = 512 * 1024

_apps_with_library: set[str] = set()


def map_batches(
    rows: DataFrame, function: Callable[..., Batches], schema: str, *arguments: object
) -> DataFrame:
    """``function(batches, *arguments)`` of every partition. Spark broadcasts large arguments."""
    _distribute_library(rows.sparkSession)

    def task(batches: Batches) -> Batches:
        return function(batches, *arguments)

    task.__name__ = function.__name__
    return rows.mapInArrow(task, schema)


def partition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` laid out for :func:`groups`. The caller makes sure that no group is unbounded.

    The partition count is fixed, since adaptive execution would merge partitions by their bytes
    and so leave much computing to few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys).sortWithinPartitions(
        *keys
    )


def iter_groups(batches: Batches, *keys: str, min_rows: int = 1) -> Batches:
    """The runs of rows with the same integer ``keys``, as many to a batch as make ``min_rows``."""
    held, held_rows, last_key = [], 0, None
    for batch in filter(len, batches):
        columns = [batch[key].to_numpy() for key in keys]
        starts = np.unique(
            np.concatenate([find_run_starts(column) for column in columns])
        ).tolist()
        continues = last_key == [column[0] for column in columns]
        taken = 0
        for start in starts[continues:]:
            if held_rows + start - taken >= min_rows:
                yield pa.concat_batches([*held, batch[taken:start]])
                held, held_rows, taken = [], 0, start
        held.append(batch[taken:])
        held_rows += len(batch) - taken
        last_key = [column[-1] for column in columns]
    if held:
        yield pa.concat_batches(held)


def iter_blocks(
    batches: Batches, column: str = "text", size: int = _BLOCK_BYTES
) -> Batches:
    """The same rows in batches with about ``size`` bytes of ``column``. No row is split."""
    for batch in batches:
        for rows in iter_chunk_slices(pc.binary_length(batch[column]).to_numpy(), size):
            yield batch[rows]


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _distribute_library(spark: SparkSession) -> None:
    """Hand the executors this library, once, so that it need not be installed on them."""
    context = spark.sparkContext
    if context.applicationId in _apps_with_library:
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, files("tracklake"), "tracklake")
    path = f"{new_scratch_path(spark)}.zip"
    file_system = FileSystem(spark, path)
    file_system.write(path, content.getvalue())
    context.addPyFile(file_system.absolute(path))
    _apps_with_library.add(context.applicationId)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
