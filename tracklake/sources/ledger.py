"""A ledger that tracks which documents a job has already processed."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tracklake.operators.joins import broadcast_if_small
from tracklake.session import cached
from tracklake.sources.store import Store, batch_name

# Number of batches at one level that triggers compaction into a single batch at the next level.
_BATCHES_PER_MERGE = 8
_MERGED = "merged"


class Ledger:
    """A dataset that jobs append to as part of their own commits and query by ``key``.

    Lookup cost depends on the requested keys rather than on the length of the job's history. Tiered
    compaction keeps the batch count logarithmic, and each compacted batch is sorted so scans can
    skip data outside the key range. If keys increase over time only within groups, such as folders,
    ``key_group`` derives the group from the key, and each group gets its own range filter.
    """

    def __init__(
        self,
        store: Store,
        dataset: str,
        schema: StructType,
        key: str,
        key_group: Column | None = None,
    ) -> None:
        self.dataset = dataset
        self._store = store
        self._schema = schema
        self._key = key
        self._section = lit("all") if key_group is None else key_group

    def read(self) -> DataFrame:
        return self._store.read(self.dataset, self._schema)

    def entries_for(self, keys: DataFrame) -> DataFrame:
        """Return the entries matching ``keys``.

        This may trigger compaction, so only the job that writes the ledger may call it.
        """
        self._merge_batches()
        key = col(self._key)
        ranges = keys.groupBy(self._section).agg(F.min(key), F.max(key)).collect()
        in_range = reduce(
            or_, [key.between(low, high) for _, low, high in ranges], lit(False)
        )
        return self.read().where(in_range).join(keys, self._key, "left_semi")

    @contextmanager
    def unlisted(
        self, documents: DataFrame, metadata_df: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        """Yield a DataFrame of the documents that have no ledger entry.

        Only keys are compared, so document bodies are shuffled only if some documents are already
        in the ledger and the remaining keys are too many to broadcast. Keys are read from
        ``metadata_df`` if it is provided.
        """
        if not self._store.batches_of(self.dataset, last=1):
            yield documents
            return
        key_source_df = documents if metadata_df is None else metadata_df
        with cached(key_source_df.select(self._key).distinct()) as keys:
            entries = self.entries_for(keys)
            if entries.isEmpty():
                yield documents
                return
            with cached(keys.join(entries, self._key, "left_anti")) as new_keys:
                yield documents.join(
                    broadcast_if_small(new_keys), self._key, "left_semi"
                )

    def _merge_batches(self) -> None:
        store = self._store
        batches = [
            name
            for name in store.batches_of(self.dataset)
            if not name.startswith(_MERGED)
        ]
        for level in count(1):
            kind = f"{_MERGED}{level}_{self.dataset}"
            if len(batches) >= _BATCHES_PER_MERGE:
                merged_df = store.read(self.dataset, self._schema, batches).orderBy(
                    self._key
                )
                superseded = dict.fromkeys(
                    f"{self.dataset}/batch={name}" for name in batches
                )
                store.commit(
                    store.next_batch(kind), {self.dataset: merged_df}, superseded
                )
            elif not store.has_batch(batch_name(kind, 0)):
                return
            batches = store.batches_of(self.dataset, kind)
