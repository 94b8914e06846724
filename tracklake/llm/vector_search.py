"""Approximate maximum inner product search over learned partitions.

A :class:`~tracklake.llm.router.Router` is fitted on a bounded sample and assigns each row to one
partition. A query probes its most probable partitions, and all rows in them are ranked by exact
inner product. The number of probes is tuned against ground truth from a brute-force search of
trial queries over all rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tracklake.llm.ragged import from_lists, concat_ranges, to_lists
from tracklake.llm.router import Router
from tracklake.llm.tasks import Batches, partition_by_keys, iter_groups, map_batches
from tracklake.operators.ranking import top_k_per_group
from tracklake.sources.scratch import materialize

_TILE_KEYS = ("part", "row_block", "query_block")
_MATCH_SCHEMA = "query_id long, vec_id long, score double, part long"
_SCORE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``rows`` with partition ids, and the ``recall`` measured at ``probes`` probes.

    A row is dropped if its id is null, or if its vector is null, zero, has a null or non-finite
    component, or differs from the most common dimension. Duplicate ids keep the lexicographically
    smallest vector. With no valid rows, ``router`` is None and every search returns no results.
    """

    rows: DataFrame
    router: Router | None
    k: int
    probes: int
    recall: float

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 20,
        target_recall: float = 0.96,
        sample_size: int = 8_192,
        n_partitions: int | None = None,
        n_trial_queries: int = 256,
        seed: int = 0,
    ) -> "VectorIndex":
        """Build an index over ``vec_id`` and ``embedding`` for top-``k`` search.

        The router is trained on at most ``sample_size`` rows. ``n_partitions`` defaults to the
        square root of the number of sampled rows.
        """
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        most_common = dimension_counts.orderBy(desc("count"), "length").first()
        if most_common is None:
            return cls(vectors.limit(0), None, k, probes=0, recall=1.0)
        rows = materialize(_deduplicate_vectors(vectors, most_common["length"]))
        sample = _to_matrix(_draw(rows, sample_size, seed))
        router = Router.fit(
            sample, min(n_partitions or math.isqrt(len(sample)), len(sample)), seed
        )
        routed = _assign_partitions(rows, router, probes=1)
        rows = materialize(
            routed.select("vec_id", "embedding", routed.parts[0].alias("part"))
        )
        recalls = _recall_by_probes(
            rows, router, _draw(rows, n_trial_queries, seed + 1), k
        )
        probes = min(int(np.searchsorted(recalls, target_recall)) + 1, router.parts)
        return cls(rows, router, k, probes, float(recalls[probes - 1]))

    def search(self, queries: DataFrame, block_rows: int = 4_096) -> DataFrame:
        """Return the top matches as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        Queries are validated and deduplicated like the indexed rows. A query never matches its own
        id, and ties are broken by lowest id. A partition's rows and queries are each hashed into
        blocks of about ``block_rows``, so a task holds one block of each regardless of skew.
        """
        if self.router is None:
            return _select_top_k(
                queries.sparkSession.createDataFrame([], _MATCH_SCHEMA), self.k
            ).drop("part")
        valid_queries = _deduplicate_vectors(queries, len(self.router.weights) - 1)
        routed = materialize(
            _assign_partitions(valid_queries, self.router, self.probes)
        )
        query_probes = routed.select(
            "vec_id", "embedding", explode("parts").alias("part")
        )
        n_blocks = ceil(count("*") / block_rows)
        # Small enough to broadcast: one row per router partition.
        block_counts = broadcast(
            self.rows.groupBy("part")
            .agg(n_blocks.alias("row_blocks"))
            .join(
                query_probes.groupBy("part").agg(n_blocks.alias("query_blocks")), "part"
            )
        )

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            other_block_ids = explode(sequence(lit(0), col(f"{other_side}_blocks") - 1))
            return (
                df.join(block_counts, "part")
                .withColumn(f"{side}_block", pmod(xxhash64("vec_id"), f"{side}_blocks"))
                .withColumn(f"{other_side}_block", other_block_ids)
                .select(
                    *_TILE_KEYS,
                    "vec_id",
                    "embedding",
                    lit(side == "query").alias("is_query"),
                )
            )

        tiles = assign_tiles(self.rows, "row", "query").unionByName(
            assign_tiles(query_probes, "query", "row")
        )
        matches = map_batches(
            partition_by_keys(tiles, *_TILE_KEYS), _search_tiles, _MATCH_SCHEMA, self.k
        )
        return _select_top_k(matches.drop("part"), self.k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.abs(component) < math.inf

    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda component: component != 0
    )
    return typed_vectors.where(col("vec_id").isNotNull() & is_valid)


def _deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).where(size("embedding") == dimension)
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _draw(rows: DataFrame, sample_size: int, seed: int) -> pa.Table:
    sample = rows.orderBy(xxhash64(lit(seed), "vec_id"), "vec_id").limit(sample_size)
    return sample.toArrow().sort_by("vec_id")


def _to_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return from_lists(rows["embedding"])[0].reshape(len(rows), -1)


def _assign_partitions(rows: DataFrame, router: Router, probes: int) -> DataFrame:
    schema = "vec_id long, embedding array<double>, parts array<long>"
    return map_batches(rows, _route, schema, router, probes)


def _route(batches: Batches, router: Router, probes: int) -> Batches:
    for batch in filter(len, batches):
        partitions = router.ranked_parts(_to_matrix(batch))[:, :probes]
        yield batch.append_column(
            "parts", to_lists(partitions.ravel(), [probes] * len(batch))
        )


def _recall_by_probes(
    rows: DataFrame, router: Router, queries: pa.Table, k: int
) -> np.ndarray:
    """Return the recall of the trial queries when probing their top 1, 2, ... partitions."""
    ground_truth = _select_top_k(
        map_batches(rows, _search_all, _MATCH_SCHEMA, queries, k), k
    ).toArrow()
    if not len(ground_truth):
        return np.ones(router.parts)
    partition_ranks = np.argsort(router.ranked_parts(_to_matrix(queries)), axis=1)
    query_indices = np.searchsorted(
        queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    probe_ranks = partition_ranks[query_indices, ground_truth["part"].to_numpy()]
    return np.cumsum(np.bincount(probe_ranks, minlength=router.parts)) / len(
        probe_ranks
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(
        matches, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", *matches.columns[1:])


def _search_all(batches: Batches, queries: pa.Table, k: int) -> Batches:
    for batch in filter(len, batches):
        yield from _find_top_k_matches(queries, batch, k)


def _search_tiles(batches: Batches, k: int) -> Batches:
    for tile in iter_groups(batches, *_TILE_KEYS):
        is_query = tile["is_query"].to_numpy(zero_copy_only=False)
        if is_query.any() and not is_query.all():
            yield from _find_top_k_matches(
                tile.filter(is_query), tile.filter(~is_query), k
            )


def _find_top_k_matches(
    queries: pa.RecordBatch | pa.Table, rows: pa.RecordBatch, k: int
) -> Batches:
    """Yield the ``k`` highest-scoring ``rows`` for each query.

    A matrix product may round identical vectors differently, so it is only used to select
    candidates. These are rescored component by component to make scores deterministic across tasks.
    """
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows)
    all_query_ids = queries["vec_id"].to_numpy()
    all_queries = _to_matrix(queries)
    step = max(_SCORE_BATCH_SIZE // len(rows), 1)
    for start in range(0, len(queries), step):
        query_ids = all_query_ids[start : start + step]
        query_vectors = all_queries[start : start + step]
        approx_scores = query_vectors @ vectors.T
        kth = max(len(rows) - k - 1, 0)
        tolerance = 1e-12 * np.abs(query_vectors) @ np.abs(vectors).max(axis=0)
        thresholds = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
        query_indices, row_indices = np.nonzero(
            (approx_scores >= thresholds[:, None]) & (query_ids[:, None] != ids)
        )
        scores = np.zeros(len(query_indices))
        for query_component, row_component in zip(
            query_vectors.T, vectors.T, strict=True
        ):
            scores += query_component[query_indices] * row_component[row_indices]
        top_k = np.lexsort((ids[row_indices], -scores, query_indices))[
            concat_ranges(0, np.bincount(query_indices)) < k
        ]
        yield pa.record_batch(
            {
                "query_id": query_ids[query_indices[top_k]],
                "vec_id": ids[row_indices[top_k]],
                "score": scores[top_k],
                "part": rows["part"].take(row_indices[top_k]),
            }
        )
