"""Near-duplicate detection using MinHash LSH, with every match verified on the full shingle sets.

Candidate pairs are never materialised. Texts with identical shingle sets are collapsed to one
representative. Each LSH bucket is assigned to one of its members, the hub, and buckets with the
same hub form a neighbourhood, so texts that collide in any band share a neighbourhood. Tasks
compare bounded-size tiles of a neighbourhood and emit only enough edges to connect their matches.
The large-star/small-star algorithm then merges these edges into connected components.

A neighbourhood that exceeds one tile is first compared with its hub replicated to every tile, which
resolves a large cluster of near duplicates in linear time. Components that remain disconnected are
compared exhaustively, after pruning texts with too few shared shingles to reach the threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tracklake.llm.documents import (
    DOC_KEY_SCHEMA,
    doc_key,
    semi_join_documents,
    text_bytes,
    anti_join_documents,
)
from tracklake.llm.minhash import MinHash
from tracklake.llm.ragged import parent_indices, to_lists
from tracklake.llm.stars import find_component_roots
from tracklake.llm.tasks import (
    Batches,
    iter_blocks,
    partition_by_keys,
    iter_groups,
    map_batches,
)
from tracklake.operators.joins import lookup_join
from tracklake.sources.scratch import materialize

_TILE_KEYS = ("hub", "row", "column")
# Fixed overhead added to each text's shingle count to limit the number of short texts per tile.
_TEXT_WEIGHT = 1024


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = 1 << 18
) -> DataFrame:
    """Return ``doc``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every input row.

    The component id is the smallest ``doc_id`` in the connected component, and that document is
    kept. Texts that are null or have no words never match. Null ids sort last. Different texts with
    the same id are separate documents, and duplicate rows get the same result.

    ``tile_shingles`` is the approximate number of shingles a comparison task holds in memory. It
    does not affect the result.
    """
    schema = f"{DOC_KEY_SCHEMA}, n_shingles long, digest binary, signature binary, buckets array<long>"
    texts = documents.select(doc_key(), text_bytes())
    sketches = materialize(map_batches(texts, _sketch, schema, minhash))
    nodes = materialize(
        sketches.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(_min_by_doc_id(struct("doc", "n_shingles", "signature", "buckets")))
        .select("digest", "first.*", monotonically_increasing_id().alias("node"))
    )
    roots = _find_components(documents, nodes, minhash, tile_shingles)

    members = lookup_join(
        nodes.select("digest", "doc", "node"), roots, "node", how="left"
    )
    members = materialize(members.withColumn("root", coalesce("root", "node")))
    min_docs = lookup_join(
        members, members.groupBy("root").agg(_min_by_doc_id(col("doc"))), "root"
    )
    canonical_doc = coalesce("first", "doc")
    return lookup_join(
        sketches, min_docs.select("digest", "first"), "digest", how="left"
    ).select(
        "doc",
        "n_shingles",
        canonical_doc["doc_id"].alias("component_id"),
        (canonical_doc == col("doc")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    flags = materialize(
        find_near_duplicates(documents, minhash).groupBy("doc", "kept").count()
    )
    is_duplicate = col("count") > 1
    unique_rows = anti_join_documents(
        documents, flags.where(is_duplicate | ~col("kept"))
    )
    duplicate_rows = semi_join_documents(
        documents, flags.where(is_duplicate & col("kept"))
    )
    packed = duplicate_rows.select(doc_key(), struct("*").alias("row"))
    deduplicated = packed.groupBy("doc").agg(min_by("row", to_json("row")).alias("row"))
    return unique_rows.union(deduplicated.select("row.*"))


def _min_by_doc_id(value: Column) -> Column:
    """Return ``value`` for the document with the smallest id in a group, with nulls last."""
    return min_by(value, struct(col("doc.doc_id").isNull(), "doc")).alias("first")


def _sketch(batches: Batches, minhash: MinHash) -> Batches:
    """Compute a MinHash sketch per text. The shingle set ``digest`` is null if it has no words."""
    for block in iter_blocks(batches):
        shingle_sets = minhash.shingle_sets(block["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        signatures = np.stack(
            [minhash.signature(shingles) for shingles in shingle_sets]
        )
        digests = [xxh3_128_digest(shingles) for shingles in shingle_sets]
        yield pa.record_batch(
            {
                "doc": block["doc"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary(), mask=sizes == 0),
                # b-bit MinHash: one byte per hash is enough to count matches (Li and Koenig, 2010).
                "signature": [
                    signature.tobytes() for signature in signatures.astype(np.uint8)
                ],
                "buckets": to_lists(
                    minhash.band_keys(signatures).ravel(), [minhash.bands] * len(block)
                ),
            }
        )


def _find_components(
    documents: DataFrame, nodes: DataFrame, minhash: MinHash, tile_shingles: int
) -> DataFrame:
    """Return the component ``root`` of each representative ``node`` connected to a smaller node."""
    members = materialize(_build_neighbourhoods(nodes))
    signatures = nodes.select("node", "doc", "signature").join(
        members, "doc", "left_semi"
    )
    candidates = semi_join_documents(documents, members).select(doc_key(), text_bytes())
    texts = materialize(
        candidates.dropDuplicates(["doc"]).join(signatures, "doc").drop("doc")
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        joined = lookup_join(
            tiles.select(*_TILE_KEYS, "node", "label", "probe"), texts, "node"
        )
        return map_batches(
            partition_by_keys(joined, *_TILE_KEYS),
            _link_tiles,
            "node long, root long",
            minhash,
        )

    sizes = members.groupBy("hub").agg(
        _tile_count(F.sum("weight"), tile_shingles).alias("tiles")
    )
    members = materialize(lookup_join(members.drop("doc"), sizes, "hub"))
    tile_rows = when(col("node") == col("hub"), _all_tile_indices("tiles")).otherwise(
        array(_assigned_tile_index("tiles"))
    )
    diagonal_tiles = members.withColumn("row", explode(tile_rows)).withColumns(
        {"column": col("row"), "label": col("node"), "probe": lit(True)}
    )
    roots = find_component_roots(find_edges(diagonal_tiles))

    pending = lookup_join(members.where(col("tiles") > 1), roots, "node", how="left")
    pending = pending.select(
        "hub", "node", "weight", coalesce("root", "node").alias("label")
    )
    pending = materialize(
        lookup_join(
            pending, _plan_tile_grids(pending, tile_shingles).select("hub"), "hub"
        )
    )
    if pending.isEmpty():
        return roots
    pending = materialize(
        pending.join(
            _find_unlinkable_texts(pending, texts, minhash), "node", "left_anti"
        )
    )
    new_edges = materialize(find_edges(_build_remaining_tiles(pending, tile_shingles)))
    return (
        roots if new_edges.isEmpty() else find_component_roots(roots.union(new_edges))
    )


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Pair each ``hub`` with every ``node`` in its buckets, including the hub itself."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    hubs = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("hub"), count("*").alias("size"))
        .where(col("size") > 1)
    )
    members = lookup_join(entries, hubs, "bucket").select("hub", "node").distinct()
    weight = (col("n_shingles") + _TEXT_WEIGHT).alias("weight")
    return members.join(nodes, "node").select("hub", "node", "doc", weight)


def _tile_count(weight: Column, tile_shingles: int) -> Column:
    return ceil(weight / tile_shingles)


def _assigned_tile_index(count_col: str) -> Column:
    return pmod(xxhash64("hub", "node"), count_col)


def _all_tile_indices(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _plan_tile_grids(pending: DataFrame, tile_shingles: int) -> DataFrame:
    """Size the tile grid of each neighbourhood with multiple components: ``main`` is the largest
    component, ``rows`` the tile count of the others, and ``columns`` the tile count of them all.
    """
    components = pending.groupBy("hub", "label").agg(F.sum("weight").alias("weight"))
    return (
        components.groupBy("hub")
        .agg(
            F.max(struct("weight", "label"))["label"].alias("main"),
            _tile_count(F.sum("weight") - F.max("weight"), tile_shingles).alias("rows"),
            _tile_count(F.sum("weight"), tile_shingles).alias("columns"),
        )
        .where(col("rows") > 0)
    )


def _find_unlinkable_texts(
    pending: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find texts that share too few shingles with other components to match any of them.

    This identifies texts that collide only because of a common passage. A shingle unique to one
    component is counted only for the first and last text containing it, so the pruning is
    conservative.
    """
    members = pending.select("node", "label", "weight").distinct()
    labelled = texts.join(members, "node").select("node", "label", "text")
    schema = (
        "shingle long, first long, last long, least_label long, greatest_label long"
    )
    min_max_nodes = array_distinct(array(F.min("first"), F.max("last")))
    unshared = (
        map_batches(labelled, _shingle_holders, schema, minhash)
        .groupBy("shingle")
        .agg(
            when(F.min("least_label") == F.max("greatest_label"), min_max_nodes).alias(
                "holders"
            )
        )
        .select(explode("holders").alias("node"))
        .groupBy("node")
        .count()
    )
    size = col("weight") - _TEXT_WEIGHT
    return members.join(unshared, "node").where(
        (size - col("count")) / size < minhash.threshold
    )


def _shingle_holders(batches: Batches, minhash: MinHash) -> Batches:
    """Pre-aggregate each block to one row per shingle, with its min and max node and label."""
    for block in iter_blocks(batches, size=4 * 1024 * 1024):
        shingle_sets = minhash.shingle_sets(block["text"])
        nodes = block.select(["node", "label"]).take(
            parent_indices([len(s) for s in shingle_sets])
        )
        postings = nodes.append_column(
            "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
        )
        by_shingle = postings.to_pandas().groupby("shingle", as_index=False, sort=False)
        yield pa.record_batch(
            by_shingle.agg(
                first=("node", "min"),
                last=("node", "max"),
                least_label=("label", "min"),
                greatest_label=("label", "max"),
            )
        )


def _build_remaining_tiles(pending: DataFrame, tile_shingles: int) -> DataFrame:
    """Build tiles that pair each text outside the main component with its whole neighbourhood."""
    pending = lookup_join(pending, _plan_tile_grids(pending, tile_shingles), "hub")
    probes = (
        pending.where(col("label") != col("main"))
        .withColumn("column", explode(_all_tile_indices("columns")))
        .withColumns({"row": _assigned_tile_index("rows"), "probe": lit(True)})
    )
    targets = pending.withColumn("row", explode(_all_tile_indices("rows"))).withColumns(
        {"column": _assigned_tile_index("columns"), "probe": lit(False)}
    )
    return probes.unionByName(targets)


def _link_tiles(batches: Batches, minhash: MinHash) -> Batches:
    for tile in iter_groups(batches, *_TILE_KEYS):
        labels = tile["label"].to_numpy()
        signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
        probes = np.flatnonzero(tile["probe"].to_numpy(zero_copy_only=False))
        merged = minhash.link(
            tile["text"], signatures.reshape(len(tile), -1), labels, probes
        )
        if (changed := merged != labels).any():
            yield pa.record_batch({"node": labels[changed], "root": merged[changed]})
