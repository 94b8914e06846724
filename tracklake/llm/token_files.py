"""Store a tokenized corpus in grammar-compressed files that support random access.

A folder holds two Parquet tables. Each row of ``shards`` holds consecutive whole documents with
their own Re-Pair :class:`~tracklake.llm.grammar.Grammar`. The shards written by one task form a
partition, and ``parts`` records each partition's offset in the global token stream. ``parts`` is
written last, so its absence indicates an incomplete write.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from tracklake.llm.documents import doc_id, text_bytes
from tracklake.llm.grammar import Grammar
from tracklake.llm.ragged import lengths_to_offsets, to_lists
from tracklake.llm.subwords import read_tokenizer_definition, shared_encoder
from tracklake.llm.tasks import (
    Batches,
    iter_blocks,
    map_batches,
    get_shuffle_partitions,
)

# Each grammar array is stored as the four byte planes of its little-endian 32-bit values. The
# high-order planes are mostly zeros and compress very well.
_GRAMMAR_ARRAYS = ("left", "right", "lengths", "sequence")
_SHARD_SCHEMA = (
    "part int, part_offset long, size long, doc_ids array<long>, doc_lengths array<long>, "
    "terminals long, left binary, right binary, lengths binary, sequence binary"
)
_PART_SCHEMA = "part int, part_start long"

# Keep row groups small: rows are large, and a reader loads a whole row group into memory.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = 2 * 1024 * 1024,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null document ids sort first, ties are ordered by
    text, and duplicate rows are kept. Documents are never split across shards, so a long one can
    push a shard past ``shard_text_bytes``. The folder must not already contain token files.
    """
    sorted_docs = (
        documents.select(doc_id(), text_bytes())
        .repartitionByRange(get_shuffle_partitions(documents), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", spark_partition_id())
    )
    definition = read_tokenizer_definition(tokenizer_path)
    shards = map_batches(
        sorted_docs, _compress, _SHARD_SCHEMA, definition, end_id, shard_text_bytes
    )
    shards.write.options(**_WRITE_OPTIONS).parquet(f"{folder}/shards")

    written_shards = documents.sparkSession.read.schema(_SHARD_SCHEMA).parquet(
        f"{folder}/shards"
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    parts = written_shards.groupBy("part").agg(F.sum("size").alias("size"))
    parts.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its ``start`` offset in the token stream,
    ``n_tokens``, and its ``ids`` packed as little-endian unsigned 32-bit integers."""
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(_read_shards(spark, folder), _expand_documents, schema)


def read_range(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """Read the tokens in ``[start, end)`` as one row of ``start`` and ``ids`` per shard.

    Only the grammar rules that overlap the range are expanded.
    """
    overlap_end = least(col("start") + col("size"), lit(end))
    overlaps = greatest("start", lit(start)) < overlap_end
    shards = _read_shards(spark, folder).where(overlaps)
    return map_batches(shards, _expand_range, "start long, ids binary", start, end)


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    # Small enough to broadcast: one row per write task.
    parts = broadcast(spark.read.schema(_PART_SCHEMA).parquet(f"{folder}/parts"))
    start = col("part_start") + col("part_offset")
    return shards.join(parts, "part").withColumn("start", start)


def _compress(
    batches: Batches, definition: str, end_id: int, shard_text_bytes: int
) -> Batches:
    offset = 0
    for block in iter_blocks(batches, size=shard_text_bytes):
        ids, lengths = shared_encoder(definition).encode(block["text"], end_id)
        grammar = Grammar.compress(ids)
        yield pa.record_batch(
            {
                "part": block["part"][:1],
                "part_offset": [offset],
                "size": [len(ids)],
                "doc_ids": to_lists(block["doc_id"], [len(block)]),
                "doc_lengths": to_lists(lengths, [len(block)]),
                "terminals": [grammar.terminals],
                **{
                    name: [_to_byte_planes(getattr(grammar, name))]
                    for name in _GRAMMAR_ARRAYS
                },
            }
        )
        offset += len(ids)


def _expand_documents(batches: Batches) -> Batches:
    for shard in (row for batch in batches for row in batch.to_struct_array()):
        lengths = shard["doc_lengths"].values.to_numpy()
        offsets = lengths_to_offsets(lengths)
        ids = _load_grammar(shard).expand(0, offsets[-1]).astype("<u4", copy=False)
        yield pa.record_batch(
            {
                "doc_id": shard["doc_ids"].values,
                "start": shard["start"].as_py() + offsets[:-1],
                "n_tokens": lengths,
                "ids": [
                    doc_tokens.tobytes() for doc_tokens in np.split(ids, offsets[1:-1])
                ],
            }
        )


def _expand_range(batches: Batches, start: int, end: int) -> Batches:
    for shard in (row for batch in batches for row in batch.to_struct_array()):
        shard_start = shard["start"].as_py()
        offset = max(start - shard_start, 0)
        ids = _load_grammar(shard).expand(
            offset, min(end - shard_start, shard["size"].as_py())
        )
        yield pa.record_batch(
            {"start": [shard_start + offset], "ids": [ids.astype("<u4").tobytes()]}
        )


def _load_grammar(shard: pa.StructScalar) -> Grammar:
    arrays = {name: _from_byte_planes(shard[name].as_py()) for name in _GRAMMAR_ARRAYS}
    return Grammar(shard["terminals"].as_py(), **arrays)


def _to_byte_planes(values: np.ndarray) -> bytes:
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.ravel().view("<u4")
