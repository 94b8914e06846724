"""Column expressions and joins shared by all document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from tracklake.operators.frames import drop_null_rows
from tracklake.operators.joins import broadcast_if_small, lookup_join
from tracklake.sources.scratch import materialize

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


DOC_KEY_SCHEMA = "doc struct<doc_id: long, text_hash: long>"


def doc_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias("doc")


def semi_join_documents(documents: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Keep the documents whose :func:`doc_key` is in ``doc_keys.doc``, preserving all columns."""
    return _join_on_doc_key(documents, doc_keys, "left_semi")


def anti_join_documents(documents: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Drop the documents whose :func:`doc_key` is in ``doc_keys.doc``, preserving all columns."""
    return _join_on_doc_key(documents, doc_keys, "left_anti")


def _join_on_doc_key(documents: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    distinct_keys = broadcast_if_small(materialize(doc_keys.select("doc").distinct()))
    keyed_rows = documents.select(doc_key(), struct("*").alias("row"))
    return keyed_rows.join(distinct_keys, "doc", how).select("row.*")


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` training rows of ``doc_id``, ``text`` (as bytes) and ``label``.

    Sampling is uniform, based on a hash of the text. Examples are deduplicated by text and label.
    Null labels and labels with no matching document are ignored.
    """
    texts = documents.select(doc_id(), text_bytes()).withColumn(
        "text_hash", xxhash64("text")
    )
    labels = drop_null_rows(
        labels.select(doc_id(), "label"), "doc_id", "label"
    ).distinct()
    sampled = (
        lookup_join(texts.drop("text"), labels, "doc_id")
        .groupBy("text_hash", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .orderBy("text_hash", "label")
        .limit(limit)
    )
    examples = texts.join(broadcast(materialize(sampled)), ["doc_id", "text_hash"])
    return examples.select("doc_id", "text", "label").distinct()
