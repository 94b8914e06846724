"""A word unigram model with additive smoothing, used as the baseline for the attention model."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from tracklake.llm.documents import DOC_KEY_SCHEMA, doc_key, text_bytes
from tracklake.llm.ragged import parent_indices, to_lists
from tracklake.llm.tasks import Batches, iter_blocks, map_batches
from tracklake.llm.words import Words
from tracklake.operators.joins import lookup_join
from tracklake.sources.scratch import materialize

# Sentinel hash for the end-of-text token.
_END_TOKEN = 0


def compute_unigram_scores(
    documents: DataFrame,
    training_docs: DataFrame,
    smoothing: float = 0.1,
    max_broadcast_tokens: int = 1 << 20,
) -> DataFrame:
    """Score each document using exact token counts from all of ``training_docs``.

    Tokens are the ASCII-lowercased words plus an end-of-text token, so a null or empty text has one
    token. The result has ``doc``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` and ``base_score``, the log10 probability of the text. The score is 0 if the
    training set is empty. Training rows are not deduplicated.

    Up to ``max_broadcast_tokens`` of the most frequent tokens are looked up map-side. The rest are
    joined; because they are rare, that join has no hot keys.
    """
    partial_counts = map_batches(
        training_docs.select(text_bytes()), _count_tokens, "token long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    count_bucket = floor(4 * log2("count"))
    histogram = counts.groupBy(count_bucket).agg(count("*"), F.sum("count")).collect()
    total_tokens = vocab_size = 0
    min_common_bucket = float("inf")
    for bucket, n_distinct, occurrences in sorted(histogram, reverse=True):
        total_tokens = total_tokens + occurrences
        vocab_size = vocab_size + n_distinct
        if vocab_size <= max_broadcast_tokens:
            min_common_bucket = bucket

    # A token's log probability relative to that of an unseen token.
    gain = log10(1 + col("count") / smoothing).alias("gain")
    common = (
        counts.where(count_bucket >= min_common_bucket).select("token", gain).toArrow()
    )
    schema = f"{DOC_KEY_SCHEMA}, n_tokens long, n_common long, common_gain double, others array<long>"
    texts = documents.select(doc_key(), text_bytes())
    common_gains = map_batches(texts, _look_up_common, schema, common)
    partial_scores = materialize(
        common_gains.withColumn("row", monotonically_increasing_id())
    )

    unmatched = partial_scores.select("row", explode("others").alias("token"))
    rare_gains = (
        lookup_join(
            unmatched,
            counts.where(count_bucket < min_common_bucket).select("token", gain),
            "token",
        )
        .groupBy("row")
        .agg(count("*").alias("n_rare"), F.sum("gain").alias("rare_gain"))
    )
    unseen_log_prob = float(
        np.log10(smoothing / (total_tokens + smoothing * (vocab_size + 1)))
    )
    score = col("n_tokens") * unseen_log_prob + col("common_gain") + col("rare_gain")
    return (
        partial_scores.join(rare_gains, "row", "left")
        .fillna(0, ["n_rare", "rare_gain"])
        .select(
            "doc",
            "n_tokens",
            (col("n_common") + col("n_rare")).alias("n_known"),
            lit(total_tokens).cast("long").alias("train_tokens"),
            score.alias("base_score"),
        )
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    return (
        np.insert(words.hashes().view(np.int64), np.cumsum(words.counts), _END_TOKEN),
        words.counts + 1,
    )


def _count_tokens(batches: Batches) -> Batches:
    for chunk in iter_blocks(batches, size=32 * 1024 * 1024):
        tokens = np.concatenate(
            [_hash_tokens(block["text"])[0] for block in iter_blocks([chunk])]
        )
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "count"]
        )


def _look_up_common(batches: Batches, common: pa.Table) -> Batches:
    index = pd.Index(common["token"].to_numpy())
    # A missing token has index -1, which maps to the appended zero gain.
    gains = np.append(common["gain"].to_numpy(), 0.0)
    for block in iter_blocks(batches):
        tokens, counts = _hash_tokens(block["text"])
        token_indices = index.get_indexer(tokens)
        doc_indices = parent_indices(counts)
        n_unmatched = np.bincount(doc_indices[token_indices < 0], minlength=len(block))
        yield pa.record_batch(
            {
                "doc": block["doc"],
                "n_tokens": counts,
                "n_common": counts - n_unmatched,
                "common_gain": np.bincount(doc_indices, gains[token_indices]),
                "others": to_lists(tokens[token_indices < 0], n_unmatched),
            }
        )
