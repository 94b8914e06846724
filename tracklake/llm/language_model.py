"""Score texts with a causal self-attention language model over subword ids.

A full-vocabulary softmax would cost a thousand times more than the rest of the network, so the
output is class-factored (Goodman, 2001): the network predicts the next token's class, and the
within-class probability comes from corpus counts (:mod:`~tracklake.llm.token_classes`).

Training uses every token. The corpus is split into rounds; in each, model replicas train in
parallel on separate shards and their parameters are then averaged (McDonald, Hall and Mann, 2010).
Sharding depends only on the texts and a seed, so the model is reproducible on any cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tracklake.llm.attention import AttentionNetwork, ModelShape
from tracklake.llm.documents import DOC_KEY_SCHEMA, doc_key, text_bytes
from tracklake.llm.optimize import Adam
from tracklake.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_lists,
)
from tracklake.llm.subwords import (
    read_tokenizer_definition,
    shared_encoder,
    vocabulary_size,
)
from tracklake.llm.tasks import Batches, iter_blocks, map_batches
from tracklake.llm.token_classes import ClassShares, Vocabulary
from tracklake.operators.joins import lookup_join
from tracklake.sources.scratch import materialize

_POSITIONS_PER_BATCH = 2048
_REPLICAS_PER_SUM = 16
_REPLICA_SCHEMA = "replica int, tokens long, weighted binary"


class TokenizedCorpus(NamedTuple):
    """Materialized ``rows`` of ``doc``, ``n_subwords`` and packed ``ids`` ending in ``end_id``."""

    rows: DataFrame
    end_id: int

    def where(self, condition: Column) -> "TokenizedCorpus":
        return self._replace(rows=self.rows.where(condition))


@dataclass(frozen=True)
class LanguageModel:
    shape: ModelShape
    vocabulary: Vocabulary
    shares: ClassShares
    parameters: np.ndarray
    rare_pairs: DataFrame | None = None


def tokenize(documents: DataFrame, tokenizer_path: str) -> TokenizedCorpus:
    """Tokenize each row once for training and scoring. Null or empty texts get only the end id."""
    definition = read_tokenizer_definition(tokenizer_path)
    end_id = vocabulary_size(definition)
    texts = documents.select(doc_key(), text_bytes())
    schema = f"{DOC_KEY_SCHEMA}, n_subwords long, ids binary"
    rows = map_batches(texts, _encode, schema, definition, end_id)
    return TokenizedCorpus(materialize(rows), end_id)


def train_language_model(
    corpus: TokenizedCorpus,
    shape: ModelShape = ModelShape(),
    rounds: int = 3,
    epochs: int = 1,
    tokens_per_replica: int = 1_000_000,
    learning_rate: float = 0.02,
    seed: int = 0,
    max_broadcast_pairs: int = 1 << 20,
) -> LanguageModel:
    """Train on every token of ``corpus`` for ``epochs`` epochs. Rows are not deduplicated.

    Every bigram is counted separately. The most frequent, up to ``max_broadcast_pairs``, are looked
    up locally in the scoring tasks, and the rest are resolved with a join.

    On an empty corpus the model keeps its random initialization, still a valid distribution.
    """
    pairs = _pair_counts(corpus)
    vocabulary = Vocabulary.fit(pairs, corpus.end_id, shape)
    parameters = AttentionNetwork.initial_parameters(shape, seed)
    num_tokens = corpus.rows.agg(F.sum("n_subwords")).first()[0] or 0
    num_replicas = math.ceil(num_tokens / rounds / tokens_per_replica)
    num_steps = epochs * rounds if num_tokens else 0
    for step in range(num_steps):
        doc_hash = xxhash64(lit(seed), lit(step // rounds), "doc")
        shards = (
            corpus.rows.where(pmod(doc_hash, rounds) == step % rounds)
            .select(
                "ids",
                doc_hash.alias("draw"),
                pmod(F.hash(doc_hash), num_replicas).alias("replica"),
            )
            .repartitionById(num_replicas, "replica")
            .sortWithinPartitions("draw")
        )
        rate = learning_rate * (1 - step / num_steps)
        replicas = map_batches(
            shards, _train_replica, _REPLICA_SCHEMA, shape, vocabulary, parameters, rate
        )
        parameters = _average_replicas(replicas, num_replicas, parameters)
    shares, rare_pairs = ClassShares.fit(pairs, vocabulary, shape, max_broadcast_pairs)
    return LanguageModel(shape, vocabulary, shares, parameters, rare_pairs)


def score_texts(
    corpus: TokenizedCorpus, model: LanguageModel, overlap: int = 4
) -> DataFrame:
    """Return ``doc``, ``n_subwords`` and ``score`` (log10 probability, including the end token).

    Texts of any length are scored with sliding windows that overlap by ``overlap`` positions. The
    overlap is used only as context, so each token is scored exactly once.
    """
    if not 0 <= overlap < model.shape.context:
        raise ValueError("the overlap must be shorter than the model's context")
    schema = f"{DOC_KEY_SCHEMA}, n_subwords long, score double"
    if model.rare_pairs is None:
        return map_batches(corpus.rows, _score, schema, model, overlap, False)

    local_model = replace(model, rare_pairs=None)
    schema = f"{schema}, others array<long>"
    scored = map_batches(corpus.rows, _score, schema, local_model, overlap, True)
    rows = materialize(scored.withColumn("row", monotonically_increasing_id()))
    pair_keys = rows.select("row", explode("others").alias("pair"))
    gains = (
        lookup_join(pair_keys, model.rare_pairs, "pair")
        .groupBy("row")
        .agg(F.sum("gain").alias("gain"))
    )
    score = col("score") + coalesce("gain", lit(0.0)) / math.log(10)
    return rows.join(gains, "row", "left").select(
        "doc", "n_subwords", score.alias("score")
    )


def _encode(batches: Batches, definition: str, end_id: int) -> Batches:
    for block in iter_blocks(batches):
        ids, counts = shared_encoder(definition).encode(block["text"], end_id)
        packed = np.split(
            ids.astype(np.min_scalar_type(end_id)), np.cumsum(counts)[:-1]
        )
        yield pa.record_batch(
            {
                "doc": block["doc"],
                "n_subwords": counts,
                "ids": [seq.tobytes() for seq in packed],
            }
        )


class _TokenBlock(NamedTuple):
    """A block's token ids, their preceding ids, and text lengths. The end id precedes each text."""

    ids: np.ndarray
    previous: np.ndarray
    lengths: np.ndarray


def _unpack_tokens(block: pa.RecordBatch, end_id: int) -> _TokenBlock:
    ids = np.frombuffer(b"".join(block["ids"].to_pylist()), np.min_scalar_type(end_id))
    return _TokenBlock(
        ids, np.roll(ids, 1), pc.binary_length(block["ids"]).to_numpy() // ids.itemsize
    )


def _pair_counts(corpus: TokenizedCorpus) -> DataFrame:
    """Count each (``previous``, ``token``) bigram across the corpus."""
    schema = "previous long, token long, count long"
    partial = map_batches(
        corpus.rows.select("ids"), _count_pairs, schema, corpus.end_id
    )
    return materialize(
        partial.groupBy("previous", "token").agg(F.sum("count").alias("count"))
    )


def _count_pairs(batches: Batches, end_id: int) -> Batches:
    vocab_size = end_id + 1
    for block in iter_blocks(batches, "ids", size=8 * 1024 * 1024):
        ids, previous, _ = _unpack_tokens(block, end_id)
        pairs = (
            previous.astype(np.min_scalar_type(vocab_size * vocab_size)) * vocab_size
            + ids
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        previous, ids = np.divmod(pairs.astype(np.int64), vocab_size)
        yield pa.record_batch({"previous": previous, "token": ids, "count": counts})


class _WindowBatch(NamedTuple):
    """A batch of windows, with each window's text index and input ids.

    ``classes`` holds the targets after the overlap. ``counted`` is false past the end of the text.
    """

    text: np.ndarray
    inputs: np.ndarray
    classes: np.ndarray
    counted: np.ndarray


def _iter_window_batches(
    tokens: _TokenBlock,
    vocabulary: Vocabulary,
    context: int,
    overlap: int,
    shuffled: bool,
) -> Iterator[_WindowBatch]:
    ids, previous, lengths = tokens
    inputs = vocabulary.input_of.take(previous)
    classes = vocabulary.class_of.take(ids)
    offsets = lengths_to_offsets(lengths)
    stride = context - overlap
    window_counts = np.maximum(-((overlap - lengths) // stride), 1)
    text_idx = parent_indices(window_counts)
    window_idx = concat_ranges(0, window_counts)
    starts = offsets[text_idx] + window_idx * stride
    ends = offsets[text_idx + 1]
    order = (
        np.random.default_rng(0).permutation(len(text_idx))
        if shuffled
        else np.arange(len(text_idx))
    )
    # The first window of each text has no overlap.
    overlaps = np.where(window_idx[order] > 0, overlap, 0)
    for first_target in np.unique(overlaps):
        group = order[overlaps == first_target]
        for batch in np.array_split(
            group, math.ceil(len(group) * context / _POSITIONS_PER_BATCH)
        ):
            positions = starts[batch, None] + np.arange(context)
            mask = positions[:, first_target:] < ends[batch, None]
            # Positions past the end of a text hold unrelated ids, which the causal mask hides.
            positions = np.minimum(positions, len(ids) - 1)
            targets = classes.take(positions[:, first_target:])
            yield _WindowBatch(text_idx[batch], inputs.take(positions), targets, mask)


def _train_replica(
    batches: Batches,
    shape: ModelShape,
    vocabulary: Vocabulary,
    parameters: np.ndarray,
    rate: float,
) -> Batches:
    """Train for one pass over a partition and yield the parameters weighted by its token count."""
    network = AttentionNetwork(shape, parameters.copy())
    optimizer = Adam(network.parameters)
    num_tokens = 0
    for block in iter_blocks(batches, "ids"):
        replica = block["replica"][:1]
        tokens = _unpack_tokens(block, vocabulary.end_id)
        for batch in _iter_window_batches(
            tokens, vocabulary, shape.context, overlap=0, shuffled=True
        ):
            optimizer.step(
                network.gradient(batch.inputs, batch.classes, batch.counted), rate
            )
        num_tokens += len(tokens.ids)
    if num_tokens:
        weighted = (num_tokens * network.parameters.astype(np.float64)).tobytes()
        yield pa.record_batch(
            {"replica": replica, "tokens": [num_tokens], "weighted": [weighted]}
        )


def _sum_replicas(batches: Batches) -> Batches:
    if non_empty := list(filter(len, batches)):
        rows = pa.concat_batches(non_empty).sort_by("replica")
        yield pa.record_batch(
            {
                "replica": rows["replica"].to_numpy()[:1] // _REPLICAS_PER_SUM,
                "tokens": [rows["tokens"].to_numpy().sum()],
                "weighted": [
                    sum(map(np.frombuffer, rows["weighted"].to_pylist())).tobytes()
                ],
            }
        )


def _average_replicas(
    replicas: DataFrame, num_replicas: int, default: np.ndarray
) -> np.ndarray:
    """Compute the token-weighted mean of the replicas, using tree aggregation to bound memory."""
    while num_replicas > _REPLICAS_PER_SUM:
        num_replicas = math.ceil(num_replicas / _REPLICAS_PER_SUM)
        parent = (col("replica") / _REPLICAS_PER_SUM).cast("int")
        replicas = map_batches(
            replicas.repartitionById(num_replicas, parent),
            _sum_replicas,
            _REPLICA_SCHEMA,
        )
    total = next(_sum_replicas(replicas.toArrow().to_batches()), None)
    if total is None:
        return default
    return np.float32(
        np.frombuffer(total["weighted"][0].as_py()) / total["tokens"][0].as_py()
    )


def _score(
    batches: Batches, model: LanguageModel, overlap: int, lists_others: bool
) -> Batches:
    network = AttentionNetwork(model.shape, model.parameters)
    vocabulary = model.vocabulary
    for block in iter_blocks(batches, "ids"):
        tokens = _unpack_tokens(block, vocabulary.end_id)
        within_class_logp = model.shares.log_probabilities(tokens.previous, tokens.ids)
        scores = np.add.reduceat(
            within_class_logp, lengths_to_offsets(tokens.lengths)[:-1]
        )
        for batch in _iter_window_batches(
            tokens, vocabulary, model.shape.context, overlap, shuffled=False
        ):
            class_logp = network.log_probabilities(batch.inputs, batch.classes).astype(
                np.float64
            )
            np.add.at(
                scores, batch.text, np.einsum("ij,ij->i", class_logp, batch.counted)
            )
        scored = block.select(["doc", "n_subwords"])
        scored = scored.append_column("score", pa.array(scores / np.log(10)))
        if lists_others:
            positions, pairs = model.shares.uncommon_pairs(tokens.previous, tokens.ids)
            counts = np.diff(
                np.searchsorted(positions, lengths_to_offsets(tokens.lengths))
            )
            scored = scored.append_column("others", to_lists(pairs, counts))
        yield scored
