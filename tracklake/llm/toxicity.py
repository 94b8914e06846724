"""Toxicity scoring with a k-nearest-neighbour classifier on exact TF-IDF cosine similarity.

Abuse is usually a few words in a long text, so over the full vocabulary the nearest example would
only match on topic. As is standard for kNN text classification (Yang and Pedersen, 1997), feature
selection restricts the vectors to terms associated with the label. A term is a word truncated to a
short stem. An extra feature grows with text length, to distinguish a passing mention from a rant.

The right selection threshold depends on the labelled data: in a language with few labels, insults
are only weakly associated with the label. The threshold is therefore tuned by leave-one-out
cross-validation on the examples.

The number of examples is bounded, so each task searches its own copy of the index, and the corpus
is never shuffled.
"""

from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, exp, explode, lit, log, when

from tracklake.llm.block_max import BlockMaxIndex
from tracklake.llm.documents import doc_id, sample_labelled_examples, text_bytes
from tracklake.llm.optimize import minimize, sigmoid
from tracklake.llm.ragged import (
    SparseMatrix,
    from_lists,
    lengths_to_offsets,
    parent_indices,
    to_lists,
)
from tracklake.llm.tasks import Batches, iter_blocks, map_batches
from tracklake.llm.words import PUNCTUATION, WHITESPACE, Words
from tracklake.sources.scratch import materialize

_SHORT_STEM_BYTES, _LONG_STEM_BYTES = 4, 6
# Added to every cosine distance, so that an identical example has a finite weight.
_MIN_DISTANCE = 0.01
# Prior "not toxic" weight added to every vote, to avoid dividing by zero without neighbours.
_DOUBT = 0.5
# Thresholds whose total losses differ by less than this many nats are treated as tied.
_LOSS_TOLERANCE = 1.0

_VECTOR_SCHEMA = "terms array<long>, counts array<long>"
_VOTE_SCHEMA = "vote double, examples array<long>, cosines array<double>"


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    k: int = 15,
    max_examples: int = 50_000,
    max_terms: int = 8_192,
    *,
    min_lift: float = 3.0,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` estimating the probability that it is toxic, and as
    evidence the ids of its ``k`` nearest ``examples`` with their ``cosines``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; null is ignored). At most ``max_examples``
    labelled texts are indexed, on at most ``max_terms`` terms: those whose likelihood-ratio
    statistic for toxicity reaches a threshold chosen by leave-one-out cross-validation.
    Document frequencies come from all ``documents``. Votes are weighted by inverse distance, and
    ties between neighbours are broken by lowest id.

    With many examples even a weak association is significant, such as that of a language's common
    words. A term must therefore also be over ``min_lift`` times as frequent in toxic texts as in
    clean ones. At 1 any positive association qualifies; texts then share many terms, and searches
    are much slower.

    A text that is null or has no words has no neighbours, and is scored as having no toxic votes.
    With no labels at all, every score is 0.5.
    """
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("label")
    )
    examples = materialize(
        sample_labelled_examples(documents, binary_labels, max_examples)
    )
    terms, associations = _select_candidate_terms(examples, max_terms, min_lift)
    texts = documents.select(doc_id(), text_bytes())
    vectors = materialize(
        map_batches(texts, _count_terms, f"doc_id long, {_VECTOR_SCHEMA}", terms)
    )
    label_schema = "doc_id long, label boolean"
    examples = materialize(
        map_batches(examples, _count_terms, f"{label_schema}, {_VECTOR_SCHEMA}", terms)
    )

    idf = _compute_idf(vectors, len(terms) + 1)
    classifier, (slope, intercept) = _select_best_classifier(
        examples, idf, associations, k
    )
    score = 1 / (1 + exp(-slope * col("vote") - intercept))
    votes = map_batches(vectors, _vote, f"doc_id long, {_VOTE_SCHEMA}", classifier)
    return votes.select("doc_id", score.alias("score"), "examples", "cosines")


@dataclass(frozen=True)
class _KnnClassifier:
    """An index of examples sorted by ``ids``, where the ``k`` nearest vote on each text.

    Terms excluded by feature selection have an ``idf`` of 0.
    """

    index: BlockMaxIndex
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    k: int
    skips_own_id: bool = False


def _split_words(block: pa.RecordBatch) -> Words:
    return Words.of(block["text"], separators=WHITESPACE + PUNCTUATION)


def _extract_stems(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every stem occurrence."""
    doc_indices = parent_indices(words.counts)
    is_long = words.ends - words.starts > _SHORT_STEM_BYTES
    hashes = np.append(
        words.hashes(_SHORT_STEM_BYTES), words.hashes(_LONG_STEM_BYTES)[is_long]
    )
    return np.append(doc_indices, doc_indices[is_long]), hashes.view(np.int64)


def _count_by_label(batches: Batches) -> Batches:
    for block in iter_blocks(batches, size=4 * 1024 * 1024):
        doc_indices, hashes = _extract_stems(_split_words(block))
        term_indices, terms = pd.factorize(hashes)
        term_indices, doc_indices = np.divmod(
            pd.unique(term_indices * len(block) + doc_indices), len(block)
        )
        is_toxic = block["label"].to_numpy(zero_copy_only=False)[doc_indices]
        yield pa.record_batch(
            {
                "term": terms,
                "toxic": np.bincount(term_indices[is_toxic], minlength=len(terms)),
                "clean": np.bincount(term_indices[~is_toxic], minlength=len(terms)),
            }
        )


def _select_candidate_terms(
    examples: DataFrame, max_terms: int, min_lift: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and G-statistics (presence vs. label) of stems associated with toxicity."""
    label_counts = examples.agg(count_if("label"), count_if(~col("label"))).first()
    total_toxic, total_clean = map(lit, label_counts)
    toxic, clean = col("toxic"), col("clean")

    def log_likelihood(*counts: Column) -> Column:
        return sum(when(n > 0, n * log(n / sum(counts))).otherwise(0) for n in counts)

    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    candidates = (
        map_batches(examples, _count_by_label, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .where(toxic * total_clean > min_lift * clean * total_toxic)
        .withColumn(
            "association",
            2 * (split_log_likelihood - log_likelihood(total_toxic, total_clean)),
        )
        .orderBy(desc("association"), "term")
        .limit(max_terms)
    )
    table = candidates.toArrow().sort_by("term")
    return table["term"].to_numpy(), table["association"].to_numpy()


def _select_best_classifier(
    examples: DataFrame, idf: np.ndarray, associations: np.ndarray, k: int
) -> tuple[_KnnClassifier, list[float]]:
    """Return the classifier with the best leave-one-out loss, and its calibration coefficients.

    The threshold is halved until every stem is selected. Ties go to the strictest threshold.
    """
    table = examples.toArrow().sort_by(
        [("doc_id", "ascending"), ("label", "ascending")]
    )
    ids = table["doc_id"].to_numpy()
    is_toxic = table["label"].to_numpy()
    _, exponents = np.frexp(associations.clip(min=1))
    schema = f"doc_id long, label boolean, {_VOTE_SCHEMA}"
    trials = []
    for min_exponent in sorted(set(exponents), reverse=True) or [0]:
        masked_idf = idf * np.append(exponents >= min_exponent, True)
        classifier = _KnnClassifier(
            BlockMaxIndex(_normalized_tfidf(table, masked_idf)),
            masked_idf,
            ids,
            is_toxic,
            k,
        )
        votes = map_batches(
            examples, _vote, schema, replace(classifier, skips_own_id=True)
        )
        coeffs, loss = _calibrate(votes.select("vote", "label").toArrow())
        trials.append((loss, classifier, coeffs))
    min_loss = min(loss for loss, _, _ in trials)
    return next(
        (classifier, coeffs)
        for loss, classifier, coeffs in trials
        if loss < min_loss + _LOSS_TOLERANCE
    )


def _count_terms(batches: Batches, stems: np.ndarray) -> Batches:
    """Replace each text with its term counts, plus a final term for its log2-scaled word count."""
    index = pd.Index(stems)
    for block in iter_blocks(batches):
        words = _split_words(block)
        doc_indices, hashes = _extract_stems(words)
        term_indices = index.get_indexer(hashes)
        matched = np.flatnonzero(term_indices >= 0)
        _, log_lengths = np.frexp(words.counts)
        cells = [
            doc_indices[matched] << 32 | term_indices[matched],
            parent_indices(log_lengths) << 32 | len(stems),
        ]
        cells, counts = np.unique(np.concatenate(cells), return_counts=True)
        lengths = np.bincount(cells >> 32, minlength=len(block))
        vectors = block.drop_columns("text")
        vectors = vectors.append_column("terms", to_lists(cells & 0xFFFFFFFF, lengths))
        yield vectors.append_column("counts", to_lists(counts, lengths))


def _compute_idf(vectors: DataFrame, n_terms: int) -> np.ndarray:
    doc_counts = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    frequencies = np.bincount(
        doc_counts["term"].to_numpy(), doc_counts["count"].to_numpy(), n_terms
    )
    return 1 + np.log((1 + vectors.count()) / (1 + frequencies))


def _normalized_tfidf(
    vectors: pa.RecordBatch | pa.Table, idf: np.ndarray
) -> SparseMatrix:
    (terms, lengths), (counts, _) = from_lists(vectors["terms"]), from_lists(
        vectors["counts"]
    )
    rows, weights = parent_indices(lengths), (1 + np.log(counts)) * idf[terms]
    rows, terms, weights = (column[weights > 0] for column in (rows, terms, weights))
    norms = np.sqrt(np.bincount(rows, weights * weights))
    return SparseMatrix((len(lengths), len(idf)), rows, terms, weights / norms[rows])


def _vote(batches: Batches, panel: _KnnClassifier) -> Batches:
    # Cache searches: most texts contain none of the stems, so they share the same unit vector.
    @lru_cache(maxsize=1024)
    def search(terms: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
        return panel.index.search(
            np.frombuffer(terms, "i8"), np.frombuffer(weights), panel.k + 1
        )

    for batch in filter(len, batches):
        queries, neighbours = _normalized_tfidf(batch, panel.idf), []
        offsets = lengths_to_offsets(
            np.bincount(queries.rows, minlength=len(batch))
        ).tolist()
        for i, query_id in enumerate(batch["doc_id"].to_pylist()):
            span = slice(offsets[i], offsets[i + 1])
            rows, cosines = search(
                queries.columns[span].tobytes(), queries.values[span].tobytes()
            )
            if panel.skips_own_id:
                rows, cosines = (
                    rows[panel.ids[rows] != query_id],
                    cosines[panel.ids[rows] != query_id],
                )
            neighbours.append((rows[: panel.k], cosines[: panel.k]))

        lengths = np.array([len(rows) for rows, _ in neighbours])
        rows, cosines = map(np.concatenate, zip(*neighbours, strict=True))
        doc_indices, weights = parent_indices(lengths), 1 / (
            1 - cosines + _MIN_DISTANCE
        )
        toxic_weights = np.bincount(
            doc_indices, weights * panel.toxic[rows], len(batch)
        )
        votes = toxic_weights / (np.bincount(doc_indices, weights, len(batch)) + _DOUBT)
        result = batch.drop_columns(["terms", "counts"]).append_column(
            "vote", pa.array(votes)
        )
        result = result.append_column("examples", to_lists(panel.ids[rows], lengths))
        yield result.append_column("cosines", to_lists(cosines, lengths))


def _calibrate(votes: pa.Table) -> tuple[list[float], float]:
    """Calibrate leave-one-out votes to probabilities using Platt scaling with smoothed targets.

    Returns the sigmoid's slope and intercept, and the final loss.
    """
    votes = votes.sort_by([("vote", "ascending"), ("label", "ascending")])
    features = np.column_stack([votes["vote"].to_numpy(), np.ones(len(votes))])
    is_toxic = votes["label"].to_numpy()
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )

    def objective(coeffs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coeffs
        loss = (np.logaddexp(0, logits) - targets * logits).sum()
        return loss, (sigmoid(logits) - targets) @ features

    coeffs = minimize(objective, np.zeros(2))
    return coeffs.tolist(), objective(coeffs)[0]
