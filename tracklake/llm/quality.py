"""Document quality classifier using ordinal regression on hashed text features.

The model is fitted on a bounded sample. Inference is a single pass over the corpus with no shuffle.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tracklake.llm.documents import (
    DOC_KEY_SCHEMA,
    doc_key,
    sample_labelled_examples,
    text_bytes,
    anti_join_documents,
)
from tracklake.llm.ordinal import OrdinalModel
from tracklake.llm.ragged import SparseMatrix, from_lists, parent_indices, to_lists
from tracklake.llm.tasks import Batches, iter_blocks, map_batches
from tracklake.llm.words import Words, hash_uint64

_BUCKET_BITS = 16
NUM_BUCKETS = 1 << _BUCKET_BITS

# Word shapes map uppercase to "A", digits to "0", punctuation to itself and the rest to "a".
_CHARACTER_KIND = np.full(256, ord("a"), np.uint64)
_CHARACTER_KIND[list(string.ascii_uppercase.encode())] = ord("A")
_CHARACTER_KIND[list(string.digits.encode())] = ord("0")
_CHARACTER_KIND[list(string.punctuation.encode())] = list(string.punctuation.encode())


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = 8_000,
    penalty: float = 0.1,
) -> OrdinalModel:
    """Fit a quality model on ``ratings`` (``doc_id``, ``grade``), where a higher grade is better.

    Uses at most ``max_examples`` rated texts, each untruncated and with at most :data:`NUM_BUCKETS`
    features. Null grades are ignored, and a text yields one example per distinct grade.
    """
    labels = ratings.select("doc_id", col("grade").cast("double").alias("label"))
    examples = sample_labelled_examples(documents, labels, max_examples)
    schema = "doc_id long, label double, buckets array<int>, values array<float>"
    table = map_batches(examples, _describe_examples, schema).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    buckets, lengths = from_lists(table["buckets"])
    values, _ = from_lists(table["values"])
    features = SparseMatrix(
        (len(table), NUM_BUCKETS), parent_indices(lengths), buckets, values
    )
    return OrdinalModel.fit(features, table["label"].to_numpy(), penalty)


def grade_documents(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for every row.

    A document is kept if its tail probability, ``P(grade >= min_grade)``, is at least
    ``min_probability``. Null or empty texts have no features and are graded by the thresholds
    alone. A model fitted on fewer than two distinct grades predicts nulls and keeps every row.
    """
    return _compute_grades(documents, model, min_grade, min_probability).select(
        "doc.doc_id", "expected_grade", "tail_probability", "kept"
    )


def drop_low_quality(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows kept by :func:`grade_documents`, with all their columns."""
    graded = _compute_grades(documents, model, min_grade, min_probability)
    return anti_join_documents(documents, graded.where(~col("kept")))


def extract_text_features(texts: pa.Array) -> SparseMatrix:
    """Hash words and word shapes into features weighted by the square root of relative frequency.

    A word shape encodes the character classes of the first and last character, and whether the word
    repeats the previous one.
    """
    words = Words.of(texts, lower=False)
    hashes = words.hashes()
    row_ids = parent_indices(words.counts)
    characters = np.frombuffer(words.data, np.uint8)
    shapes = _CHARACTER_KIND[characters[words.starts]] << 9
    shapes |= _CHARACTER_KIND[characters[words.ends - 1]] << 1
    shapes[1:] |= (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    buckets = np.stack([hashes, hash_uint64(shapes)]) >> (64 - _BUCKET_BITS)
    keys, counts = np.unique(
        row_ids << _BUCKET_BITS | buckets.view(np.int64), return_counts=True
    )
    rows = keys >> _BUCKET_BITS
    values = np.sqrt(counts / words.counts[rows]).astype(np.float32)
    return SparseMatrix(
        (len(texts), NUM_BUCKETS), rows, keys & (NUM_BUCKETS - 1), values
    )


def _describe_examples(batches: Batches) -> Batches:
    for block in iter_blocks(batches):
        features = extract_text_features(block["text"])
        lengths = np.bincount(features.rows, minlength=len(block))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "label": block["label"],
                "buckets": to_lists(features.columns.astype(np.int32), lengths),
                "values": to_lists(features.values, lengths),
            }
        )


def _compute_grades(
    documents: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float
) -> DataFrame:
    texts = documents.select(doc_key(), text_bytes())
    if len(model.grades) < 2:
        null_score = lit(None).cast("double")
        graded = texts.withColumns(
            {"expected_grade": null_score, "tail_probability": null_score}
        )
    else:
        schema = f"{DOC_KEY_SCHEMA}, expected_grade double, tail_probability double"
        graded = map_batches(texts, _grade_texts, schema, model, min_grade)
    return graded.withColumn(
        "kept", coalesce("tail_probability", lit(1.0)) >= min_probability
    )


def _grade_texts(batches: Batches, model: OrdinalModel, min_grade: float) -> Batches:
    for block in iter_blocks(batches):
        probabilities = model.probabilities(extract_text_features(block["text"]))
        yield pa.record_batch(
            {
                "doc": block["doc"],
                "expected_grade": probabilities @ model.grades,
                "tail_probability": (probabilities @ (model.grades >= min_grade)).clip(
                    0, 1
                ),
            }
        )
