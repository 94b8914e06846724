"""Tests for ordinal model parameter recovery and the quality classifier's held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import get_executed_plan, create_df
from tracklake.llm import queries, recipe
from tracklake.llm.documents import sample_labelled_examples
from tracklake.llm.ordinal import OrdinalModel
from tracklake.llm.quality import drop_low_quality, fit_quality_model, grade_documents
from tracklake.llm.ragged import SparseMatrix


def make_ratings(spark, rows):
    return create_df(spark, "doc_id long, grade int", rows)


def generate_low_quality_text(noise_fraction: float, seed: int) -> str:
    """Generate text with ``noise_fraction`` of its words uppercased and suffixed with ``!!``."""
    words = generate_text(60, seed).split()
    num_noisy = int(noise_fraction * len(words))
    return " ".join(
        [f"{word.upper()}!!" for word in words[:num_noisy]] + words[num_noisy:]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = make_document_rows(
        generate_low_quality_text(1 - n % 3 / 2, n) for n in range(150)
    )
    ratings = [(n, n % 3) for n in range(150)] + [
        (0, None),
        (None, 2),
        (3, 0),
        (777, 1),
    ]
    return fit_quality_model(
        documents(spark, rows + EDGE_CASE_ROWS), make_ratings(spark, ratings)
    )


def test_fit_recovers_weights_and_thresholds_for_four_grades():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(20_000, 3))
    weights = [1.5, -2, 0]
    thresholds = [-2, 0.5, 1]
    grades = 10 * np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseMatrix(dense.shape, *np.nonzero(dense), dense.ravel())
    fitted_model = OrdinalModel.fit(features, grades, penalty=0.1)
    assert fitted_model.weights == pytest.approx(weights, abs=0.08)
    assert fitted_model.thresholds == pytest.approx(thresholds, abs=0.08)
    probabilities = fitted_model.probabilities(features)
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(1)
    assert (probabilities @ fitted_model.grades).mean() == pytest.approx(
        grades.mean(), abs=0.1
    )


def test_grades_unseen_texts_in_order_without_shuffle(spark, model):
    docs_df = documents(
        spark,
        make_document_rows(
            generate_low_quality_text(fraction, 999) for fraction in (1, 0.5, 0)
        ),
    )
    graded_df = grade_documents(docs_df, model, min_grade=2)
    predicted_grades = [grade for grade, in collect_rows(graded_df, "expected_grade")]
    assert predicted_grades == pytest.approx([0, 1, 2], abs=0.25)
    assert collect_rows(graded_df, "kept") == [(False,), (False,), (True,)]
    assert "Exchange" not in get_executed_plan(graded_df)
    assert_same_rows(
        drop_low_quality(docs_df, model, min_grade=1), collect_rows(docs_df)[1:]
    )


def test_grades_all_edge_case_rows(spark, model):
    graded_rows = grade_documents(
        documents(spark, EDGE_CASE_ROWS), model, min_grade=1
    ).collect()
    assert [row.doc_id for row in graded_rows] == [row[0] for row in EDGE_CASE_ROWS]
    assert all(
        0 <= row.tail_probability <= 1 and 0 <= row.expected_grade <= 2
        for row in graded_rows
    )
    assert graded_rows[0][1:] == graded_rows[1][1:] == graded_rows[2][1:]
    assert grade_documents(documents(spark, []), model, min_grade=1).collect() == []


@pytest.mark.parametrize("rated", [[], [(903, 0), (904, 0)]])
def test_keeps_all_documents_with_fewer_than_two_distinct_grades(spark, rated):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    graded_df = grade_documents(
        docs_df, fit_quality_model(docs_df, make_ratings(spark, rated)), min_grade=1
    )
    assert set(collect_rows(graded_df, "expected_grade", "kept")) == {(None, True)}


def test_sampling_deduplicates_and_respects_limit(spark):
    docs_df = documents(
        spark,
        make_document_rows(["same"] * 50 + [generate_text(3, n) for n in range(5)]) * 2,
    )
    labels_df = create_df(spark, "doc_id long, label int", [(n, 1) for n in range(55)])
    assert sample_labelled_examples(docs_df, labels_df, limit=100).count() == 6
    assert sample_labelled_examples(docs_df, labels_df, limit=4).count() == 4


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    docs_df = recipe.read_table(spark, sample_dir, "documents")
    labels_df = recipe.read_table(spark, sample_dir, "labels")
    training_labels_df = labels_df.where("doc_id % 2 = 0").select(
        "doc_id", col("quality").alias("grade")
    )
    graded_df = grade_documents(
        docs_df, fit_quality_model(docs_df, training_labels_df), min_grade=1
    )
    held_out = graded_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").toPandas()
    retention_rates = held_out.groupby("quality").kept.mean()
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.1


def test_job_predictions_match_quality_labels(spark, sample_dir):
    labels_df = recipe.read_table(spark, sample_dir, "labels")
    report = (
        queries.quality_grades(spark, sample_dir).join(labels_df, "doc_id").toPandas()
    )
    assert (report.kept == report.quality).mean() >= 0.99
