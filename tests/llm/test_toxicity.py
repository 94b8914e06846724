"""Tests for the block-max index against brute force, and for held-out toxicity accuracy."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    get_fold,
    make_document_rows,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import create_df
from tracklake.llm import queries
from tracklake.llm.block_max import BlockMaxIndex
from tracklake.llm.ragged import SparseMatrix
from tracklake.llm.toxicity import score_toxicity


def labels(spark, rows):
    return create_df(spark, "doc_id long, toxic int", rows)


def build_index(dense):
    return BlockMaxIndex(
        SparseMatrix(dense.shape, *np.nonzero(dense), dense[dense > 0])
    )


@pytest.mark.parametrize("k", [1, 15, 5_000])
def test_index_returns_exact_top_k_including_ties(k):
    rng = np.random.default_rng(k)
    dense = rng.integers(1, 9, (3_000, 40)) * (rng.random((3_000, 40)) < 0.08) / 8
    index = build_index(dense)
    for query in dense[:60]:
        scores = dense @ query
        top_k = [row for row in np.argsort(-scores, kind="stable")[:k] if scores[row]]
        rows, actual_scores = index.search(np.flatnonzero(query), query[query > 0], k)
        assert (rows.tolist(), actual_scores.tolist()) == (
            top_k,
            scores[top_k].tolist(),
        )


def test_search_prunes_most_blocks(monkeypatch):
    index = build_index(np.linspace(1, 2, 32_000)[:, None])
    scored_blocks = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored_blocks.extend(args[0]) or original_score(*args),
    )
    assert index.search(np.array([0]), np.array([1.0]), 2)[0].tolist() == [
        31_999,
        31_998,
    ]
    assert len(scored_blocks) < 10


def test_detects_toxicity_at_any_position_and_reports_exact_cosines(spark):
    # "grr" and "bah" are synthetic insults for this test.
    insults = ["grr", "bah", "grr bah", "", "", ""]
    train_rows = make_document_rows(
        f"{generate_text(30, n)} {insults[n % 6]}" for n in range(120)
    )
    test_rows = [
        (500, f"{LONG_TEXT} GRR!", "a"),
        (501, "grr grr bah", "a"),
        *EDGE_CASE_ROWS,
    ]
    label_rows = [(n, int(n % 6 < 3)) for n in range(120)] + [
        (0, 1),
        (903, None),
        (None, 1),
        (777, 1),
    ]
    scored = score_toxicity(
        documents(spark, train_rows + test_rows), labels(spark, label_rows), k=3
    ).collect()
    assert len(scored) == len(train_rows + test_rows)
    rows_by_id = {row.doc_id: row for row in scored}
    assert min(rows_by_id[500].score, rows_by_id[501].score) > 0.9
    assert (rows_by_id[500].examples, rows_by_id[501].examples) == (
        [0, 6, 12],
        [2, 8, 14],
    )
    idf = 1 + np.log((1 + len(scored)) / (1 + np.array([42, 41, len(scored) - 4])))
    query_vec, example_vec = (1 + np.log([[2, 1, 2], [1, 1, 6]])) * idf
    cosine = (
        np.dot(query_vec, example_vec)
        / math.hypot(*query_vec)
        / math.hypot(*example_vec)
    )
    assert rows_by_id[501].cosines == pytest.approx([cosine] * 3)
    edge_cases = [row for row in scored if row.doc_id not in range(502)]
    assert all(row.score < 0.1 for row in edge_cases)
    expected = [
        (doc_id, [3, 4, 5] if split_words(text) else [])
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows([(row.doc_id, row.examples) for row in edge_cases], expected)


def test_detects_toxicity_in_language_with_few_toxic_labels(spark):
    # Both languages and their insults are synthetic.
    insults = {"w": "grr", "z": "bah"}

    def make_text(language, toxic, seed):
        return f"{generate_text(20, seed, vocabulary=8).replace('w', language)} {insults[language] * toxic}"

    train_cases = [("w", 1)] * 40 + [("w", 0)] * 160 + [("z", 1)] * 3 + [("z", 0)] * 20
    test_cases = [(language, toxic) for language in insults for toxic in (0, 1)] * 5
    df = documents(
        spark,
        make_document_rows(
            make_text(*case, n) for n, case in enumerate(train_cases + test_cases)
        ),
    )
    labels_df = labels(spark, [(n, toxic) for n, (_, toxic) in enumerate(train_cases)])
    scores = dict(collect_rows(score_toxicity(df, labels_df), "doc_id", "score"))
    flagged = Counter(
        case for n, case in enumerate(test_cases, len(train_cases)) if scores[n] >= 0.5
    )
    assert flagged == {("w", 1): 5, ("z", 1): 5}


def test_excludes_common_word_with_low_lift(spark):
    # "the" is in every toxic text and in half of the clean ones.
    rows = make_document_rows(
        ["the grr", "the w1", "w2 w3"][n % 3] + f" n{n}" for n in range(300)
    )
    labels_df = labels(spark, [(n, int(n % 3 == 0)) for n in range(300)])
    scored_df = score_toxicity(documents(spark, rows), labels_df, k=2).where(
        "doc_id IN (1, 2)"
    )
    assert collect_rows(scored_df, "examples") == [([1, 2],)] * 2


def test_lower_min_lift_includes_weakly_associated_word(spark):
    rows = make_document_rows(
        ["the w1", "the w1", "w1 w2"][n % 3] + "." * n for n in range(90)
    )
    labels_df = labels(spark, [(n, int(n % 3 == 0)) for n in range(90)])
    for lift, nearest_ids in [(3, [0, 1]), (1.5, [2, 5])]:
        scored_df = score_toxicity(
            documents(spark, rows), labels_df, k=2, min_lift=lift
        )
        assert collect_rows(scored_df.where("doc_id = 2"), "examples") == [
            (nearest_ids,)
        ]


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(903, 0)], 1 / 3), ([(903, 1)], 2 / 3)]
)
def test_empty_or_single_class_labels_give_constant_smoothed_score(spark, marks, score):
    scored = collect_rows(
        score_toxicity(documents(spark, EDGE_CASE_ROWS), labels(spark, marks)), "score"
    )
    assert [actual for actual, in scored] == pytest.approx(
        [score] * len(EDGE_CASE_ROWS), abs=1e-3
    )


def test_empty_input_returns_no_rows(spark):
    assert score_toxicity(documents(spark, []), labels(spark, [(1, 1)])).collect() == []


def test_held_out_scores_are_accurate_and_calibrated(spark, samples):
    data_dir = str(samples / "sf0.1")
    report = queries.toxicity_scores(spark, data_dir).toPandas()
    assert report.held_out.tolist() == [
        get_fold(doc_id, 3) == 1 for doc_id in report.doc_id
    ]
    report["toxic"] = report.doc_id.map(
        dict(read_sample_rows(data_dir, "labels", "doc_id", "toxic"))
    )
    held_out = report[report.held_out].dropna()
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)
