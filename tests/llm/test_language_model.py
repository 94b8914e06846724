"""Tests for the attention model's gradient, normalisation and held-out likelihood."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    get_fold,
    make_document_rows,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tracklake.llm import queries, recipe
from tracklake.llm.attention import AttentionNetwork, ModelShape
from tracklake.llm.language_model import score_texts, tokenize, train_language_model
from tracklake.llm.subwords import get_tokenizer_path
from tracklake.llm.unigram import compute_unigram_scores

SMALL_SHAPE = ModelShape(inputs=7, classes=3, context=5, width=4)


def tokenize_rows(spark, rows):
    return tokenize(documents(spark, rows), get_tokenizer_path(recipe.TOKENIZER))


def reference_unigram_scores(rows, training_rows):
    counts = Counter(
        token for _, text, *_ in training_rows for token in [*split_words(text), None]
    )
    total = counts.total()
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            count > 0 for count in token_counts
        ), total, score


@pytest.fixture
def network():
    num_parameters = len(AttentionNetwork.initial_parameters(SMALL_SHAPE, 0))
    return AttentionNetwork(
        SMALL_SHAPE, np.random.default_rng(0).normal(0, 0.5, num_parameters)
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    windows = rng.integers(7, size=(6, 5))
    classes = rng.integers(3, size=(6, 5))
    loss_mask = rng.random((6, 5)) < 0.7

    def compute_loss(perturbation):
        perturbed_network = AttentionNetwork(
            SMALL_SHAPE, network.parameters + perturbation
        )
        return -perturbed_network.log_probabilities(windows, classes)[loss_mask].mean()

    expected = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.parameters))
    ]
    assert network.gradient(windows, classes, loss_mask) == pytest.approx(
        expected, abs=1e-6
    )


def test_attention_is_causal(network):
    windows = np.array([[1, 2, 3, 4, 5], [1, 2, 6, 4, 5]])
    first, second = network.log_probabilities(windows, np.zeros_like(windows))
    assert np.isclose(first, second, rtol=1e-12).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_suffix_predictions_match_full_window_predictions(network):
    rng = np.random.default_rng(2)
    windows = rng.integers(7, size=(6, 5))
    classes = rng.integers(3, size=(6, 5))
    full_log_probs = network.log_probabilities(windows, classes)
    assert network.log_probabilities(windows, classes[:, 2:]) == pytest.approx(
        full_log_probs[:, 2:]
    )


def test_gradient_does_not_accumulate_between_calls(network):
    windows = np.arange(10).reshape(2, 5) % 7
    loss_mask = np.ones((2, 5), bool)
    first_gradient = network.gradient(windows, windows % 3, loss_mask).copy()
    assert np.array_equal(
        network.gradient(windows, windows % 3, loss_mask), first_gradient
    )


@pytest.mark.parametrize("overlap", [0, 4, 15])
def test_windows_score_each_token_once_with_its_context(spark, overlap):
    texts = [
        None,
        *("a " * num_words for num_words in (14, 15, 16, 27, 28)),
        generate_text(40, 1),
    ]
    corpus = tokenize_rows(spark, make_document_rows(texts))
    model = train_language_model(corpus, rounds=1)
    network = AttentionNetwork(model.shape, model.parameters)
    vocabulary = model.vocabulary
    assert np.bincount(
        vocabulary.class_of, np.exp(vocabulary.log_share)
    ) == pytest.approx([1] * 32)

    def iter_token_scores(ids):
        inputs = vocabulary.input_of[[corpus.end_id, *ids]]
        within_class_log_probs = model.shares.log_probabilities(
            np.append(corpus.end_id, ids[:-1]), ids
        )
        for position, token in enumerate(ids):
            start = max(position - overlap, 0) // (16 - overlap) * (16 - overlap)
            window = np.resize(inputs[start : position + 1], (1, 16))
            class_log_probs = network.log_probabilities(
                window, np.full((1, 16), vocabulary.class_of[token])
            )
            yield (
                class_log_probs[0, position - start] + within_class_log_probs[position]
            ) / math.log(10)

    token_rows = collect_rows(corpus.rows, "doc.doc_id", "ids")
    expected = {
        doc_id: sum(iter_token_scores(np.frombuffer(ids, "u2")))
        for doc_id, ids in token_rows
    }
    actual = dict(
        collect_rows(score_texts(corpus, model, overlap), "doc.doc_id", "score")
    )
    assert actual == pytest.approx(expected, rel=1e-5)


def test_within_class_probabilities_sum_to_one_and_depend_on_previous_token(spark):
    # With so few inputs and classes, most tokens share both an input id and a class with others.
    texts = [
        "red wine green tea " * 200,
        generate_text(300, "filler"),
        "many other words appear once",
    ]
    corpus = tokenize_rows(spark, make_document_rows(texts))
    model = train_language_model(corpus, ModelShape(inputs=20, classes=2), rounds=1)
    packed_ids = dict(collect_rows(corpus.rows, "doc.doc_id", "ids"))[0]
    red, wine, green, tea = np.frombuffer(packed_ids, "u2")[:4]
    ids = np.arange(corpus.end_id + 1)
    unseen_id = 40_000
    probs_by_previous_id = {
        previous_id: np.exp(
            model.shares.log_probabilities(np.full_like(ids, previous_id), ids)
        )
        for previous_id in (red, green, unseen_id, corpus.end_id)
    }
    for probs in probs_by_previous_id.values():
        assert np.bincount(model.vocabulary.class_of, probs) == pytest.approx(
            [1, 1], rel=1e-5
        )
    assert min(probs_by_previous_id[red][wine], probs_by_previous_id[green][tea]) > 0.99


def test_tokens_sharing_input_id_have_separate_bigram_counts(spark):
    corpus = tokenize_rows(
        spark, make_document_rows(["red wine green tea " * 200, "of the " * 900])
    )
    model = train_language_model(corpus, ModelShape(inputs=3, classes=1), rounds=1)
    ids = np.frombuffer(dict(collect_rows(corpus.rows, "doc.doc_id", "ids"))[0], "u2")[
        4:9
    ]
    assert len(set(model.vocabulary.input_of[ids])) == 1
    assert np.exp(model.shares.log_probabilities(ids[:-1], ids[1:])).min() > 0.95


def test_scores_are_independent_of_bigram_broadcast_limit(spark):
    texts = [
        "red wine " * 50,
        generate_text(80, 0),
        None,
        generate_text(80, 0),
        "green tea " + generate_text(40, 1),
    ]
    corpus = tokenize_rows(spark, make_document_rows(texts))
    training_corpus = corpus.where(col("doc.doc_id") < 3)
    full_broadcast = train_language_model(training_corpus, rounds=1)
    partial_broadcast = train_language_model(
        training_corpus, rounds=1, max_broadcast_pairs=5
    )
    assert (
        full_broadcast.rare_pairs is None
        and 0 < len(partial_broadcast.shares.common) <= 5
    )
    expected, actual = (
        dict(collect_rows(score_texts(corpus, model), "doc.doc_id", "score"))
        for model in (full_broadcast, partial_broadcast)
    )
    assert actual == pytest.approx(expected)


def test_model_learns_dependencies_beyond_bigram_context(spark):
    # The last word depends on the first, three positions back, so only attention can capture it.
    valid_phrases = ["cat of the milk", "dog of the bone"]
    texts = [
        " ".join(np.random.default_rng(n).choice(valid_phrases, 400))
        for n in range(150)
    ]
    model = train_language_model(tokenize_rows(spark, make_document_rows(texts)))
    eval_corpus = tokenize_rows(
        spark,
        make_document_rows([*valid_phrases, "cat of the bone", "dog of the milk"]),
    )
    scores = dict(collect_rows(score_texts(eval_corpus, model), "doc.doc_id", "score"))
    assert min(scores[0], scores[1]) > max(scores[2], scores[3]) + 1


def test_multi_replica_training_is_independent_of_partitioning(spark):
    corpus = tokenize_rows(
        spark, make_document_rows(generate_text(30, n) for n in range(120))
    )
    variants = [corpus, corpus._replace(rows=corpus.rows.repartition(5))]
    first, second = (
        train_language_model(variant, rounds=1, tokens_per_replica=900)
        for variant in variants
    )
    assert np.array_equal(first.parameters, second.parameters)


@pytest.mark.parametrize("learns", [True, False])
def test_trained_and_untrained_models_score_edge_case_rows(spark, learns):
    corpus = tokenize_rows(spark, EDGE_CASE_ROWS)
    model = train_language_model(corpus.where(lit(learns)), rounds=2)
    scored_rows = collect_rows(score_texts(corpus, model), "doc.doc_id", "score")
    assert Counter(doc_id for doc_id, _ in scored_rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(-math.inf < score < 0 for _, score in scored_rows)
    assert score_texts(tokenize_rows(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("training", "common"),
    [(EDGE_CASE_ROWS[1:6], 0), (EDGE_CASE_ROWS[3:], 300), ([], 9)],
)
def test_unigram_scores_match_reference_across_broadcast_limits(
    spark, training, common
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    training_df = documents(spark, training)
    scored_df = compute_unigram_scores(
        docs_df, training_df, max_broadcast_tokens=common
    )
    actual_df = scored_df.withColumn("doc", col("doc.doc_id"))
    assert_same_rows(actual_df, reference_unigram_scores(EDGE_CASE_ROWS, training))


def test_job_trains_on_nine_folds_and_generalises_to_held_out_fold(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    report = queries.language_model_scores(spark, sample_dir).toPandas()
    baseline = report[["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]]
    training_rows = [row for row in rows if get_fold(row[0], 10)]
    assert_same_rows(
        baseline.itertuples(index=False), reference_unigram_scores(rows, training_rows)
    )
    assert report.held_out.tolist() == [
        get_fold(doc_id, 10) == 0 for doc_id in report.doc_id
    ]
    totals = report.groupby("held_out")[["score", "n_subwords"]].sum()
    training_score, held_out_score = totals.score / totals.n_subwords
    assert held_out_score > -2.3 and held_out_score == pytest.approx(
        training_score, rel=0.1
    )


def test_held_out_likelihood_exceeds_unigram_baseline(spark, samples):
    held_out_df = queries.language_model_scores(spark, str(samples / "sf0.1")).where(
        "held_out"
    )
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.97 * base_score
