"""Tests for curriculum mixing against manually computed targets and positions."""

from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import get_executed_plan, create_df
from tracklake.llm import queries, recipe
from tracklake.llm.mixing import place_documents, sort_for_training


def make_schedule(spark, **weights):
    return create_df(spark, "source string, weights array<double>", weights.items())


def make_corpus(spark, **counts):
    """Create a corpus with the given number of ten-word documents per source."""
    sources = Counter(counts).elements()
    return documents(
        spark, [(n, generate_text(10, n), source) for n, source in enumerate(sources)]
    )


def count_sampled_words(placed_df):
    word_counts = Counter()
    for source, size, positions in collect_rows(
        placed_df, "row.source", "size", "positions"
    ):
        word_counts[source] += size * len(positions)
    return word_counts


def test_excess_budget_of_capped_sources_is_redistributed_iteratively(spark):
    # Of 1,000 words, a is capped at 60, then b's allocation of 470 is capped at 450; c gets 490.
    schedule_df = make_schedule(spark, a=[1.0], b=[1.0], c=[1.0])
    placed_df = place_documents(make_corpus(spark, a=2, b=15, c=83), schedule_df)
    targets = dict(collect_rows(placed_df, "row.source", "target"))
    assert targets == pytest.approx({"a": 60, "b": 450, "c": 490})
    assert count_sampled_words(placed_df) == {"a": 60, "b": 450, "c": 490}


def test_positions_follow_inverse_cdf_of_weights(spark):
    schedule_df = make_schedule(
        spark, rising=[0.0, 2.0], flat=[1.0], late=[0.0, 0.0, 4.0]
    )
    placed_df = place_documents(
        make_corpus(spark, rising=20, flat=20, late=20), schedule_df
    )
    actual = sorted(
        (source, *positions)
        for source, positions in collect_rows(placed_df, "row.source", "positions")
    )
    quantiles = [(rank + 0.5) / 20 for rank in range(20)]
    expected = [("flat", quantile) for quantile in quantiles]
    expected += [("late", 0.5 + quantile**0.5 / 2) for quantile in quantiles]
    assert_same_rows(
        actual, expected + [("rising", quantile**0.5) for quantile in quantiles]
    )


def test_training_order_follows_positions_and_preserves_columns(spark):
    docs_df = make_corpus(spark, early=10, late=30)
    placed_df = place_documents(
        docs_df, make_schedule(spark, early=[1.0, 0.0, 0.0], late=[0.0, 0.0, 1.0])
    )
    ordered_df = sort_for_training(placed_df)
    assert ordered_df.columns == docs_df.columns
    actual = collect_rows(ordered_df, "source", "doc_id")
    assert [source for source, _ in actual] == ["early"] * 20 + ["late"] * 20
    assert actual[:10] == actual[10:20]
    plan = get_executed_plan(ordered_df)
    assert "rangepartitioning" in plan and "Python" not in plan and "Arrow" not in plan


def test_missing_null_and_negative_weights_count_as_zero(spark):
    schedule_df = make_schedule(
        spark, a=[1.0], b=None, c=[None, -1.0], d=[], absent=[5.0]
    )
    placed_df = place_documents(
        make_corpus(spark, a=10, b=1, c=1, d=1, e=1), schedule_df
    )
    assert +count_sampled_words(placed_df) == {"a": 140}


def test_edge_case_row_positions_are_independent_of_partitioning(spark, configure):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    results = []
    for num_partitions in ("2", "13"):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        placed_df = place_documents(
            docs_df.repartition(int(num_partitions)), recipe.build_curriculum(docs_df)
        )
        results.append(collect_rows(placed_df, "row.doc_id", "size", "positions"))
    assert_same_rows(*results)
    expected_sizes = [
        (doc_id, len(split_words(text))) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows([row[:2] for row in results[0]], expected_sizes)
    assert all(
        len(positions) <= (3 if size else 0) for _, size, positions in results[0]
    )


def test_source_weights_cycle_in_sort_order_with_nulls_last(spark):
    weights_by_source = dict(
        collect_rows(recipe.build_curriculum(documents(spark, EDGE_CASE_ROWS)))
    )
    mean_weights = {
        source: sum(weights) / 2 for source, weights in weights_by_source.items()
    }
    assert mean_weights == {"": 1, "a": 2, "b": 3, "ü": 1, None: 2}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    rows = documents(spark, rows)
    assert (
        sort_for_training(
            place_documents(rows, recipe.build_curriculum(rows))
        ).collect()
        == []
    )


def test_each_sample_source_is_within_half_a_document_of_target(spark, sample_dir):
    source_by_doc_id = dict(
        read_sample_rows(sample_dir, "documents", "doc_id", "source")
    )
    report = queries.curriculum_mix(spark, sample_dir).toPandas()
    assert sorted(report.doc_id) == sorted(source_by_doc_id)
    by_source = report.groupby(report.doc_id.map(source_by_doc_id))
    assert by_source.target.first().sum() == pytest.approx(report["size"].sum())
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
