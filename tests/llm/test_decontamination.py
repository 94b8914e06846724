"""Tests for decontamination, using benchmark items injected into synthetic documents."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.frames import create_df
from tracklake.llm import queries, sql
from tracklake.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tracklake.operators import joins


def benchmark(spark, rows):
    return create_df(spark, "item_id long, text string", rows).withColumn(
        "item", lit("extra")
    )


def collect_leaks(spark, texts, items):
    leaks_df = find_leaks(
        documents(spark, make_document_rows(texts)), benchmark(spark, enumerate(items))
    )
    return collect_rows(leaks_df, "doc.doc_id", "item_id", "containment")


def test_containment_is_exact_and_ignores_case_and_punctuation(spark):
    words = generate_text(24, "item").split()
    texts = [
        f"{generate_text(50, 0)} «{', '.join(words).upper()}» {generate_text(50, 1)}",
        " ".join(words[:19]),
        " ".join(words[:18] * 3),
        f"{' '.join(words[:12])} {generate_text(500, 2)} {' '.join(words[12:])}",
        " ".join(reversed(words)),
    ]
    actual = collect_leaks(spark, texts, [" ".join(words)])
    assert_same_rows(actual, [(0, 0, 1.0), (1, 0, 0.75), (3, 0, 0.8)])


@pytest.mark.parametrize("item_words", [12, 204])
def test_detects_items_at_threshold_across_document_lengths(
    spark, monkeypatch, item_words
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    items = [generate_text(item_words, f"item {n}") for n in range(60)]
    excerpts = [
        " ".join(item.split()[: 4 + (item_words - 4) * 3 // 4]) for item in items
    ]
    texts = [
        f"{generate_text(int(1.18**n), n)} {excerpt}"
        for n, excerpt in enumerate(excerpts)
    ]
    assert_same_rows(
        collect_leaks(spark, texts, items), [(n, n, 0.75) for n in range(60)]
    )


def test_items_with_common_phrase_are_verified_in_batches(spark):
    items = [
        f"which of the following is {generate_text(15, f'item {n}')}" for n in range(40)
    ]
    texts = [
        " ".join(items[::2]),
        f"{generate_text(200, 0)} which of the following is {generate_text(200, 1)}",
    ]
    docs_df = documents(spark, make_document_rows(texts))
    benchmark_df = benchmark(spark, enumerate(items))
    actual = collect_rows(
        find_leaks(docs_df, benchmark_df, batch_shingles=50), "doc.doc_id", "item_id"
    )
    assert_same_rows(actual, [(0, n) for n in range(0, 40, 2)])


def test_item_shorter_than_shingle_matches_consecutive_words(spark):
    texts = [
        "Yes, sir!",
        "yes sir he said at last",
        "",
        None,
        "sir yes, eyes sir, yes sirs",
    ]
    texts += [f"{generate_text(300, 0)} YES SIR {generate_text(300, 1)} yes sir"]
    items = [
        "yes sir",
        "",
        None,
        "last",
        "he said at last",
        "sir he said",
        "sir he said at last",
    ]
    expected = [(0, 0), (1, 0), (5, 0), (1, 3), (1, 4), (1, 5), (1, 6)]
    assert_same_rows(
        collect_leaks(spark, texts, items), [(*pair, 1.0) for pair in expected]
    )


def test_flags_and_drops_edge_case_rows_individually_preserving_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    tail = " ".join(LONG_TEXT.split()[-15:])
    items = [
        (1, tail),
        (1, tail),
        (None, EDGE_CASE_ROWS[4][1]),
        (2, EDGE_CASE_ROWS[6][1]),
        (2, EDGE_CASE_ROWS[8][1]),
    ]
    leaks_df = find_leaks(docs_df, benchmark(spark, items))
    contaminated_indices = {3, 4, 5, 6, 8}
    leak_counts = [int(n in contaminated_indices) for n in range(len(EDGE_CASE_ROWS))]
    expected_flags = [
        (row[0], n > 0, n, float(n))
        for row, n in zip(EDGE_CASE_ROWS, leak_counts, strict=True)
    ]
    assert_same_rows(flag_contaminated(docs_df, leaks_df), expected_flags)
    clean_rows = [
        row
        for n, row in enumerate(collect_rows(docs_df))
        if n not in contaminated_indices
    ]
    assert_same_rows(drop_contaminated(docs_df, leaks_df), clean_rows)


@pytest.mark.parametrize(("texts", "items"), [([], ["a b"]), (["a b"], [])])
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, texts, items):
    assert collect_leaks(spark, texts, items) == []


def test_job_matches_reference_sql(spark, sample_dir):
    actual_df = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(actual_df, sql.BENCHMARK_CONTAMINATION, sample_dir)
