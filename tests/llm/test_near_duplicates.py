"""Tests for near-duplicate detection against a brute-force pairwise reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    make_document_rows,
    generate_text,
    split_words,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.frames import create_df
from tracklake.llm import queries, sql
from tracklake.llm.minhash import MinHash
from tracklake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tracklake.llm.stars import find_component_roots
from tracklake.operators import joins


def reference_component_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def shingles_of(text):
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def assert_matches_reference(spark, rows, **options):
    shingle_sets = [(doc_id, shingles_of(text)) for doc_id, text, _ in rows]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    roots = reference_component_roots(
        [(a, b) for (a, x), (b, y) in pairs if 4 * len(x & y) >= 3 * len(x | y)]
    )
    expected = [
        (n, len(shingles), roots.get(n, n), roots.get(n, n) == n)
        for n, shingles in shingle_sets
    ]
    actual_df = find_near_duplicates(documents(spark, rows), **options)
    assert_same_rows(actual_df.select("doc.doc_id", *actual_df.columns[1:]), expected)


def test_component_root_is_minimum_node_in_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, n) for n in range(100, 300)),
        (7, 7),
    ]
    expected = [
        (node, root)
        for node, root in reference_component_roots(edges).items()
        if node != root
    ]
    assert_same_rows(
        find_component_roots(create_df(spark, "a long, b long", edges * 2)), expected
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = MinHash(bands=400)
    texts = [generate_text(300, 0), replace_random_words(generate_text(300, 0), 12, 0)]
    signature_x, signature_y = map(
        minhash.signature, minhash.shingle_sets(pa.array(texts))
    )
    x, y = map(shingles_of, texts)
    assert np.mean(signature_x == signature_y) == pytest.approx(
        len(x & y) / len(x | y), abs=0.04
    )


def test_threshold_is_inclusive_and_grouping_is_transitive_with_edge_case_rows(spark):
    words = generate_text(200, "chain").split()
    # Jaccard similarities of 27/36 and 36/48 meet the threshold exactly; 48/65 is below it.
    texts = [" ".join(words[: num_shingles + 4]) for num_shingles in (48, 27, 36, 65)]
    texts += [
        "One  TWO\nthree",
        "one two three",
        "one two",
        "É",
        "é",
        replace_random_words(LONG_TEXT, 900, 0),
    ]
    assert_matches_reference(spark, make_document_rows(texts) + EDGE_CASE_ROWS)


def test_finds_all_matches_in_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    base_text = generate_text(100, "base")
    passage = generate_text(70, "passage")
    duplicates = [base_text] * 30 + [
        replace_random_words(base_text, 1 + n % 4, n) for n in range(120)
    ]
    passage_texts = [f"{passage} {generate_text(5 + n % 40, n)}" for n in range(100)]
    texts = (
        duplicates
        + passage_texts
        + [
            replace_random_words(text, 1, n)
            for n, text in enumerate(passage_texts[::7])
        ]
    )
    random.Random(0).shuffle(texts)
    assert_matches_reference(spark, make_document_rows(texts), tile_shingles=20_000)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicate_text = EDGE_CASE_ROWS[4][1]
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (950, duplicate_text, "c"),
            (951, replace_random_words(duplicate_text, 1, 0), "c"),
        ],
    )
    assert_same_rows(drop_near_duplicates(docs_df), set(collect_rows(docs_df)[:-2]))


def test_drops_only_near_duplicates_when_ids_are_null_or_shared(spark):
    first, second, third = (generate_text(100, n) for n in range(3))
    unique_rows = [(1, first, "a"), (5, second, "a"), (None, third, "a")]
    duplicate_rows = [
        (5, replace_random_words(first, 1, 0), "a"),
        (None, replace_random_words(second, 1, 0), "a"),
        (None, third, "a"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, unique_rows + duplicate_rows)
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text", "source"), unique_rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    actual_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(actual_df, sql.NEAR_DUPLICATE_GROUPS, sample_dir)
