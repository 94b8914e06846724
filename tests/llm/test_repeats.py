"""Tests for suffix arrays and repeated substring removal against brute-force references."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows, collect_rows
from tracklake.llm import queries
from tracklake.llm.repeats import remove_repeats
from tracklake.llm.suffix_array import build_suffix_array
from tracklake.operators import joins


def reference_remove_repeats(rows, min_length):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]

    def iter_windows(text):
        return (
            text[start : start + min_length]
            for start in range(len(text) - min_length + 1)
        )

    window_counts = Counter(
        window for _, text in texts for window in iter_windows(text)
    )
    for doc_id, text in texts:
        repeat_mask = np.zeros(len(text), bool)
        for start, window in enumerate(iter_windows(text)):
            if window_counts[window] > 1:
                repeat_mask[start : start + min_length] = True
        spans = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        retained_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, len(text), list(map(tuple, spans.tolist())), retained_bytes


def assert_matches_reference(spark, rows, min_length, **options):
    actual = collect_rows(
        remove_repeats(documents(spark, rows).repartition(3), min_length, **options)
    )
    assert_same_rows(actual, reference_remove_repeats(rows, min_length))


@given(st.one_of([st.lists(st.integers(0, max_symbol)) for max_symbol in (1, 3, 999)]))
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_min_length_is_inclusive_and_repeats_do_not_cross_document_boundaries(spark):
    passage, other, third = (generate_text(100, seed)[:400] for seed in "abc")
    texts = [f"<{passage}>", f"[{passage}]", f"<{other[1:]}>", f"[{other[1:]}]"]
    actual_df = remove_repeats(
        documents(spark, make_document_rows([*texts, third[:200], third[200:], third]))
    )
    modified_df = actual_df.where("size(spans) > 0").select("doc_id", "spans", "kept")
    assert_same_rows(modified_df, [(0, [(1, 401)], b"<>"), (1, [(1, 401)], b"[]")])


@pytest.mark.parametrize(("length", "max_group"), [(16, 2_000), (21, 3), (60, 1)])
def test_two_letter_alphabet_matches_reference(spark, length, max_group):
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("aé", k=rng.randrange(1, length // 2))) for _ in range(6)
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(60)]
    assert_matches_reference(
        spark, make_document_rows(texts), length, max_group=max_group
    )


def test_splitting_skewed_groups_finds_all_repeats(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    passage = generate_text(75, "common")
    texts = [
        f"{generate_text(40, n)} {passage[n // 3 :] if n % 3 == 0 else ''} {generate_text(40, -n)}"
        for n in range(150)
    ]
    assert_matches_reference(
        spark,
        make_document_rows(texts) + make_document_rows(texts[:30]) * 6,
        400,
        max_group=5,
    )


def test_removes_full_text_of_cross_partition_duplicate_despite_near_duplicate(spark):
    rows = make_document_rows(generate_text(100, n) for n in range(20))
    near_duplicates = [
        (100 + doc_id, f"<{text[1:-1]}>", source) for doc_id, text, source in rows
    ]
    first_df, second_df = (
        documents(spark, part).coalesce(1) for part in (rows + near_duplicates, rows)
    )
    docs_df = first_df.union(second_df.repartition(2))
    assert_same_rows(
        remove_repeats(docs_df),
        reference_remove_repeats(rows + near_duplicates + rows, 400),
    )


def test_edge_case_and_periodic_texts_match_reference(spark):
    texts = ["a" * 400, "b" * 401, "xyz " * 500 + "end", generate_text(90, 1) * 2]
    texts.append(LONG_TEXT[261_900:262_700])
    assert_matches_reference(spark, EDGE_CASE_ROWS + make_document_rows(texts), 400)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_job_matches_reference_on_sample_data(spark, samples):
    sf_dir = str(samples / "sf0.001")
    reference_rows = reference_remove_repeats(
        read_sample_rows(sf_dir, "documents", "doc_id", "text"), 400
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_rows
    ]
    assert_same_rows(queries.repeated_passages(spark, sf_dir), expected)
