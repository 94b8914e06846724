"""Tests for the array helpers, word splitting and optimisers used by the operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tracklake.llm.optimize import Adam, minimize
from tracklake.llm.ragged import concat_ranges
from tracklake.llm.tasks import iter_blocks, iter_groups
from tracklake.llm.words import Words


def test_concatenates_ranges_in_order():
    assert concat_ranges(np.array([5, 9, 1]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        1,
        2,
        3,
    ]


@given(st.lists(st.text(" \t\n\x0b\x1f\x00aAbÉ🙂", max_size=40), max_size=6))
def test_words_and_hashes_match_whitespace_split(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [text.encode().lower().split() for text in texts]
    actual = [
        words.data[start:end]
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert actual == sum(expected, [])
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(actual, hashes, strict=True)))
        == len(set(actual))
        == len(set(hashes))
    )


def test_hashes_cover_whole_word_unless_limited_to_prefix():
    words = Words.of(pa.array(["x" * 99 + "a " + "x" * 99 + "b"]))
    assert len(set(words.hashes())) == 2
    assert len(set(words.hashes(leading_bytes=6))) == 1


@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7), st.integers(1, 6))
def test_groups_are_never_split_across_batches(keys, batch_rows, min_rows):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    actual = iter_groups(iter(table.to_batches(batch_rows)), "key", min_rows=min_rows)
    actual = [batch["key"].to_pylist() for batch in actual]
    assert sum(actual, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in actual) == len(set(keys))
    assert all(
        len(batch_keys) >= min_rows > batch_keys.index(batch_keys[-1])
        for batch_keys in actual[:-1]
    )


def test_blocks_split_at_target_size_without_dropping_rows():
    batch = pa.record_batch({"text": [b"aaa", b"bb", b"c" * 50, b"", b"d"]})
    assert [len(block) for block in iter_blocks(iter([batch]), size=4)] == [2, 1, 2]


def test_optimisers_converge_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 100.0])
    optimum = np.array([3.0, -2.0])

    def objective(point):
        return scales @ (point - optimum) ** 2, 2 * scales * (point - optimum)

    assert minimize(objective, np.zeros(2)) == pytest.approx(optimum, abs=1e-3)
    point = np.zeros(2)
    adam = Adam(point)
    for _ in range(500):
        adam.step(objective(point)[1], rate=0.03)
    assert point == pytest.approx(optimum, abs=0.05)
