"""Exact round-trip tests for token files against the reference tokenizer."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support.compare import assert_same_rows, collect_rows
from tracklake.llm import queries, recipe, subwords
from tracklake.llm.grammar import MIN_USES, Grammar
from tracklake.llm.subwords import (
    SubwordEncoder,
    read_tokenizer_definition,
    get_tokenizer_path,
)
from tracklake.llm.token_files import read_documents, read_range, write_token_files

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85 ́\x00aZ1'.!ÉΣİ東🙂",
    "'s",
    "<|endoftext|>",
    "longerword",
]
TEXT_FRAGMENTS += [",", "end. ", "Next, "]


@pytest.fixture(scope="module", params=[recipe.TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return SubwordEncoder(read_tokenizer_definition(path)), Tokenizer.from_file(path)


def reference_token_stream(rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(recipe.TOKENIZER))
    offset = 0
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    for doc_id, text, *_ in sorted_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    ids, counts = encoder.encode(pa.array([text.encode() for text in texts]), end_id=1)
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(subwords, "_SLOT_BITS", 4)
    monkeypatch.setattr(subwords, "_CACHED_IDS", 700)
    encoder = SubwordEncoder(
        read_tokenizer_definition(get_tokenizer_path(recipe.TOKENIZER))
    )
    rows = [(n, row[1]) for n, row in enumerate(EDGE_CASE_ROWS[4:] * 2)]
    actual = [
        encoder.encode(pa.array([(text or "").encode()]), 1)[0].tobytes()
        for _, text in rows
    ]
    assert actual == [ids for *_, ids in reference_token_stream(rows)]


@given(
    st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 30))),
    st.data(),
)
def test_grammar_round_trips_any_range(runs, data):
    ids = [token for phrase, repeats in runs for token in phrase * repeats]
    grammar = Grammar.compress(np.array(ids, np.uint32))
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in "ab")
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, end).tolist() == ids[start:end]


def test_grammar_builds_nested_rules_from_most_frequent_pair():
    grammar = Grammar.compress(np.array([7, 8, 7, 8, 9] * 1_024))
    assert (grammar.left[0], grammar.right[0], grammar.lengths[0]) == (7, 8, 2)
    assert len(grammar.sequence) + 2 * len(grammar.left) < 40


def test_rare_repeated_passage_compresses_to_one_symbol():
    passage = np.arange(500)
    fillers = np.arange(500, 100_500).reshape(MIN_USES, -1)
    ids = np.concatenate([part for filler in fillers for part in (passage, filler)])
    grammar = Grammar.compress(ids)
    assert len(grammar.sequence) == fillers.size + MIN_USES
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


@given(st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 30))))
def test_no_pair_reaches_min_uses_after_compression(runs):
    ids = [token for phrase, repeats in runs for token in phrase * repeats]
    compressed = "".join(map(chr, Grammar.compress(np.array(ids, np.uint32)).sequence))
    assert all(
        compressed.count(compressed[n : n + 2]) < MIN_USES
        for n in range(len(compressed) - 1)
    )


def test_edge_case_rows_round_trip_in_id_order_for_full_and_range_reads(
    spark, output_dir
):
    path = get_tokenizer_path(recipe.TOKENIZER)
    write_token_files(
        documents(spark, EDGE_CASE_ROWS),
        output_dir,
        path,
        end_id=1,
        shard_text_bytes=300,
    )
    expected = list(reference_token_stream(EDGE_CASE_ROWS))
    assert_same_rows(read_documents(spark, output_dir), expected)
    stream = b"".join(ids for *_, ids in expected)
    for start, end in [(0, 1), (150, 5_000), (77, 77), (len(stream) // 4 - 900, 10**9)]:
        chunks = sorted(collect_rows(read_range(spark, output_dir, start, end)))
        assert b"".join(ids for _, ids in chunks) == stream[4 * start : 4 * end]


def test_empty_input_writes_readable_files(spark, output_dir):
    write_token_files(
        documents(spark, []), output_dir, get_tokenizer_path(recipe.TOKENIZER), end_id=1
    )
    assert read_documents(spark, output_dir).collect() == []


def test_job_matches_reference_tokenizer_on_sample_data(spark, sample_dir):
    stream = reference_token_stream(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [(*row, zlib.crc32(ids)) for *row, ids in stream]
    assert_same_rows(queries.token_stream(spark, sample_dir), expected)
