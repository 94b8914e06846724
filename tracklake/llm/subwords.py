"""Encode text as subword token ids using a ``tokenizers`` vocabulary file."""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tracklake.llm.ragged import lengths_to_offsets, concat_ranges
from tracklake.llm.words import Words

# Direct-mapped cache whose entries point into a shared token id buffer: 112 MB in total.
_ENTRY = np.dtype([("hash", "u8"), ("start", "i4"), ("count", "i4")])
_SLOT_BITS = 22
_CACHED_IDS = 12 << 20
_WORDS_PER_CALL = 32

# If this text encodes identically whole and word by word, assume that holds for any text.
_PROBE = " It's  a\tprobe,\n\n1 2 - - of\x0b\x0cwhite\r\nspace. "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read a vocabulary file. Tasks receive its contents, so only the driver needs the file."""
    return Path(path).read_text(encoding="utf-8")


def vocabulary_size(definition: str) -> int:
    return Tokenizer.from_str(definition).get_vocab_size()


class SubwordEncoder:
    """Encodes full texts without adding special tokens.

    A tokenizer that discards whitespace encodes a word the same way in any context. Most words in a
    corpus are repeats, so their ids are stored in a fixed-size cache keyed by 64-bit hash, and only
    cache misses are tokenized. Other tokenizers bypass the cache and encode the texts directly.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = _cacheable_words(pa.array([_PROBE]))
        words = [
            probe.data[start:end]
            for start, end in zip(probe.starts, probe.ends, strict=True)
        ]
        per_word_ids = [
            token for word in words for token in self._ids_of(word.decode())
        ]
        self._by_word = per_word_ids == self._ids_of(_PROBE)
        if self._by_word:
            self._tokenizer.add_special_tokens(["\n"])
            self._separator = self._tokenizer.token_to_id("\n")
            self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 ``texts``, appending ``end_id`` to each.

        Returns the concatenated token ids and the token count of each text.
        """
        ids, counts = (
            self._encode_words(texts) if self._by_word else self._encode_texts(texts)
        )
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        ids_per_text = [np.array(self._ids_of(text), np.uint32) for text in decoded]
        return np.concatenate(ids_per_text), np.array(
            [len(ids) for ids in ids_per_text]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used > _CACHED_IDS:
            self._forget()
        words = _cacheable_words(texts)
        hashes = words.hashes()
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)
        entries = self._entries.take(slots)
        if len(misses := np.flatnonzero(entries["hash"] != hashes)):
            _, unique_idx, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[unique_idx]
            new_entries = self._learn(words, unique_misses)
            new_entries["hash"] = hashes[unique_misses]
            self._entries[slots[unique_misses]] = new_entries
            entries[misses] = new_entries[inverse]
        text_offsets = lengths_to_offsets(entries["count"])[
            lengths_to_offsets(words.counts)
        ]
        return self._ids.take(
            concat_ranges(entries["start"], entries["count"])
        ), np.diff(text_offsets)

    def _learn(self, words: Words, indices: np.ndarray) -> np.ndarray:
        """Tokenize the words at ``indices``, store their ids, and return their cache entries."""
        bounds = zip(
            words.starts[indices].tolist(), words.ends[indices].tolist(), strict=True
        )
        lines = [words.data[start:end] + b"\n" for start, end in bounds]
        chunk_starts = range(0, len(lines), _WORDS_PER_CALL)
        chunks = [
            b"".join(lines[start : start + _WORDS_PER_CALL]) for start in chunk_starts
        ]
        ids, _ = self._encode_texts(pa.array(chunks))
        ends = np.flatnonzero(ids == self._separator)
        entries = np.zeros(len(indices), _ENTRY)
        entries["count"] = np.diff(ends, prepend=-1) - 1
        entries["start"] = self._used + ends - entries["count"]
        if self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids[: self._used], ids])
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return entries

    def _forget(self) -> None:
        self._entries = np.zeros(1 << _SLOT_BITS, _ENTRY)
        self._ids = np.zeros(_CACHED_IDS, np.uint32)
        self._used = 0


def _cacheable_words(texts: pa.Array) -> Words:
    """Split ``texts`` into words. A trailing period or comma after an ASCII letter becomes a
    separate word, which avoids tokenizing three variants of most words."""
    words = Words.of(texts, lower=False)
    data = np.frombuffer(words.data, np.uint8)
    last_byte = data[words.ends - 1]
    prev_byte = data[words.ends - 2] | 0x20
    is_punctuation = (last_byte == ord(".")) | (last_byte == ord(","))
    split_idx = np.flatnonzero(
        is_punctuation & (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    )
    split_offsets = words.ends[split_idx] - 1
    starts = np.insert(words.starts, split_idx + 1, split_offsets)
    ends = np.insert(words.ends, split_idx, split_offsets)
    split_counts = np.diff(np.searchsorted(split_idx, lengths_to_offsets(words.counts)))
    return Words(words.data, starts, ends, words.counts + split_counts)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> SubwordEncoder:
    """Return one encoder per worker process, so that its cache is reused across tasks."""
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return SubwordEncoder(definition)
