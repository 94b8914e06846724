"""Vectorized word splitting and hashing for a block of texts, without a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tracklake.llm.ragged import lengths_to_offsets, concat_ranges

WHITESPACE = string.whitespace.encode()
PUNCTUATION = string.punctuation.encode()

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finalizer, a bijection with full avalanche."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64_windows(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of ``data``, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``j`` has the next ``counts[j]`` words."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, lower: bool = True, separators: bytes = WHITESPACE
    ) -> "Words":
        """Split UTF-8 ``texts`` on ASCII ``separators``, lowercasing A-Z if ``lower`` is set."""
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        data = separators[:1].join([b"", *encoded_texts, b""])
        word_mask = data.translate(bytes(byte not in separators for byte in range(256)))
        word_mask = np.frombuffer(word_mask, bool)
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded_texts], np.int64)
        )
        counts = np.diff(np.searchsorted(starts, text_starts))
        return cls(data.lower() if lower else data, starts, ends, counts)

    def hashes(self, leading_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, truncated to ``leading_bytes`` bytes if given."""
        lengths = self.ends - self.starts
        if leading_bytes:
            lengths = np.minimum(lengths, leading_bytes)
        windows = sliding_uint64_windows(self.data)
        hashes = hash_uint64(
            windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        if len(long_words := np.flatnonzero(lengths > 8)):
            n_tail_chunks = (lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, n_tail_chunks)
            offsets = 8 * concat_ranges(1, n_tail_chunks)
            tail_chunks = windows[self.starts[word_indices] + offsets]
            tail_chunks &= _LOW_BYTE_MASKS[
                np.minimum(lengths[word_indices] - offsets, 8)
            ]
            tail_chunks = hash_uint64(
                hash_uint64(tail_chunks) + offsets.view(np.uint64)
            )
            hashes[long_words] += np.add.reduceat(
                tail_chunks, lengths_to_offsets(n_tail_chunks)[:-1]
            )
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
        return hashes
