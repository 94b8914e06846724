"""Shingling, MinHash signatures and near-duplicate clustering for a bounded number of texts."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from tracklake.llm.ragged import lengths_to_offsets, concat_ranges, find_run_starts
from tracklake.llm.words import GOLDEN_RATIO_64, Words, hash_uint64

_SHINGLE_BATCH_SIZE = 256
# Margin, in standard deviations, below the expected number of matching signature values. A pair at
# the threshold falls below it about once in a million times.
_SIGNATURE_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings and operations for near-duplicate detection.

    Texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. With the defaults, the probability that a pair shares no
    band is 2e-5 at a similarity of exactly 0.75, and 1e-7 at 0.8.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 40
    rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A short text has just one."""
        words = Words.of(texts)
        # Zero-pad each text so that one shorter than a shingle still fills a shingle.
        padded_counts = words.counts + self.shingle_words - 1
        offsets = lengths_to_offsets(padded_counts)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        num_windows = len(padded) - self.shingle_words + 1
        hashes = np.zeros(num_windows, np.uint64)
        for position in range(self.shingle_words):
            hashes = hash_uint64(hashes + padded[position : position + num_windows])
        sizes = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        sorted_hashes = (
            np.sort(hashes[i : i + size])
            for i, size in zip(offsets, sizes, strict=False)
        )
        return [
            text_hashes[find_run_starts(text_hashes)] for text_hashes in sorted_hashes
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature with ``bands * rows`` universal multiply-add-shift hashes."""
        multipliers, addends = self._hash_functions
        min_hashes = np.full(len(multipliers), np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            hashes = multipliers * (shingles[start : start + _SHINGLE_BATCH_SIZE] >> 32)
            hashes += addends
            np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
        return min_hashes >> 32

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band for each row of ``signatures``."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        for row in range(self.rows):
            keys = hash_uint64(keys + signatures[:, row :: self.rows])
        return keys.view(np.int64)

    def link(
        self,
        texts: pa.Array,
        signatures: np.ndarray,
        labels: np.ndarray,
        probes: np.ndarray,
    ) -> np.ndarray:
        """Compare the texts at ``probes`` with all others, merging matches to their lowest label.

        Texts with the same label are already connected and are skipped. Other pairs are prefiltered
        by signature agreement, then verified by exact Jaccard similarity.
        """
        shingle_sets = self.shingle_sets(texts)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        offsets = lengths_to_offsets(sizes)
        shingle_ids, unique_shingles = pd.factorize(np.concatenate(shingle_sets))
        labels = labels.copy()
        is_pending = np.ones(len(shingle_sets), bool)
        for probe in probes:
            is_pending[probe] = False
            candidates = np.flatnonzero(is_pending & (labels != labels[probe]))
            agreement = np.count_nonzero(
                signatures[candidates] == signatures[probe], axis=1
            )
            if not len(candidates := candidates[agreement >= self._least_agreement]):
                continue
            in_probe = np.zeros(len(unique_shingles), bool)
            in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = True
            hits = in_probe[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            shared = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                shared / (sizes[candidates] + sizes[probe] - shared) >= self.threshold
            ]
            labels_to_merge = np.append(labels[matches], labels[probe])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    @cached_property
    def _hash_functions(self) -> np.ndarray:
        shape = (2, self.bands * self.rows, 1)
        return np.random.default_rng(self.seed).integers(
            1 << 64, size=shape, dtype=np.uint64
        )

    @cached_property
    def _least_agreement(self) -> float:
        expected = self.bands * self.rows * self.threshold
        return expected - _SIGNATURE_MARGIN * math.sqrt(expected * (1 - self.threshold))
