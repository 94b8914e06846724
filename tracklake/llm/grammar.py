"""Re-Pair compression of a sequence of ids (Larsson and Moffat, 1999), with random access.

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols. To allow vectorization,
each round replaces many pairs at once, resolving overlaps in favour of the more frequent pair.
Compression stops when no pair occurs often enough to offset the cost of a rule.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from tracklake.llm.ragged import lengths_to_offsets, concat_ranges, find_run_starts
from tracklake.llm.words import hash_uint64

# A rule stores two symbols and a length, so it needs at least this many uses to save space.
MIN_USES = 4


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols and the rules that expand it.

    Symbols below ``terminals`` are literal ids. Nonterminal ``terminals + i`` expands to
    ``left[i]`` followed by ``right[i]``, for a total of ``lengths[i]`` ids.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> "Grammar":
        sequence = ids.astype(np.uint32)
        num_terminals = int(sequence.max(initial=0)) + 1
        rules = np.zeros((2, 0), np.uint32)
        lengths = np.ones(num_terminals, np.uint32)
        # Later replacements cannot make an infrequent pair frequent, so it is never rechecked.
        is_candidate = np.ones(max(len(sequence) - 1, 0), bool)
        while len(starts := np.flatnonzero(is_candidate)):
            pairs, positions, rule_ids, is_frequent = _find_pair_replacements(
                sequence, starts
            )
            is_candidate[starts] = is_frequent
            is_candidate = np.delete(is_candidate, positions)
            sequence[positions] = rule_ids + len(lengths)
            sequence = np.delete(sequence, positions + 1)
            rules = np.hstack([rules, pairs])
            lengths = np.append(lengths, lengths[pairs].sum(axis=0, dtype=np.uint32))
        return cls(num_terminals, *rules, lengths[num_terminals:], sequence)

    def expand(self, start: int, end: int) -> np.ndarray:
        """Decompress the ids in ``[start, end)``, expanding only rules that overlap the range."""
        ids = np.empty(end - start, np.uint32)
        first, last = np.searchsorted(self._offsets, [start + 1, end])
        symbols = self.sequence[first - 1 : last]
        offsets = self._offsets[first - 1 : last] - start
        while len(symbols) and len(ids):
            if offsets.min() < 0 or offsets.max() >= len(ids):
                in_range = (offsets + self._symbol_lengths[symbols] > 0) & (
                    offsets < len(ids)
                )
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            # A nonterminal is written at its first id's offset; a later iteration overwrites it.
            ids[offsets.clip(0)] = symbols
            to_expand = np.flatnonzero(symbols >= self.terminals)
            rules = symbols.take(to_expand) - self.terminals
            offsets = offsets.take(to_expand)
            left = self.left.take(rules)
            symbols = np.concatenate([left, self.right.take(rules)])
            offsets = np.concatenate(
                [offsets, offsets + self._symbol_lengths.take(left)]
            )
        return ids

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._symbol_lengths[self.sequence])


def _find_pair_replacements(
    sequence: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select which pairs at ``starts`` to replace. Return the new rules, the positions to replace,
    the rule index for each position, and a mask of the starts whose pair is frequent.
    """
    # View each pair of adjacent 32-bit symbols as a single 64-bit key.
    keys = np.ndarray(len(sequence) - 1, np.uint64, sequence, strides=(4,))[starts]
    is_disjoint = np.diff(starts) > 1
    # Identical pairs only overlap within a run of one symbol, where every second pair is skipped.
    overlaps = np.flatnonzero((keys[1:] == keys[:-1]) & ~is_disjoint) + 1
    run_sizes = np.diff(
        find_run_starts(overlaps - np.arange(len(overlaps))), append=len(overlaps)
    )
    skipped = overlaps[concat_ranges(0, run_sizes) % 2 == 0]

    unique_keys, counts = np.unique(np.delete(keys, skipped), return_counts=True)
    candidates = np.flatnonzero(counts >= MIN_USES)
    candidates = candidates[np.argsort(-counts[candidates], kind="stable")]
    pairs = unique_keys[candidates]
    # Break ties by hash. By value, a run of ascending ids would shrink by just one symbol a round.
    hashes = (hash_uint64(pairs) >> 32).view(np.int64)
    rank_order = np.argsort(hashes - (counts[candidates] << 32), kind="stable")
    # Infrequent pairs get index -1, which wraps around in uint32 and so ranks last.
    ranks = pd.Index(pairs[rank_order]).get_indexer(keys).astype(np.uint32)
    is_frequent = ranks < len(pairs)
    ranks[skipped] = len(pairs)

    is_selected = ranks < len(pairs)
    is_selected[1:] &= is_disjoint | (ranks[1:] < ranks[:-1])
    is_selected[:-1] &= is_disjoint | (ranks[:-1] < ranks[1:])

    selected = np.flatnonzero(is_selected)
    pair_ids = rank_order.take(ranks.take(selected))
    has_min_uses = np.bincount(pair_ids, minlength=len(pairs)) >= MIN_USES
    to_replace = np.flatnonzero(has_min_uses.take(pair_ids))
    positions = starts.take(selected.take(to_replace))
    rule_ids = (np.cumsum(has_min_uses) - 1).take(pair_ids.take(to_replace))
    return (
        pairs[has_min_uses].view(np.uint32).reshape(-1, 2).T,
        positions,
        rule_ids,
        is_frequent,
    )
