"""Linear-time, non-recursive suffix array construction with the GSACA algorithm (Baier, 2016).

A suffix's Lyndon prefix extends to the start of the next smaller suffix. The first phase groups
suffixes by Lyndon prefix, and the second sorts the suffixes within each group.
"""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start indices of all suffixes in lexicographic order. A prefix sorts first."""
    return np.array(_order_groups(*_lyndon_groups(symbols)), np.int64)


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group id (the group's first slot) and parent (previous smaller suffix).

    Suffixes are initially grouped by first symbol, and groups are processed in descending order.
    Each processed suffix's prefix is appended to its parent's. The parent then sorts after the rest
    of its own group and moves to a new group immediately after it.
    """
    order = np.argsort(symbols, kind="stable")
    _, inverse, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    group_starts = np.cumsum(counts) - counts
    # The sentinel at index -1 is smaller than every suffix, so every search terminates.
    group_of = [*group_starts[inverse].tolist(), -1]
    parent_of = [-1] * len(symbols)
    sizes = [0] * len(symbols)
    # All suffixes ever added to each group, in text order. Stale entries are skipped later.
    members: list[list[int] | None] = [None] * len(symbols)
    for start, size in zip(group_starts.tolist(), counts.tolist(), strict=True):
        sizes[start], members[start] = size, order[start : start + size].tolist()

    for group in range(len(symbols) - 1, -1, -1):
        if not sizes[group]:
            continue
        child_counts: dict[int, int] = {}
        for suffix in members[group]:
            if group_of[suffix] == group:
                parent = suffix - 1
                while group_of[parent] >= group:
                    parent = parent_of[parent]
                parent_of[suffix] = parent
                child_counts[parent] = (
                    child_counts[parent] + 1 if parent in child_counts else 1
                )
        members[group] = None
        child_counts.pop(-1, None)

        parents_to_move: dict[tuple[int, int], list[int]] = {}
        for parent, num_extensions in child_counts.items():
            parents_to_move.setdefault((num_extensions, group_of[parent]), []).append(
                parent
            )
        # Prefixes with more extensions sort higher, so process them first to assign them the
        # highest slots.
        for key in sorted(parents_to_move, reverse=True):
            parents, old_group = parents_to_move[key], key[1]
            sizes[old_group] -= len(parents)
            new_group = old_group + sizes[old_group]
            sizes[new_group], members[new_group] = len(parents), parents
            for parent in parents:
                group_of[parent] = new_group
    return group_of, parent_of


def _order_groups(group_of: list[int], parent_of: list[int]) -> list[int]:
    """Sort the members of each group by the suffix that follows their Lyndon prefix.

    The array is scanned as it is filled, starting from the empty suffix. The suffixes whose prefix
    ends at the current suffix are its predecessor in the text and that predecessor's ancestors,
    stopping at the first one already placed.
    """
    length = len(parent_of)
    suffixes = [length] * (length + 1)
    next_slot = list(range(1, length + 1))
    for current in suffixes:
        suffix = current - 1
        while (group := group_of[suffix]) >= 0:
            suffixes[next_slot[group]] = suffix
            next_slot[group] += 1
            group_of[suffix] = -1
            suffix = parent_of[suffix]
    return suffixes[1:]
