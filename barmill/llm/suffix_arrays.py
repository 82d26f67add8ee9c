"""Per-shard suffix array construction. Each Spark task sorts one corpus shard at a time."""

from collections import defaultdict

import numpy as np

from barmill.llm.arrays import run_start_mask

SEPARATOR = 0


def sort_by_doubling(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes that start with a positive symbol, using prefix doubling.

    ``symbols`` must end with a ``SEPARATOR``. Each separator is treated as unique, so common
    prefixes never cross one. Each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.argsort(symbols, kind="stable")
    is_group_start = run_start_mask(symbols[suffix_array]) | (
        symbols[suffix_array] == SEPARATOR
    )
    indices = np.arange(size)
    rank = np.empty(size, np.int64)
    prefix_len = 1
    while len(indices):
        rank[suffix_array[indices]] = np.maximum.accumulate(
            np.where(is_group_start, indices, 0)
        )
        indices = indices[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = suffix_array[indices]
        keys = rank[tied] * size + rank[tied + prefix_len]
        order = np.argsort(keys)
        suffix_array[indices], is_group_start, prefix_len = (
            tied[order],
            run_start_mask(keys[order]),
            2 * prefix_len,
        )
    return suffix_array[size - np.count_nonzero(symbols) :]


def sort_by_grouping(symbols: np.ndarray) -> np.ndarray:
    """Build the full suffix array non-recursively by grouping suffixes by longest Lyndon prefix.

    See Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction" (2016).
    Each group is identified by its start index in the suffix array.
    """
    group_ids, prev_smaller = _build_lyndon_groups(symbols)
    size = len(symbols)
    suffix_array = [0] * size
    next_free = list(range(size))
    # Suffixes within a group are ordered by the smaller suffix that follows their Lyndon prefix.
    # Following previous-smaller pointers visits every suffix whose prefix ends at a given position.
    next_suffix = size
    for i in range(size):
        suffix = next_suffix - 1
        while suffix >= 0 and (group_id := group_ids[suffix]) >= 0:
            suffix_array[next_free[group_id]] = suffix
            next_free[group_id] += 1
            group_ids[suffix] = -1
            suffix = prev_smaller[suffix]
        next_suffix = suffix_array[i]
    return np.array(suffix_array, np.int64)


def _build_lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's Lyndon prefix group and its previous smaller suffix (-1 if none).

    Suffixes are initially grouped by first symbol, and groups are processed in descending order.
    Processing a group appends its prefix to that of each member's previous smaller suffix, which
    moves that suffix into a new group at the upper end of its old one.
    """
    _, ranks, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    group_ids = (np.cumsum(counts) - counts)[ranks].tolist()
    members = defaultdict(list)
    for suffix, group_id in enumerate(group_ids):
        members[group_id].append(suffix)
    group_sizes = {group_id: len(suffixes) for group_id, suffixes in members.items()}
    prev_smaller = [-1] * len(group_ids)
    for group_id in range(len(group_ids) - 1, -1, -1):
        if group_id not in members:
            continue
        append_counts: dict[int, int] = {}
        for suffix in members.pop(group_id):
            if group_ids[suffix] == group_id:
                previous = suffix - 1
                while previous >= 0 and group_ids[previous] >= group_id:
                    previous = prev_smaller[previous]
                prev_smaller[suffix] = previous
                if previous >= 0:
                    append_counts[previous] = append_counts.get(previous, 0) + 1
        splits: dict[tuple[int, int], list[int]] = {}
        for previous, count in append_counts.items():
            splits.setdefault((count, group_ids[previous]), []).append(previous)
        for (_, old_group), moved in sorted(splits.items(), reverse=True):
            group_sizes[old_group] -= len(moved)
            new_group = old_group + group_sizes[old_group]
            group_sizes[new_group], members[new_group] = len(moved), moved
            for suffix in moved:
                group_ids[suffix] = new_group
    return group_ids, prev_smaller
