"""Per-shard suffix arrays, longest common prefix (LCP) arrays, and merging of sorted runs."""

import numpy as np

from tierwise.llm import arrays


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of ``data`` by at least their first ``depth`` bytes.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes with the same first h bytes form a
    group, identified by its rank. Each round sorts a group by the ranks of the suffixes h bytes
    later, which doubles h. Singleton groups are already sorted and are skipped in later rounds.
    """
    size = len(data)
    index_bits = size.bit_length()
    # The initial sort key is the leading bytes plus a 3-bit length to distinguish shorter suffixes.
    prefix_len = (61 - index_bits) // 8
    keys = (
        arrays.sliding_uint64(data, ">")[:size] >> np.uint64(64 - 8 * prefix_len) << 3
        | prefix_len
    )
    num_short = min(prefix_len - 1, size)
    keys[size - num_short :] -= np.arange(
        prefix_len - num_short, prefix_len, dtype=np.uint64
    )
    key_bits = 8 * prefix_len + 3

    order = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.uint64)
    slots = suffixes = np.arange(size)
    while True:
        keys, suffixes = _sort_by_key(keys, key_bits, suffixes, index_bits)
        order[slots] = suffixes
        if prefix_len >= depth or not len(slots):
            return order
        is_group_start = arrays.mark_run_starts(keys)
        group_ranks = np.maximum.accumulate((slots + 1) * is_group_start).view(
            np.uint64
        )
        ranks[suffixes] = group_ranks
        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted] << index_bits | ranks.take(
            suffixes + prefix_len, mode="clip"
        )
        prefix_len = 2 * prefix_len
        key_bits = 2 * index_bits


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's LCP with its predecessor in ``suffix_array``, capped at ``depth`` bytes.

    As in Kasai et al. (2001), suffixes are processed in text order: if a suffix and its predecessor
    remain adjacent after dropping an equal first byte, their LCP decreases by one. Only the last
    pair in each such chain needs a direct comparison.
    """
    size = len(data)
    positions = np.arange(size)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    same_byte = (data == data.take(predecessors, mode="clip")) & (predecessors < size)
    is_chained = np.zeros(size, bool)
    is_chained[:-1] = same_byte[:-1] & (predecessors[1:] == predecessors[:-1] + 1)
    chain_ends = np.flatnonzero(~is_chained)
    mismatches = chain_ends + _pairwise_lcp(
        data, chain_ends, predecessors[chain_ends], depth
    )
    lengths = np.repeat(mismatches, np.diff(chain_ends, prepend=-1)) - positions
    return np.minimum(lengths, depth)[suffix_array]


def merge_runs(rows: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Return the indices that sort byte ``rows``, given sorted runs with zero-based ``run_ids``.

    Runs are merged pairwise, using binary search to find each row's position in the other run.
    Rows are prefixed with their pair id so that a single search handles all pairs.
    """
    order = np.arange(len(rows))
    while len(run_ids) and run_ids[-1] > 0:
        is_right, run_ids = run_ids % 2 == 1, run_ids // 2
        prefixed_rows = np.hstack(
            [run_ids.astype(">u4")[:, None].view(np.uint8), rows[order]]
        )
        keys = prefixed_rows.view(f"S{prefixed_rows.shape[1]}").ravel()
        insertion_points = np.searchsorted(
            keys[~is_right], keys[is_right], side="right"
        )
        from_right = np.zeros(len(rows), bool)
        from_right[insertion_points + np.arange(len(insertion_points))] = True
        order[from_right], order[~from_right] = order[is_right], order[~is_right]
    return order


def _sort_by_key(
    keys: np.ndarray, key_bits: int, items: np.ndarray, item_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort items by key. Several times faster when a key and item pack into one uint64."""
    if key_bits + item_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], items[order]
    packed = keys << item_bits | items.view(np.uint64)
    packed.sort()
    return packed >> item_bits, (packed & ((1 << item_bits) - 1)).view(np.int64)


def _pairwise_lcp(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the LCP of each suffix pair, eight bytes at a time. Exact below ``depth``."""
    chunks = arrays.sliding_uint64(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for offset in range(0, depth, 8):
        diff_bits = chunks[left[active] + offset] ^ chunks[right[active] + offset]
        lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        active = active[(diff_bits == 0) & (max_lengths[active] > offset + 8)]
    return np.minimum(lengths, max_lengths)
