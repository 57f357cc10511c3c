"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), limited to a fixed depth."""

from collections.abc import Iterator

import numpy as np

from peerlake.llm.kernels.arrays import (
    sizes_to_offsets,
    sliding_64bit_view,
    parent_indices,
    concat_ranges,
)

DIGIT_BYTES = 8
SHALLOW_BYTES = 32


def sort_suffixes(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes.

    Requires `depth >= 8` and at least `depth` bytes in every suffix. Returns the suffix array and
    a mask of the suffixes that differ from their predecessor within those bytes.
    """
    digits = sliding_64bit_view(data, ">u8")
    prefixes = digits[starts].astype(np.uint64)
    order = np.argsort(prefixes)
    suffixes = starts[order]
    prefixes = prefixes[order]
    bucket_offsets = np.flatnonzero(
        np.concatenate(([True], prefixes[1:] != prefixes[:-1], [True]))
    )

    shallow_depth = min(SHALLOW_BYTES, depth - depth % DIGIT_BYTES)
    is_group_start = np.ones(len(suffixes), bool)
    for start, size in _multikey_quicksort(
        digits, suffixes, bucket_offsets, shallow_depth
    ):
        tied_suffixes = suffixes[start : start + size].tolist()
        position = start
        for group in _blind_trie_leaves(data, tied_suffixes, shallow_depth, depth):
            suffixes[position : position + len(group)] = group
            is_group_start[position + 1 : position + len(group)] = False
            position += len(group)
    return suffixes, is_group_start


def _multikey_quicksort(
    digits: np.ndarray, suffixes: np.ndarray, bucket_offsets: np.ndarray, max_depth: int
) -> Iterator[tuple[int, int]]:
    """Sort each bucket of suffixes sharing a first digit in place, up to `max_depth` bytes.

    Each pass applies a three-way partition to every unsorted group, and the partition equal to the
    pivot advances to the next digit. Yields (start, size) for each group still tied at `max_depth`.
    """
    rng = np.random.default_rng(0)
    starts = bucket_offsets[:-1]
    sizes = np.diff(bucket_offsets)
    depths = np.full(len(starts), DIGIT_BYTES)
    while len(starts):
        needs_deep_sort = (sizes > 1) & (depths >= max_depth)
        yield from zip(
            starts[needs_deep_sort].tolist(),
            sizes[needs_deep_sort].tolist(),
            strict=True,
        )
        unsorted = (sizes > 1) & ~needs_deep_sort
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]

        offsets = sizes_to_offsets(sizes)
        positions = concat_ranges(starts, sizes)
        group_ids = parent_indices(offsets)
        active_suffixes = suffixes[positions]
        digit = digits[active_suffixes + depths[group_ids]].astype(np.uint64)
        pivot = digit[offsets[:-1] + rng.integers(sizes)][group_ids]
        partition_ids = 3 * group_ids + (digit >= pivot) + (digit > pivot)
        suffixes[positions] = active_suffixes[np.argsort(partition_ids, kind="stable")]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + (0, DIGIT_BYTES, 0)).ravel()


def _blind_trie_leaves(
    data: bytes, suffixes: list[int], start: int, end: int
) -> Iterator[list]:
    """Sort suffixes by their bytes from `start` to `end`, yielding groups of equal suffixes.

    An internal node is (branch position, children by byte); a leaf is a list of suffixes. A search
    reads only the branching bytes, then compares once with the leaf to find the insertion point.
    """
    root = {0: [suffixes[0]]}
    for suffix in suffixes[1:]:
        key, node = data[suffix + start : suffix + end], root[0]
        while isinstance(node, tuple):
            node = node[1].get(key[node[0]]) or next(iter(node[1].values()))
        leaf_key = data[node[0] + start : node[0] + end]
        if key == leaf_key:
            node.append(suffix)
            continue
        xor_bit_length = (int.from_bytes(key) ^ int.from_bytes(leaf_key)).bit_length()
        branch_pos = len(key) - (xor_bit_length + 7) // 8
        children, label = root, 0
        while isinstance(node := children[label], tuple) and node[0] < branch_pos:
            children, label = node[1], key[node[0]]
        if isinstance(node, tuple) and node[0] == branch_pos:
            node[1][key[branch_pos]] = [suffix]
        else:
            children[label] = (
                branch_pos,
                {leaf_key[branch_pos]: node, key[branch_pos]: [suffix]},
            )

    stack = [root[0]]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
        else:
            yield node
