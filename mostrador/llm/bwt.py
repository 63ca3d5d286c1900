"""Duplicate substring detection within a block of bytes, using the Burrows-Wheeler transform.

The longest common prefix (LCP) lengths of adjacent rows are computed in increasing order by breadth-first
backward extension (Beller, Gog, Ohlebusch and Schnattinger, 2013), stopping early at the required
length. The block is treated as cyclic, so it needs no end sentinel and may contain any byte.
"""

import numpy as np


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array by prefix doubling, sorted on at least the first ``depth`` bytes."""
    size = len(text)
    keys = np.ndarray(size, ">u8", np.resize(text, size + 7), strides=1).astype(
        np.uint64
    )
    suffix_array, prefix_length = np.argsort(keys), 8
    while prefix_length < depth:
        sorted_keys = keys[suffix_array]
        keys[suffix_array] = np.cumsum(
            np.r_[False, sorted_keys[1:] != sorted_keys[:-1]]
        )
        keys = keys * np.uint64(size) + np.roll(keys, -prefix_length)
        suffix_array = np.argsort(keys)
        prefix_length = 2 * prefix_length
    return suffix_array


class BurrowsWheelerIndex:
    """Wavelet matrix over the last column of the sorted rotations, for backward search."""

    def __init__(self, last_column: np.ndarray):
        self.size = len(last_column)
        self._run = np.cumsum(
            np.r_[False, last_column[1:] != last_column[:-1]], dtype=np.int32
        )
        self._previous_row = np.empty(self.size, np.int32)
        self._previous_row[np.argsort(last_column, kind="stable")] = np.arange(
            self.size
        )
        # Stable partitioning on each bit, least significant first, yields the order of the first column.
        self._zeros_before = []
        for bit in range(8):
            is_zero = last_column & (1 << bit) == 0
            self._zeros_before.append(np.cumsum(np.r_[False, is_zero], dtype=np.int32))
            last_column = np.concatenate(
                [last_column.compress(is_zero), last_column.compress(~is_zero)]
            )

    def extend(self, intervals: np.ndarray) -> np.ndarray:
        """Map the row intervals of substrings to the intervals of all their one-byte left extensions.

        ``intervals`` has a row of starts and a row of exclusive ends.
        """
        starts, ends = intervals
        is_single_run = self._run.take(starts) == self._run.take(ends - 1)
        single_run = intervals.compress(is_single_run, axis=1)
        lf_mapped = single_run - single_run[0] + self._previous_row.take(single_run[0])
        split = intervals.compress(~is_single_run, axis=1)
        for zeros_before in self._zeros_before if split.size else ():
            zero_ranks = zeros_before.take(split)
            split = np.concatenate(
                [zero_ranks, split - zero_ranks + zeros_before[-1]], axis=1
            )
            split = split.compress(split[0] < split[1], axis=1)
        return np.concatenate([lf_mapped, split], axis=1)


def bounded_lcp_array(bwt_index: BurrowsWheelerIndex, max_length: int) -> np.ndarray:
    """Return the LCP length of each row with the previous row, capped at ``max_length`` bytes.

    The interval of a string of n + 1 bytes ends where adjacent rows have an LCP of at most n. If no shorter
    string's interval ended there, the LCP is exactly n, and only those intervals need further extension.
    """
    lcp = np.full(bwt_index.size + 1, max_length, np.int32)
    lcp[[0, -1]] = 0
    intervals = np.array([[0], [bwt_index.size]], np.int32)
    for length in range(max_length):
        intervals = bwt_index.extend(intervals)
        intervals = intervals.compress(lcp.take(intervals[1]) == max_length, axis=1)
        if not intervals.size:
            break
        lcp[intervals[1]] = length
    return lcp[:-1]


def count_window_occurrences(
    text: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """For each position, sum the ``weights`` of all positions that start the same ``length``-byte window."""
    suffix_array = build_suffix_array(text, length)
    lcp = bounded_lcp_array(BurrowsWheelerIndex(text[suffix_array - 1]), length)
    group_ids = np.cumsum(lcp < length)
    occurrences = np.empty(len(text))
    occurrences[suffix_array] = np.bincount(group_ids, weights[suffix_array])[group_ids]
    return occurrences
