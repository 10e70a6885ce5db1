"""Find duplicate fixed-length windows in a text shard using its Burrows-Wheeler transform.

As in Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on
the Burrows-Wheeler transform" (2013), the intervals of all strings of one length are extended
backwards to those of the next length. The first interval to end at a row gives the longest common
prefix (LCP) of that row and the previous one. LCP values are therefore found in increasing order,
so the search can stop at a length limit.
"""

import numpy as np

from citeweave.llm.arrays import is_run_start

SEPARATOR = 256


def _rank(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the unsigned keys, and each key's dense rank."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits <= 64:
        # Packing the index into each key and sorting is several times faster than argsort.
        packed = keys << index_bits | np.arange(len(keys), dtype=np.uint64)
        packed.sort()
        order = (packed & (1 << index_bits) - 1).view(np.int64)
        sorted_keys = packed >> index_bits
    else:
        order = np.argsort(keys)
        sorted_keys = keys[order]
    ranks = np.empty(len(keys), np.uint32)
    ranks[order] = np.cumsum(is_run_start(sorted_keys), dtype=np.uint32)
    return order, ranks


def sort_rotations(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort a text's rotations by at least their first `depth` symbols, using prefix doubling."""
    index_bits = len(symbols).bit_length()
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = (64 - index_bits) // symbol_bits
    keys = np.zeros(len(symbols), np.uint64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys |= np.roll(symbols, -shift)
    order, ranks = _rank(keys, prefix_length * symbol_bits)
    while prefix_length < depth and ranks[order[-1]] < len(symbols):
        keys = ranks.astype(np.uint64) << index_bits | np.roll(ranks, -prefix_length)
        order, ranks = _rank(keys, 2 * index_bits)
        prefix_length *= 2
    return order


class BurrowsWheelerTransform:
    """The last column of the sorted rotations, stored as a wavelet matrix.

    Its levels are the passes of a radix sort, so following a row through them computes the
    last-to-first (LF) mapping: the row of the rotation that starts one symbol earlier.
    """

    def __init__(self, last_column: np.ndarray):
        self.n_rows = len(last_column)
        self._earlier_row = np.empty(self.n_rows, np.int32)
        self._earlier_row[np.argsort(last_column, kind="stable")] = np.arange(
            self.n_rows
        )
        self._run = np.cumsum(is_run_start(last_column), dtype=np.int32)
        self._zeros_before = []
        for bit in range(int(last_column.max()).bit_length()):
            is_zero = last_column & 1 << bit == 0
            zero_counts = np.zeros(self.n_rows + 1, np.int32)
            np.cumsum(is_zero, dtype=np.int32, out=zero_counts[1:])
            self._zeros_before.append(zero_counts)
            last_column = np.concatenate(
                [last_column.compress(mask) for mask in (is_zero, ~is_zero)]
            )

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one backward search step, extending each interval by every preceding symbol."""
        # Where a single symbol precedes the whole interval, the wavelet levels can be skipped.
        is_uniform = self._run.take(starts) == self._run.take(ends - 1)
        uniform = np.flatnonzero(is_uniform)
        mixed = np.flatnonzero(~is_uniform)
        mapped_starts = self._earlier_row.take(starts.take(uniform))
        mapped_ends = mapped_starts + (ends - starts).take(uniform)
        starts = starts.take(mixed)
        ends = ends.take(mixed)
        for zero_counts in self._zeros_before:
            start_ranks = zero_counts.take(starts)
            end_ranks = zero_counts.take(ends)
            starts = np.concatenate(
                [start_ranks, starts - start_ranks + zero_counts[-1]]
            )
            ends = np.concatenate([end_ranks, ends - end_ranks + zero_counts[-1]])
            non_empty = np.flatnonzero(starts < ends)
            starts = starts.take(non_empty)
            ends = ends.take(non_empty)
        return np.concatenate([mapped_starts, starts]), np.concatenate(
            [mapped_ends, ends]
        )

    def common_prefixes(self, max_length: int) -> np.ndarray:
        """Return the LCP length of each row with the previous row, capped at `max_length`."""
        lcp = np.full(self.n_rows + 1, max_length, np.min_scalar_type(max_length))
        lcp[[0, -1]] = 0
        starts = np.array([0], np.int32)
        ends = np.array([self.n_rows], np.int32)
        for length in range(max_length):
            starts, ends = self.extend(starts, ends)
            unvisited = np.flatnonzero(lcp.take(ends) == max_length)
            if not len(unvisited):
                break
            starts = starts.take(unvisited)
            ends = ends.take(unvisited)
            lcp[ends] = length
        return lcp[:-1]


def compute_window_classes(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return an equivalence class ID per position, shared exactly where equal windows start.

    `data` holds segments delimited by `offsets`. A window that runs past the end of its segment
    never shares a class with one that does not.
    """
    text = np.insert(data.astype(np.uint16), offsets[1:], SEPARATOR)
    codes = np.cumsum(np.bincount(text) > 0) - 1
    symbols = codes.astype(np.min_scalar_type(codes[-1])).take(text)
    order = sort_rotations(symbols, window_size)
    lcp = BurrowsWheelerTransform(np.roll(symbols, 1).take(order)).common_prefixes(
        window_size
    )
    class_ids = np.empty(len(text), np.int32)
    class_ids[order] = np.cumsum(lcp < window_size, dtype=np.int32)
    return class_ids[text != SEPARATOR]
