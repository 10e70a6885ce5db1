"""Block-max WAND retrieval of all entries in an inverted index that meet a score threshold.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011), with
blocks covering fixed ranges of entries. A query has one cursor per term's posting list. Each step
finds the pivot, the first range where the sum of the lists' upper bounds reaches the threshold, and
skips to it. That range is scored only if the sum of its block maxima also reaches the threshold.
All queries in a batch advance together, so each step takes a few vectorized operations.
"""

from typing import NamedTuple

import numpy as np

from citeweave.llm.arrays import expand_group_indices, is_run_start, sorted_distinct

# A range has 2^SLOT_BITS entries.
SLOT_BITS, RANGE_BITS, BLOCK_BITS = 5, 12, 24
# Range id reserved for the block that terminates each posting list. No entry may fall in it.
END_SENTINEL = (1 << RANGE_BITS) - 1

# Floating-point tolerance, since upper bounds and scores are summed in different orders.
_SCORE_TOLERANCE = 1e-6


class Hits(NamedTuple):
    """Matching (query, entry) pairs and their scores."""

    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class BlockMaxIndex(NamedTuple):
    """Concatenated posting lists, split into `blocks` keyed by `term << RANGE_BITS | range`.

    A term is an index into the sorted `vocabulary` of word hashes. The postings of block `i` start
    at `bounds[i]` and consist of `slots` (offsets within the range) and `impacts`. An entry's score
    is the sum of its impacts for the distinct words of a query. `list_maxima` holds the maximum
    impact from each block to the end of its posting list.
    """

    vocabulary: np.ndarray
    first_blocks: np.ndarray
    blocks: np.ndarray
    block_maxima: np.ndarray
    list_maxima: np.ndarray
    bounds: np.ndarray
    slots: np.ndarray
    impacts: np.ndarray

    @classmethod
    def build(
        cls, word_hashes: np.ndarray, entries: np.ndarray, impacts: np.ndarray
    ) -> "BlockMaxIndex":
        """Build an index from one or more postings, in any order."""
        if (
            2 * len(word_hashes) >> BLOCK_BITS
            or entries.max() >> SLOT_BITS >= END_SENTINEL
        ):
            raise ValueError("too many postings or entries for one index")
        vocabulary, terms = np.unique(word_hashes, return_inverse=True)
        sentinel_keys = np.arange(len(vocabulary)) << RANGE_BITS | END_SENTINEL
        posting_keys = terms << RANGE_BITS | entries >> SLOT_BITS
        order = np.argsort(posting_keys)
        block_keys = np.union1d(posting_keys, sentinel_keys)
        block_maxima = np.zeros(len(block_keys))
        np.maximum.at(block_maxima, np.searchsorted(block_keys, posting_keys), impacts)
        # Shift each list's values below all earlier lists so the reverse running max resets per list.
        list_shifts = (block_keys >> RANGE_BITS) * impacts.max()
        return cls(
            vocabulary,
            np.flatnonzero(is_run_start(block_keys >> RANGE_BITS)),
            block_keys,
            block_maxima,
            np.maximum.accumulate((block_maxima - list_shifts)[::-1])[::-1]
            + list_shifts,
            np.searchsorted(posting_keys[order], block_keys),
            (entries[order] % (1 << SLOT_BITS)).astype(np.uint8),
            impacts[order],
        )

    def terms(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the term id of each word hash, or -1 if it is not in the vocabulary."""
        indices = np.searchsorted(self.vocabulary[:-1], word_hashes)
        return np.where(self.vocabulary[indices] == word_hashes, indices, -1)

    def _pivots(
        self, blocks: np.ndarray, query_starts: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return each query's pivot. Its cursors begin at `query_starts` and are sorted by range."""
        maxima = self.list_maxima[blocks]
        prefix_sums = np.cumsum(maxima)
        indices = np.searchsorted(
            prefix_sums,
            prefix_sums[query_starts]
            - maxima[query_starts]
            + threshold
            - _SCORE_TOLERANCE,
        )
        has_pivot = indices < np.append(query_starts[1:], len(blocks))
        return np.where(
            has_pivot,
            self.blocks[blocks.take(indices, mode="clip")] & END_SENTINEL,
            END_SENTINEL,
        )

    def _score(self, groups: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Sum the impacts in the given blocks into an array indexed by `group << SLOT_BITS | slot`."""
        block_indices, offsets = expand_group_indices(
            self.bounds[blocks + 1] - self.bounds[blocks]
        )
        postings = self.bounds[blocks][block_indices] + offsets
        bin_indices = (groups << SLOT_BITS)[block_indices] | self.slots[postings]
        return np.bincount(bin_indices, self.impacts[postings])

    def search(self, queries: np.ndarray, terms: np.ndarray, threshold: float) -> Hits:
        """Given (query, term) pairs, find all entries scoring at least `threshold` (must be > 0)."""

        def build_sorted_cursors(queries: np.ndarray, blocks: np.ndarray) -> np.ndarray:
            ranges = self.blocks[blocks] & END_SENTINEL
            cursors = (queries << RANGE_BITS | ranges) << BLOCK_BITS | blocks
            return sorted_distinct(cursors.compress(ranges < END_SENTINEL))

        cursors = build_sorted_cursors(queries, self.first_blocks[terms])
        results = [(cursors[:0], cursors[:0], np.zeros(0))]
        while len(cursors):
            queries, blocks = (
                cursors >> RANGE_BITS + BLOCK_BITS,
                cursors & (1 << BLOCK_BITS) - 1,
            )
            query_starts = np.flatnonzero(is_run_start(queries))
            groups = np.repeat(
                np.arange(len(query_starts)), np.diff(query_starts, append=len(cursors))
            )
            pivots = self._pivots(blocks, query_starts, threshold)
            target_ranges = pivots[groups]
            is_active = target_ranges < END_SENTINEL

            before_pivot = np.flatnonzero(
                is_active & (cursors >> BLOCK_BITS & END_SENTINEL < target_ranges)
            )
            seek_keys = (
                self.blocks[blocks[before_pivot]] & ~END_SENTINEL
                | target_ranges[before_pivot]
            )
            blocks[before_pivot] = np.searchsorted(self.blocks, seek_keys)
            at_pivot = np.flatnonzero(
                self.blocks[blocks] & END_SENTINEL == target_ranges
            )
            upper_bounds = np.bincount(
                groups[at_pivot], self.block_maxima[blocks[at_pivot]], len(query_starts)
            )
            candidates = at_pivot.compress(
                (upper_bounds >= threshold - _SCORE_TOLERANCE)[groups[at_pivot]]
            )

            scores = self._score(groups[candidates], blocks[candidates])
            hit_indices = np.flatnonzero(scores >= threshold)
            hit_groups, slots = np.divmod(hit_indices, 1 << SLOT_BITS)
            results.append(
                (
                    queries[query_starts[hit_groups]],
                    pivots[hit_groups] << SLOT_BITS | slots,
                    scores[hit_indices],
                )
            )

            blocks[at_pivot] += 1
            cursors = build_sorted_cursors(
                queries.compress(is_active), blocks.compress(is_active)
            )
        return Hits(*map(np.concatenate, zip(*results)))
