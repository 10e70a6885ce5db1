"""Shingle sets, bottom-k sketches, and pairwise comparison within a bounded tile of texts.

A sketch holds the k smallest values of one hash function over a set. The k smallest values of two
sketches combined are a uniform sample of the sets' union, and the fraction present in both
estimates the Jaccard similarity (Broder, "On the resemblance and containment of documents", 1997).
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citeweave.llm.arrays import (
    sizes_to_offsets,
    expand_group_indices,
    iter_text_slices,
    sorted_distinct,
)
from citeweave.llm.words import split_words, window_hashes

SKETCH_TYPE = (
    "n_shingles long, fingerprint binary, sketch array<long>, min_overlap long"
)


def _binomial_lower_bound(n_trials: int, prob: float, miss_rate: float) -> int:
    """Return the largest k such that P(X < k) <= `miss_rate` for X ~ Binomial(n_trials, prob)."""
    pmf = [
        math.comb(n_trials, k) * prob**k * (1 - prob) ** (n_trials - k)
        for k in range(n_trials)
    ]
    return int(np.searchsorted(np.cumsum(pmf), miss_rate, "right"))


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    offsets = sizes_to_offsets([len(shingles) for shingles in sets])
    return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))


class JaccardSimilarity:
    """Detects near-duplicates: texts whose shingle sets have Jaccard similarity >= `min_percent`.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text's set holds a
    64-bit hash of every `shingle_words` consecutive words, or of all its words if it has fewer.
    Candidate pairs are prefiltered using sketches of `sketch_size` values, which reject a true
    near-duplicate with a probability of at most `miss_rate`.
    """

    def __init__(
        self,
        min_percent: int = 80,
        shingle_words: int = 5,
        sketch_size: int = 64,
        miss_rate: float = 1e-7,
    ):
        if not 0 < min_percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 percent")
        self.min_percent = min_percent
        self.shingle_words = shingle_words
        self.sketch_size = sketch_size
        self._matches_needed = np.maximum(
            [
                _binomial_lower_bound(n, min_percent / 100, miss_rate)
                for n in range(sketch_size + 1)
            ],
            1,
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set in ascending order, so that its sketch is a prefix."""
        for text_slice in iter_text_slices(texts):
            words = split_words(pc.ascii_lower(text_slice))
            hashes = words.hashes()
            offsets = words.bounds.tolist()
            shingles = window_hashes(hashes, self.shingle_words)
            for start, end in zip(offsets, offsets[1:]):
                if end - start >= self.shingle_words:
                    yield sorted_distinct(
                        shingles[start : end - self.shingle_words + 1]
                    )
                else:
                    yield window_hashes(hashes[start:end], max(end - start, 1))

    def whole_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's full shingle set as a list of longs."""
        return _to_list_array(list(self.shingle_sets(texts)))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Build a `SKETCH_TYPE` struct from each text's shingle set.

        Equal sets have equal fingerprints. A sketch shares at least `min_overlap` values with that
        of any near-duplicate that passes the prefilter.
        """
        sets = list(self.shingle_sets(texts))
        sizes = np.array([len(shingles) for shingles in sets])
        sketch_sizes = np.minimum(sizes, self.sketch_size)
        # A small set differs from a near-duplicate in few enough shingles to guarantee an overlap.
        max_differing = sizes * (100 - self.min_percent) // self.min_percent
        guaranteed_overlap = np.minimum(
            sketch_sizes * self.min_percent // 100, self.sketch_size - max_differing
        )
        fields = {
            "n_shingles": sizes,
            "fingerprint": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "sketch": _to_list_array(
                [shingles[: self.sketch_size] for shingles in sets]
            ),
            "min_overlap": np.maximum(
                self._matches_needed[sketch_sizes], guaranteed_overlap
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def connect(
        self, texts: pa.Array, labels: np.ndarray, n_left: int | None
    ) -> np.ndarray:
        """Merge near-duplicates into connected components, each taking its first text's label.

        Texts that already share a label are not compared. If `n_left` is set, the first `n_left`
        texts are compared against the rest, with no comparisons within either side.
        """
        index = _TileIndex(list(self.shingle_sets(texts)), self.sketch_size)
        _, first_indices, component_ids = np.unique(
            labels, return_index=True, return_inverse=True
        )
        roots = first_indices[component_ids]
        for query in range(len(roots) if n_left is None else n_left):
            start = query + 1 if n_left is None else n_left
            candidates = start + np.flatnonzero(roots[start:] != roots[query])
            if not len(candidates):
                continue
            candidates, n_matches, n_sampled = index.estimate(
                query, candidates, self._matches_needed
            )
            candidates = candidates[n_matches >= self._matches_needed[n_sampled]]
            intersection, union = index.compare(query, candidates)
            merged_roots = np.append(
                roots[candidates[100 * intersection >= self.min_percent * union]],
                roots[query],
            )
            if len(merged_roots) > 1:
                roots[np.isin(roots, merged_roots, kind="table")] = merged_roots.min()
        return labels[roots]


class _TileIndex:
    """An inverted index of a tile's sketch values, plus a bitmap of each full shingle set.

    Both omit values that occur in only one set.
    """

    def __init__(self, sets: list[np.ndarray], sketch_size: int):
        self._sketch_size = sketch_size
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._n_retained = np.minimum(self._sizes, sketch_size)
        _, codes, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = counts[codes] > 1
        set_ids, ranks = (
            indices[is_shared] for indices in expand_group_indices(self._sizes)
        )
        bit_indices = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
        self._bitmaps = np.zeros(
            (len(sets), bit_indices.max(initial=0) // 64 + 1), np.uint64
        )
        np.add.at(
            self._bitmaps,
            (set_ids, bit_indices // 64),
            1 << (bit_indices % 64).astype(np.uint64),
        )

        in_sketch = ranks < sketch_size
        values, self._lists_of = np.unique(bit_indices[in_sketch], return_inverse=True)
        self._bounds = np.searchsorted(set_ids[in_sketch], np.arange(len(sets) + 1))
        # A posting list stores the value's 1-based rank in each sketch, or 0 where it is absent.
        self._lists = np.zeros(
            (len(values), len(sets)), np.min_scalar_type(2 * sketch_size)
        )
        self._lists[self._lists_of, set_ids[in_sketch]] = ranks[in_sketch] + 1

    def estimate(
        self, query: int, candidates: np.ndarray, min_matches: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Filter candidates by sketch overlap with the set at index `query`.

        `min_matches` gives the required overlap for each query sketch size. Returns the remaining
        candidates, the number of shared values in each pair's union sketch, and that sketch's size.
        """
        postings = self._lists[
            self._lists_of[self._bounds[query] : self._bounds[query + 1]]
        ]
        candidates = candidates[
            np.count_nonzero(postings, axis=0)[candidates]
            >= min_matches[self._n_retained[query]]
        ]
        ranks = postings[:, candidates]
        in_both = ranks > 0
        union_ranks = (
            postings[:, [query]]
            + ranks
            - np.cumsum(in_both, axis=0, dtype=postings.dtype)
        )
        n_matches = (in_both & (union_ranks <= self._sketch_size)).sum(axis=0)
        union_sizes = (
            self._n_retained[query] + self._n_retained[candidates] - in_both.sum(axis=0)
        )
        return candidates, n_matches, np.minimum(union_sizes, self._sketch_size)

    def compare(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact intersection and union sizes of set `query` with each candidate."""
        intersection = np.bitwise_count(
            self._bitmaps[candidates] & self._bitmaps[query]
        ).sum(1, np.int64)
        return intersection, self._sizes[query] + self._sizes[candidates] - intersection
