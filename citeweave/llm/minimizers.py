"""Compute minimizers (anchors): the smallest substring hash in each sliding window of text.

Identical windows have the same anchor, and adjacent windows usually share one (Roberts et al.,
"Reducing storage requirements for biological sequence comparison", 2004).
"""

import numpy as np

from citeweave.llm.arrays import (
    GOLDEN_RATIO_64,
    uint64_windows,
    expand_group_indices,
    is_run_start,
    mix64,
    split_ranges_by_size,
)

BYTES_PER_STEP = 1 << 15


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes using prefix doubling."""
    hashes, prefix_length = (
        (uint64_windows(data)[:-8], 8) if length >= 8 else (data.astype(np.uint64), 1)
    )
    while prefix_length < length:
        step = min(prefix_length, length - prefix_length)
        left = hashes[:-step] * GOLDEN_RATIO_64
        hashes = (left ^ left >> 29) + hashes[step:]
        prefix_length += step
    return mix64(hashes)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` hashes.

    Only the upper 32 bits are compared, and ties resolve to the lowest index.
    """
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return keys.astype(np.uint32)


def _split_regions_into_runs(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    window_length: int,
    anchor_length: int,
) -> tuple[np.ndarray, ...]:
    """Split regions of window offsets into runs of (region, first, n_windows, anchor, n_places)."""
    hashes = _substring_hashes(
        data[starts[0] : ends[-1] + window_length - 1], anchor_length
    )
    anchor_positions = sliding_argmin(hashes, window_length - anchor_length + 1)
    is_boundary = np.append(is_run_start(anchor_positions), True)
    is_boundary[starts - starts[0]] = is_boundary[ends - starts[0]] = True
    boundaries = np.flatnonzero(is_boundary) + starts[0]
    regions = np.searchsorted(starts, boundaries[:-1], "right") - 1
    in_region = boundaries[:-1] < ends[regions]
    regions = regions[in_region]
    offsets = boundaries[:-1][in_region]
    sizes = np.diff(boundaries)[in_region]
    anchors = hashes[anchor_positions[offsets - starts[0]]].view(np.int64)
    run_starts = np.flatnonzero(is_run_start(regions) | is_run_start(anchors))
    n_occurrences = np.diff(run_starts, append=len(anchors))
    return (
        regions[run_starts],
        offsets[run_starts],
        np.add.reduceat(sizes, run_starts),
        anchors[run_starts],
        n_occurrences,
    )


def find_anchor_runs(
    data: np.ndarray,
    bounds: np.ndarray,
    window_length: int,
    anchor_length: int,
    region_size: int,
) -> dict[str, np.ndarray]:
    """Group each text's consecutive windows into runs that share an anchor.

    At least one text must contain a full window. Runs never cross a multiple of `region_size`
    within a text. For each run, returns the `text` index, the offset of its `first` window in that
    text, `n_windows`, the `anchor`, and `n_places`: the number of anchor occurrences selected by
    its windows, which can exceed one in periodic text.
    """
    n_windows = np.maximum(np.diff(bounds) - window_length + 1, 0)
    text_indices, region_indices = expand_group_indices(-(-n_windows // region_size))
    starts = bounds[text_indices] + region_indices * region_size
    ends = np.minimum(starts + region_size, (bounds[:-1] + n_windows)[text_indices])
    batch_results = []
    for batch in split_ranges_by_size(np.append(starts, len(data)), BYTES_PER_STEP):
        regions, offsets, *other_fields = _split_regions_into_runs(
            data, starts[batch], ends[batch], window_length, anchor_length
        )
        run_text_indices = text_indices[batch][regions]
        batch_results.append(
            (run_text_indices, offsets - bounds[run_text_indices], *other_fields)
        )
    names = "text", "first", "n_windows", "anchor", "n_places"
    return dict(zip(names, map(np.concatenate, zip(*batch_results))))
