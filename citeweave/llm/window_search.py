"""Executor-side steps of substring deduplication, implemented as Arrow batch transforms."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from citeweave.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    is_run_start,
    split_ranges_by_size,
    find_true_runs,
)
from citeweave.llm.burrows_wheeler import compute_window_classes
from citeweave.llm.minimizers import find_anchor_runs


def _split_batches_by_size(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in split_ranges_by_size(
                flatten_binary_array(batch["data"])[1], max_bytes
            )
        )


def _rebatch_by_shard(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `shard`, flushing at a shard boundary once `min_bytes` is buffered."""
    buffered, buffered_bytes, last_shard = [], 0, None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        offsets = flatten_binary_array(batch["data"])[1]
        start_row = 0
        for boundary in np.flatnonzero(is_run_start(shards) & (shards != last_shard)):
            if buffered_bytes + offsets[boundary] - offsets[start_row] >= min_bytes:
                yield pa.Table.from_batches([*buffered, batch[start_row:boundary]])
                buffered = []
                buffered_bytes = 0
                start_row = boundary
        buffered.append(batch[start_row:])
        buffered_bytes = buffered_bytes + offsets[-1] - offsets[start_row]
        last_shard = shards[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any of the given ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _runs_by_text(
    mask: np.ndarray, offsets: np.ndarray, end_padding: int = 0
) -> pa.Array:
    """Return each text's runs of true values as (start, end) spans, extended by `end_padding`."""
    starts, ends = find_true_runs(np.insert(mask, offsets[1:], False))
    offsets = offsets + np.arange(len(offsets))
    run_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(run_offsets))
    spans = [starts - text_starts, ends - text_starts + end_padding]
    return pa.ListArray.from_arrays(
        run_offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
    )


@dataclass(frozen=True)
class WindowSearch:
    """Configuration for one pass of the search for duplicate windows of `length` bytes."""

    length: int
    anchor_length: int
    region_size: int
    shard_bytes: int

    def anchor(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode each row's `data` into one row per anchor run. It must contain a full window."""
        for batch in _split_batches_by_size(batches, self.shard_bytes):
            data, offsets = flatten_binary_array(batch["data"])
            runs = find_anchor_runs(
                data, offsets, self.length, self.anchor_length, self.region_size
            )
            keys = batch.drop_columns("data").take(runs.pop("text"))
            yield pa.record_batch(dict(zip(keys.column_names, keys.columns)) | runs)

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index the segments of each `shard` and add the spans of duplicate windows as `repeated`.

        If a segment's owner is split across several shards (`is_spread`), `unsettled` holds the
        spans of the first occurrence of each distinct window in this shard.
        """
        for table in _rebatch_by_shard(batches, self.shard_bytes // 4):
            encoded = table["data"].combine_chunks().dictionary_encode()
            segment_ids, (data, offsets) = (
                encoded.indices.to_numpy(),
                flatten_binary_array(encoded.dictionary),
            )
            n_windows = np.diff(offsets) - self.length + 1
            window_starts = np.flatnonzero(
                _coverage_mask(len(data), offsets[:-1], offsets[:-1] + n_windows)
            )
            class_ids = compute_window_classes(data, offsets, self.length)[
                window_starts
            ]

            is_repeated, is_unresolved = np.zeros((2, len(data)), bool)
            class_counts = np.bincount(
                class_ids, np.repeat(np.bincount(segment_ids), n_windows)
            )
            is_repeated[window_starts] = (class_counts > 1).take(class_ids)
            is_spread = np.repeat(
                np.bincount(segment_ids, table["is_spread"].to_numpy()) > 0, n_windows
            )
            _, first_indices = np.unique(class_ids[is_spread], return_index=True)
            is_unresolved[window_starts[is_spread][first_indices]] = True

            first_occurrences = pa.array(
                segment_ids, mask=~is_run_start(np.maximum.accumulate(segment_ids))
            )
            spans = [
                _runs_by_text(mask, offsets, self.length - 1)
                for mask in (is_repeated, is_unresolved)
            ]
            yield from (
                table.drop_columns(["shard", "is_spread"])
                .append_column("repeated", spans[0].take(segment_ids))
                .append_column("unsettled", spans[1].take(first_occurrences))
                .to_batches()
            )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge each row's possibly overlapping `spans` and remove them from its `data`."""
        for batch in _split_batches_by_size(batches, self.shard_bytes):
            (data, offsets), spans = (
                flatten_binary_array(batch["data"]),
                batch["spans"].flatten(),
            )
            text_starts = np.repeat(
                offsets[:-1], batch["spans"].value_lengths().to_numpy()
            )
            starts, ends = (
                text_starts + spans.field(name).to_numpy() for name in ("start", "end")
            )
            is_removed = _coverage_mask(len(data), starts, ends)
            kept_indices = np.flatnonzero(~is_removed)
            yield (
                batch.drop_columns(["data", "spans"])
                .append_column("removed_spans", _runs_by_text(is_removed, offsets))
                .append_column(
                    "kept_bytes",
                    build_binary_array(
                        data[kept_indices], np.searchsorted(kept_indices, offsets)
                    ),
                )
            )
