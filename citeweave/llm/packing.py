"""Pack tokenized documents into training sequences with the minimum bin slack heuristic.

Based on Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem"
(1999): each window in turn takes the multiset of remaining lengths that leaves the least slack.
"""

import functools
import itertools
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from citeweave.llm.columns import document_id, valid_utf8_text
from citeweave.llm.tokenizing import ID_TYPE, SharedTokenizer

_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {"n_tokens": pa.int64(), "ids": pa.binary(), "pieces": pa.list_(_PIECE_TYPE)}
)
_TOKENS_PER_BATCH = 1 << 19


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, offset: int, count: int) -> "Piece":
        """Return a slice of up to `count` tokens, starting at `offset` within this piece."""
        ids = self.ids[offset * ID_TYPE.itemsize : (offset + count) * ID_TYPE.itemsize]
        return Piece(self.doc_id, self.start + offset, self.doc_tokens, ids)


def find_best_fill(length_counts: Counter, capacity: int) -> Counter:
    """Return the multiset of available lengths that includes the longest and minimizes slack.

    Solves subset sum with a bitset: bit `s` of `reachable` is set if the lengths seen so far can
    sum to `s`. Lengths are tried in descending order until there is an exact fit, which saves
    short pieces for later windows.
    """
    longest = max(length_counts)
    target = capacity - longest
    reachable = 1
    mask = (2 << target) - 1
    history = []
    for length in range(min(longest, target), 0, -1):
        available = min(length_counts[length] - (length == longest), target // length)
        batch_size = 1
        if available:
            history.append((length, reachable))
        while available > 0:
            reachable |= (reachable << min(batch_size, available) * length) & mask
            available = available - batch_size
            batch_size = 2 * batch_size
        if reachable >> target:
            break

    selected = Counter({longest: 1})
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def pack_min_slack(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Pack pieces into windows without splitting, reusing each best fill while enough pieces remain."""
    by_length = defaultdict(list)
    for piece in pieces:
        by_length[piece.length].append(piece)
    length_counts = Counter(
        {length: len(bucket) for length, bucket in by_length.items()}
    )
    while length_counts:
        fill = find_best_fill(length_counts, capacity)
        for _ in range(
            min(length_counts[length] // copies for length, copies in fill.items())
        ):
            yield [by_length[length].pop() for length in fill.elements()]
        for length in fill:
            length_counts[length] = len(by_length[length])
            if not length_counts[length]:
                del length_counts[length]


def _concat_and_split(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Concatenate pieces into windows, splitting any piece that crosses a window boundary."""
    window, remaining = [], capacity
    for piece in pieces:
        if piece.length >= remaining:
            yield [*window, piece.part(0, remaining)]
            window, remaining, piece = [], capacity, piece.part(remaining, capacity)
        if piece.length:
            window.append(piece)
            remaining -= piece.length
    if window:
        yield window


def _pack_pool(
    pool: list[Piece], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    to_repack = []
    for window in pack_min_slack(pool, capacity):
        if capacity - sum(piece.length for piece in window) <= max_slack:
            yield window
        else:
            to_repack += window
    yield from _concat_and_split(to_repack, capacity)


def _windows(
    documents: Iterable[tuple[int | None, bytes]],
    capacity: int,
    max_slack: int,
    pool_size: int,
) -> Iterator[list[Piece]]:
    pool = []
    for doc_id, ids in documents:
        full_doc = Piece(doc_id, 0, len(ids) // ID_TYPE.itemsize, ids)
        for offset in range(0, full_doc.length, capacity):
            piece = full_doc.part(offset, capacity)
            if piece.length == capacity:
                yield [piece]
            else:
                pool.append(piece)
        if len(pool) >= pool_size:
            yield from _pack_pool(pool, capacity, max_slack)
            pool = []
    yield from _pack_pool(pool, capacity, max_slack)


def _build_sequence_row(window: list[Piece], capacity: int) -> dict:
    *offsets, n_tokens = itertools.accumulate(
        (piece.length for piece in window), initial=0
    )
    padded_length = n_tokens if n_tokens.bit_count() == 1 else capacity
    return {
        "n_tokens": n_tokens,
        "ids": b"".join(piece.ids for piece in window).ljust(
            padded_length * ID_TYPE.itemsize, b"\0"
        ),
        "pieces": [
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            for piece, offset in zip(window, offsets)
        ],
    }


def pack_sequences(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
    max_slack: int = 16,
    pool_size: int = 8192,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and pack into sequences of up to `capacity` tokens.

    Long documents are first split into full windows. Remainders and short documents are buffered in
    a per-task pool, which is packed whenever it reaches `pool_size` pieces. This takes one pass
    over the corpus, with no shuffle and bounded memory. Windows with more than `max_slack` unused
    tokens are repacked by concatenation, at the cost of one extra split each; set `max_slack` to
    `capacity` to disable this. Packing is deterministic across task retries.

    Returns (sequence_id, n_tokens, ids, pieces). Sequence ids are unique, not consecutive. `ids`
    holds little-endian unsigned 32-bit integers, zero-padded to `capacity` unless `n_tokens` is a
    power of two. `pieces` lists (doc_id, start, length, doc_tokens, offset).

    A null or empty text produces only `eos_id`. Every row is packed, including duplicates and rows
    with a null id. Other columns are ignored, and empty input produces no sequences.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file, eos_id)
    build_windows = functools.partial(
        _windows, capacity=capacity, max_slack=max_slack, pool_size=pool_size
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _build_sequence_row(window, capacity)
            for window in build_windows(tokenizer.documents(batches))
        )
        for batch_rows in itertools.batched(rows, _TOKENS_PER_BATCH // capacity + 1):
            yield pa.RecordBatch.from_pylist(list(batch_rows), _SEQUENCE_SCHEMA)

    texts = docs.select(document_id(), valid_utf8_text()).sortWithinPartitions(
        "doc_id", "text"
    )
    sequences = texts.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with that piece's slice of the token ids.

    Returns (sequence_id, doc_id, start, length, doc_tokens, offset, ids).
    """
    id_bytes = ID_TYPE.itemsize
    return sequences.select(
        "sequence_id", "ids", explode("pieces").alias("piece")
    ).selectExpr(
        "sequence_id",
        "piece.*",
        f"substring(ids, int({id_bytes} * piece.offset + 1), int({id_bytes} * piece.length)) AS ids",
    )
