"""Encode text with a `tokenizers` file into little-endian unsigned 32-bit token ids."""

import array
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from citeweave.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    hash_spans,
    limit_arrow_batch_size,
    iter_text_slices,
)

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A worker clears its cache once the cached words and their token ids exceed this many bytes.
MEMO_BYTES = 64 << 20
_SLOT_BITS = 23
_WORDS_PER_CALL = 256

# The second-to-last byte of every non-ASCII whitespace character is one of these.
_MAY_BE_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE, where no token spans a word and the whitespace after it."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(
            "!" <= character <= "~"
            for token in added_tokens
            for character in token.content
        )
    )


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or newlines that definitely end a word."""
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[spaces - 1]
    ends_word = (prev_bytes > ord(" ")) & (
        (prev_bytes < 128) | ~_MAY_BE_WIDE_SPACE[data[spaces - 2]]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[ends_word]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _BinaryBuffer:
    """An append-only list of byte strings, initialized with one empty entry."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = array.array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    @property
    def n_bytes(self) -> int:
        return len(self._data) + self._bounds.itemsize * len(self._bounds)

    def extend(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self._bounds.frombytes(
            (offsets[1:] + len(self._data)).astype(np.int32).tobytes()
        )
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


class Encoder:
    """Encodes whole texts to the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    If the tokenizer preserves word boundaries, only uncached words are tokenized, which is several
    times faster. Cached words are looked up by hash and verified by comparing bytes.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_sizes = np.zeros(self.largest_id + 1, np.int64)
        self._token_sizes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._by_word = _preserves_word_boundaries(self._tokenizer)
        self._forget()

    def _forget(self) -> None:
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words, self._word_ids = _BinaryBuffer(), _BinaryBuffer()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each text. Texts must be non-null."""
        for chunk in iter_text_slices(texts):
            if self._by_word:
                yield from self._encode_by_word(chunk).to_pylist()
            else:
                yield from (self._ids([text]).tobytes() for text in chunk.to_pylist())

    def _ids(self, strings: list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [strings], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        if self._words.n_bytes + self._word_ids.n_bytes > MEMO_BYTES:
            self._forget()
        data, text_offsets = flatten_binary_array(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = build_binary_array(data, word_offsets)
        slots = (
            hash_spans(data, word_offsets[:-1], word_offsets[1:]) >> 64 - _SLOT_BITS
        ).astype(np.int64)
        cache_indices = self._slots[slots]
        cache_misses = np.flatnonzero(
            pc.not_equal(self._words.take(cache_indices), words)
        )
        if len(cache_misses):
            new_words = words.take(cache_misses).dictionary_encode()
            cache_indices[cache_misses] = (
                len(self._words) + new_words.indices.to_numpy()
            )
            self._slots[slots[cache_misses]] = cache_indices[cache_misses]
            self._remember(new_words.dictionary)
        token_ids, id_offsets = flatten_binary_array(self._word_ids.take(cache_indices))
        return build_binary_array(
            token_ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _remember(self, words: pa.Array) -> None:
        strings = words.cast(pa.string()).to_pylist()
        batch_starts = range(0, len(strings), _WORDS_PER_CALL)
        token_ids = np.concatenate(
            [
                self._ids(strings[start : start + _WORDS_PER_CALL])
                for start in batch_starts
            ]
        )
        # A byte-level token has one character per byte, so token lengths give the word boundaries.
        data, word_offsets = flatten_binary_array(words)
        id_offsets = np.searchsorted(
            sizes_to_offsets(self._token_sizes[token_ids]), word_offsets
        )
        self._words.extend(data, word_offsets)
        self._word_ids.extend(token_ids, id_offsets * ID_TYPE.itemsize)


class SharedTokenizer:
    """A tokenizer file broadcast to the executors. Defaults to a file in `$TOKENIZER_DIR`."""

    def __init__(self, spark: SparkSession, path: str | None = None, end_id: int = 0):
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._shared = spark.sparkContext.broadcast(
            {"definition": tokenizer_path.read_text("utf-8")}
        )
        self.end_id = end_id
        limit_arrow_batch_size(spark)

    @property
    def encoder(self) -> Encoder:
        """This worker's encoder, cached in its copy of the broadcast value for reuse across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    def documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, bytes]]:
        """Yield each row's `doc_id` and the token ids of its `text`, with `end_id` appended."""
        end_token = np.array(self.end_id, ID_TYPE).tobytes()
        for batch in batches:
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), self.encoder.encode(batch["text"])
            ):
                yield doc_id, token_ids + end_token
