"""Vectorized word splitting and hashing for batches of texts, avoiding a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citeweave.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_binary_array,
    hash_spans,
    mix64,
    find_true_runs,
)

# Lookup tables that map each byte to 1 if it can be part of a word.
NON_WHITESPACE_TABLE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# No-break space, inverted marks, guillemets, general punctuation, and the ideographic marks.
_UNICODE_PUNCTUATION = "[\u00a0¡«»¿\u2000-\u206f\u3000-。]"


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts, as spans of `data`, where each text ends with a newline.

    Text `i` covers bytes `text_bounds[i]:text_bounds[i + 1]` and words `bounds[i]:bounds[i + 1]`.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def split_words(
    texts: pa.Array, word_byte_table: bytes = NON_WHITESPACE_TABLE
) -> WordSpans:
    """Split non-null texts into words, the maximal runs of bytes flagged in `word_byte_table`."""
    data, text_offsets = flatten_binary_array(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )
    starts, ends = find_true_runs(
        np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    )
    return WordSpans(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def split_normalized_words(texts: pa.Array) -> WordSpans:
    """Lowercase texts and split them into words on whitespace and punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    return split_words(normalized, ALPHANUMERIC_TABLE)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `width` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows]
    for shift in range(1, width):
        combined = combined * GOLDEN_RATIO_64 + hashes[shift : shift + n_windows]
    return mix64(combined)
