"""Word, character, line and repetition counts for each text."""

import string

import numpy as np
import pyarrow as pa

from citeweave.llm.arrays import GOLDEN_RATIO_64, hash_spans, is_run_start
from citeweave.llm.words import (
    NON_WHITESPACE_TABLE,
    WordSpans,
    split_words,
    window_hashes,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WIDTH = 3

# Byte values counted for each character class. Bytes 128 to 191 are UTF-8 continuation bytes.
_BYTE_CLASSES = {
    "word_chars": [
        byte
        for byte in range(256)
        if NON_WHITESPACE_TABLE[byte] and not 128 <= byte < 192
    ],
    "n_symbols": list(SYMBOLS.encode()),
    "n_upper": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
    "n_stops": list(b".,;:"),
    "n_exclaims": list(b"!?"),
    "n_wide_chars": list(range(192, 256)),
}


def _find_duplicates(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find hashes that occur more than once within the same text.

    Returns the indices of all their occurrences, and the indices of all but one occurrence of each.
    """
    keys = hashes + text_indices.astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    is_duplicate = ~is_run_start(keys[order])
    return order[is_duplicate | np.roll(is_duplicate, -1)], order[is_duplicate]


def _character_counts(words: WordSpans) -> dict[str, np.ndarray]:
    text_sizes = np.diff(words.text_bounds)
    bin_indices = np.repeat(np.arange(len(text_sizes)) * 256, text_sizes) + words.data
    histogram = np.bincount(bin_indices, minlength=256 * len(text_sizes)).reshape(
        -1, 256
    )
    return {
        name: histogram[:, byte_values].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }


def _find_line_starts(
    words: WordSpans, text_indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the first word's index for each non-blank line and each duplicate non-blank line."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    first_words = np.searchsorted(words.starts, starts)
    has_words = np.diff(first_words, append=len(words.starts)) > 0
    first_words = first_words[has_words]
    _, duplicates = _find_duplicates(
        hash_spans(words.data, starts[has_words], ends[has_words]),
        text_indices[first_words],
    )
    return {"n_lines": first_words, "n_dup_lines": first_words[duplicates]}


def _repeated_window_mask(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    ngram_hashes = window_hashes(hashes, REPEAT_WIDTH)
    ngram_starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[REPEAT_WIDTH - 1 :]
    )
    duplicates, _ = _find_duplicates(
        ngram_hashes[ngram_starts], text_indices[ngram_starts]
    )
    mask = np.zeros(len(hashes), bool)
    mask[ngram_starts[duplicates, None] + np.arange(REPEAT_WIDTH)] = True
    return mask


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the following counts for each text, splitting words on ASCII whitespace:

    - `n_words`, including `n_short_words` (at most 3 bytes) and `n_long_words` (at least 12);
    - `n_reused_words` (seen earlier in the text) and `n_stutters` (equal to the previous word);
    - `n_repeat_words`, the words covered by a repeated trigram, including its first occurrence;
    - `n_lines` (non-blank lines), including `n_dup_lines` (equal to an earlier line);
    - `word_chars` (code points in words) and character class counts such as `n_symbols`.

    Words and lines within a text are compared by their 64-bit hashes.
    """
    words = split_words(texts)
    hashes = words.hashes()
    text_indices = words.owners()
    word_sizes = words.ends - words.starts
    word_selectors = {
        "n_short_words": word_sizes <= 3,
        "n_long_words": word_sizes >= 12,
        "n_reused_words": _find_duplicates(hashes, text_indices)[1],
        "n_stutters": ~(is_run_start(hashes) | is_run_start(text_indices)),
        "n_repeat_words": _repeated_window_mask(hashes, text_indices),
        **_find_line_starts(words, text_indices),
    }
    counts = {
        name: np.bincount(text_indices[selector], minlength=len(texts))
        for name, selector in word_selectors.items()
    }
    return {"n_words": words.counts, **counts, **_character_counts(words)}
