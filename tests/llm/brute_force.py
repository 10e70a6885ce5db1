"""Pure-Python reference implementations of the exact operators."""

import hashlib
import itertools
import re
import string
from collections import Counter

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}


def sha256(data: bytes) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return hashlib.sha256(data).hexdigest()


def remove_duplicate_substrings(
    texts: list[str | None], window_size: int
) -> list[tuple[list, bytes]]:
    """Return the removed (start, end) spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]

    def hash_windows(data: bytes):
        return (
            hash(data[i : i + window_size]) for i in range(len(data) - window_size + 1)
        )

    counts = Counter(itertools.chain.from_iterable(map(hash_windows, encoded)))
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                mask[i : i + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, masked in zip(data, mask) if not masked))
        )
    return results


def shares_passage(texts: list[str | None], ngram_size: int) -> list[bool]:
    """Return whether each text shares `ngram_size` consecutive words with another text."""
    ngram_sets = [
        {
            " ".join(words[i : i + ngram_size])
            for i in range(len(words) - ngram_size + 1)
        }
        for words in (WORD_PATTERN.findall(text or "") for text in texts)
    ]
    counts = Counter(itertools.chain.from_iterable(ngram_sets))
    return [any(counts[ngram] > 1 for ngram in ngrams) for ngrams in ngram_sets]


def near_duplicate_groups(
    rows: list[tuple[int, str | None]], min_percent: int
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) by comparing all pairs of distinct IDs."""
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    shingles = {}
    for doc_id, text in rows:
        words = WORD_PATTERN.findall((text or "").translate(lowercase_table))
        shingles[doc_id] = {
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {""}
    component = {doc_id: doc_id for doc_id in shingles}
    for (id_a, shingles_a), (id_b, shingles_b) in itertools.combinations(
        shingles.items(), 2
    ):
        n_shared = len(shingles_a & shingles_b)
        if n_shared and 100 * n_shared >= min_percent * (
            len(shingles_a) + len(shingles_b) - n_shared
        ):
            low, high = sorted([component[id_a], component[id_b]])
            if low != high:
                component = {
                    node: low if label == high else label
                    for node, label in component.items()
                }
    return [
        (node, len(shingles[node]), component[node], node == component[node])
        for node in shingles
    ]


def compute_quality_metrics(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def find_pattern_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each secret matched by a regex, ordered by start offset."""
    group_and_min_length = {"assign": (2, 6), "access": (0, 20), "hex": (0, 24)}
    spans = [
        (kind, *match.span())
        for kind, pattern in SECRET_PATTERNS.items()
        for match in pattern.finditer(text or "")
        if len(match[group_and_min_length[kind][0]]) >= group_and_min_length[kind][1]
    ]
    return sorted(spans, key=lambda span: span[1])
