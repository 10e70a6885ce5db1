"""Fixed-size bit signatures (Bloom filters) of hash sets. An unset bit proves a hash is absent."""


def _word_index_sql(hash_sql: str, n_words: int) -> str:
    return f"int(pmod(shiftright({hash_sql}, 6), {n_words}))"


def signature_agg_sql(hash_sql: str, n_words: int) -> str:
    """Return SQL that aggregates a group's hashes into a signature, as an array of longs."""
    bit_mask = f"shiftleft(1L, int({hash_sql} & 63))"
    words = (
        f"bit_or(if({_word_index_sql(hash_sql, n_words)} = {n}, {bit_mask}, 0L))"
        for n in range(n_words)
    )
    return f"array({', '.join(words)})"


def might_contain_sql(signature: str, hash_sql: str, n_words: int) -> str:
    """Return a SQL predicate testing a signature for a hash. False positives are possible."""
    return f"bit_get({signature}[{_word_index_sql(hash_sql, n_words)}], int({hash_sql} & 63)) = 1"


def common_bit_count_sql(left: str, right: str, n_words: int) -> str:
    """Return SQL that counts the bits set in both signatures."""
    return " + ".join(f"bit_count({left}[{n}] & {right}[{n}])" for n in range(n_words))
