"""Reconstruct abstracts from inverted indexes that map words to positions."""

from pyspark.sql import DataFrame

from citeweave.functions.codecs import with_parsed_json

_INDEX_FIELDS = "IndexLength bigint, InvertedIndex map<string, array<bigint>>"

_IS_VALID_INDEX_SQL = """
    parsed.IndexLength IS NOT NULL
    AND forall(map_values(parsed.InvertedIndex), positions -> forall(positions, p -> p IS NOT NULL))
"""

_WORD_POSITIONS_SQL = """
    sort_array(flatten(transform(map_entries(parsed.InvertedIndex), entry -> transform(
        filter(entry.value, p -> p >= 0 AND p < parsed.IndexLength),
        p -> struct(p AS position, entry.key AS word)))))
"""

_FIRST_WORD_PER_POSITION_SQL = (
    "filter(claims, (claim, i) -> i = 0 OR claims[i - 1].position < claim.position)"
)


def abstracts_from_index(papers: DataFrame) -> DataFrame:
    """Reconstruct the text of each well-formed `indexed_abstract` without a shuffle.

    Out-of-range positions are ignored. If several words share a position, the lexicographically
    smallest is kept. `n_gaps` counts the positions with no word. Returns (id, abstract, n_gaps).
    """
    indexed = papers.filter("indexed_abstract != ''")
    parsed = with_parsed_json(
        indexed, "indexed_abstract", "parsed", _INDEX_FIELDS, is_array=False
    )
    # Drop invalid rows by exploding NULL, since a filter would parse the JSON again.
    return (
        parsed.selectExpr("*", "greatest(parsed.IndexLength, 0) AS length")
        .selectExpr(
            "id",
            "length",
            f"explode(if({_IS_VALID_INDEX_SQL}, array({_WORD_POSITIONS_SQL}), NULL)) AS claims",
        )
        .selectExpr("id", "length", f"{_FIRST_WORD_PER_POSITION_SQL}.word AS words")
        .selectExpr(
            "id", "array_join(words, ' ') AS abstract", "length - size(words) AS n_gaps"
        )
    )
