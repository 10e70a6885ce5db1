"""Feature extraction from paper records. Each feature is the hash of a namespace and a value."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    expr,
    lit,
    transform,
    xxhash64,
)

from citeweave.functions.text import normalize_name, words

# Papers from every fifth year are held out for evaluation and never used for training.
IS_HELD_OUT = "coalesce(year % 5 = 0, false)"


def hash_features(namespace: str, values: Column | str) -> Column:
    """Hash an array's non-empty strings into features. A null array yields an empty array."""
    non_empty = array_compact(array_remove(values, ""))
    return coalesce(
        transform(non_empty, lambda value: xxhash64(lit(namespace), value)), array()
    )


def paper_words() -> Column:
    """Return the distinct words in a record's title, keywords and abstract."""
    return array_distinct(words(concat_ws(" ", "title", "keywords", "abstract")))


def author_features() -> Column:
    """Return hashed features for the paper's author ids."""
    return hash_features("author", "authors.id")


def organisation_features() -> Column:
    """Return hashed features for the authors' normalized organisation names."""
    return hash_features("org", expr("transform(authors.org, org -> lower(trim(org)))"))


def venue_features() -> Column:
    """Return hashed features for the normalized venue name."""
    return hash_features("venue", array(normalize_name("venue.raw")))


def citation_features() -> Column:
    """Return hashed features for the paper's own id and its references.

    Two papers share one of these features if either cites the other, or both cite a third.
    """
    return hash_features(
        "work", expr("array_append(coalesce(refs, array()), paper_id)")
    )
