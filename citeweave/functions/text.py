"""Cleaning of titles, names and free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    try_url_decode,
)

# Characters disallowed in delimited export labels: all but ASCII letters, digits and whitespace.
NON_LABEL_CHARACTERS = r"[^a-zA-Z0-9\s]"


def sanitize_title(title: Column | str) -> Column:
    """Sanitize a title for delimited files. The result is not trimmed and may be empty."""
    return regexp_replace(title, NON_LABEL_CHARACTERS, "")


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a venue or organisation name, returning null if the result is empty."""
    return nullif(lower(trim(name)), lit(""))


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def safe_file_name(name: Column) -> Column:
    """Percent-encode characters that allow path traversal or hide a file from Spark's readers."""
    for character in "%/\\:\0":
        name = replace(name, lit(character), lit(f"%{ord(character):02X}"))
    return regexp_replace(regexp_replace(name, r"\A_", "%5F"), r"\A\.", "%2E")


def percent_decode(text: Column | str) -> Column:
    """Decode percent-encoding from `safe_file_name` or a URI. Other text is returned unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
