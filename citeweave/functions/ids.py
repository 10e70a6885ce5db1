"""Numeric vertex ids for paper ids."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr

IdFunction = Callable[[str], Column]


def vertex_id(column: str) -> Column:
    """Return Java's `String.hashCode` of a column as a long, the id used in exported graphs.

    The hash is computed over UTF-16 code units, so a character beyond U+FFFF contributes a
    surrogate pair. 32-bit ids can collide; beyond a few million papers, prefer `wide_vertex_id`.

    Spark does not allow Java calls in aggregates or join conditions, so select the id first.
    """
    hash_sql = f"bigint(java_method('java.util.Objects', 'hashCode', {column}))"
    return expr(f"if({column} IS NULL, NULL, {hash_sql})")


def wide_vertex_id(column: str) -> Column:
    """Return a 64-bit vertex id, for datasets where 32-bit ids would collide too often."""
    return expr(f"if({column} IS NULL, NULL, xxhash64({column}))")
