"""Aggregates that deterministically select one row per group, regardless of input order."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def min_row(*columns: str) -> Column:
    """Return a group's minimum row as a struct, ordering by `columns` with nulls last."""
    fields = ", ".join(
        f"{column} IS NULL AS {column}_is_null, {column}" for column in columns
    )
    return expr(f"min(struct({fields}))")
