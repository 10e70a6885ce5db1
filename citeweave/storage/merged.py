"""Merge-on-read tables: updates are appended, then combined at read time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from citeweave.storage.tables import Combine, TableSet, keep_all


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table in a `TableSet`, read by applying `combine` to all appended rows.

    Update cost scales with the size of the change, not of the table. `combine` must preserve the
    schema and give the same result on partially combined input, as sums and minimums by key
    do.
    """

    name: str
    schema: str
    combine: Combine = keep_all

    def added_rows(self, tables: TableSet) -> DataFrame:
        """Return the rows as stored, so that callers can filter by key before combining them."""
        if self.name in tables:
            return tables.read(self.name)
        empty_array_sql = f"CAST(array() AS array<struct<{self.schema}>>)"
        return tables.spark.sql(f"SELECT inline({empty_array_sql}) WHERE false")

    def read(self, tables: TableSet) -> DataFrame:
        """Read the table with `combine` applied."""
        return self.combine(self.added_rows(tables))

    def add(self, tables: TableSet, df: DataFrame) -> DataFrame:
        """Append rows with the table's schema within a transaction. Returns the written rows."""
        return tables.append(self.name, df, self.combine)
