"""Merge-on-read tables that support upserts and deletes by key without rewriting other rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from citeweave.operators.joins import skew_join
from citeweave.storage.tables import TableSet

# Compact the table after this many updates to limit the versions that readers must resolve.
MAX_VERSION = 15


@dataclass(frozen=True)
class KeyedTable:
    """A table in a `TableSet` whose updates are appended with an increasing `version`.

    Readers see only the latest rows for each key. Updates are periodically compacted into version 0.
    """

    name: str
    keys: tuple[str, ...]

    def read(self, tables: TableSet, marks: DataFrame | None = None) -> DataFrame:
        """Read the current rows. The base data is not shuffled as long as the updates are small.

        `marks` has one row per key, for keys in the last update. Its other columns are added (null
        for other keys) during the latest-version lookup, because a separate join afterwards would
        shuffle the base data again.
        """
        df = tables.read(self.name)
        columns = df.drop("version", "is_deleted").columns
        if tables.n_appends(self.name) or marks is not None:
            latest_versions = (
                df.filter("version > 0")
                .groupBy(*self.keys)
                .agg(expr("max(version) AS newest"))
            )
            if marks is not None:
                latest_versions = latest_versions.join(marks, list(self.keys), "left")
                columns = [*columns, *marks.drop(*self.keys).columns]
            df = skew_join(df, latest_versions, self.keys, "left").filter(
                "version = coalesce(newest, 0) AND NOT is_deleted"
            )
        return df.select(*columns)

    def replace(self, tables: TableSet, df: DataFrame) -> None:
        """Overwrite the table with `df`. Call within a transaction."""
        tables.replace(
            self.name, df.selectExpr("*", "false AS is_deleted", "0 AS version")
        )

    def merge(
        self, tables: TableSet, updates: DataFrame, is_deleted: str = "false"
    ) -> DataFrame:
        """Upsert by key, or delete where `is_deleted` is true. Call within a transaction.

        All existing rows for a key in `updates` are replaced, and missing columns become null.
        Returns the rows as written, including the `is_deleted` column.
        """
        if tables.n_appends(self.name) >= MAX_VERSION:
            self.replace(tables, self.read(tables))
        versioned_updates = updates.selectExpr(
            "*",
            f"{is_deleted} AS is_deleted",
            f"{tables.n_appends(self.name) + 1} AS version",
        )
        return tables.append(
            self.name, versioned_updates.to(tables.read(self.name).schema)
        )
