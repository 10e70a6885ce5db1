"""Readers for input tables in the data directory and for graphs written by earlier jobs."""

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators.graph import Graph
from citeweave.storage.tables import TableSet


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which is either a Parquet file or a directory of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_graph_tables(spark: SparkSession, folder: str) -> Graph:
    """Read a graph from the `vertices` and `edges` tables in a folder."""
    tables = TableSet(spark, folder)
    if "vertices" not in tables or "edges" not in tables:
        raise FileNotFoundError(f"{folder} holds no stored graph")
    return Graph(tables.read("vertices"), tables.read("edges"), has_stored_edges=True)
