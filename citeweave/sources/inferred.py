"""Load JSON records as a table, inferring the schema from all records."""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, create_map, expr, lit

from citeweave.functions.codecs import to_single_line
from citeweave.storage.scratch import scratch_path

# Keys that differ only in case are different fields, so the table must be used with this setting.
CASE_SENSITIVE = {"spark.sql.caseSensitive": "true"}

# Maps Spark type names to the reported JSON type names where they differ. Spark infers decimal for
# integers that exceed 64 bits.
_TYPE_NAMES = {"decimal": "long"}


@dataclass(frozen=True)
class InferredTable:
    """Records parsed with the inferred schema, and their raw JSON strings (`value` column)."""

    rows: DataFrame
    texts: DataFrame

    def field(self, name: str, data_type: str) -> Column:
        """Cast a field to `data_type`; null if it is missing or is a non-array cast to an array."""
        dtype = dict(self.rows.dtypes).get(name)
        is_compatible = dtype and (
            dtype.startswith("array") or not data_type.startswith("array")
        )
        return (col(name) if is_compatible else lit(None)).cast(data_type)

    def fields(self) -> DataFrame:
        """Return (field, field_type, n_values) for each top-level key; nulls are not counted."""
        dtypes = {field.name: field.dataType.typeName() for field in self.rows.schema}
        pairs = (
            (name, _TYPE_NAMES.get(dtype, dtype)) for name, dtype in dtypes.items()
        )
        type_map = create_map(*map(lit, itertools.chain(*pairs))).cast(
            "map<string, string>"
        )
        values = self.texts.selectExpr(
            "explode(from_json(value, 'map<string, string>'))"
        )
        # Schema inference drops keys that contain only empty objects, so use the raw JSON instead.
        fallback_type = expr("if(min(ascii(value)) = ascii('['), 'array', 'struct')")
        return values.groupBy(col("key").alias("field")).agg(
            coalesce(type_map[col("key")], fallback_type).alias("field_type"),
            count("value").alias("n_values"),
        )


def infer_table(records: DataFrame) -> InferredTable:
    """Parse the JSON objects in the `record` column with an inferred schema.

    `CASE_SENSITIVE` must be set both for this call and when using the result. Fields with mixed
    types are read as strings, so no record is rejected.
    """
    spark = records.sparkSession
    temp_path = scratch_path(spark)
    records.select(to_single_line("record")).write.text(temp_path)
    return InferredTable(
        spark.read.json(temp_path, mode="FAILFAST"), spark.read.text(temp_path)
    )
