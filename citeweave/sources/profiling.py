"""Field profiling for deliveries with no predefined schema.

Spark's schema inference merges a field's types without counting them, and collects all field names
in one schema, which does not scale to inverted indexes keyed by word. Instead, records are parsed
as variants and flattened level by level, so that paths become rows that can be aggregated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_replace, try_validate_utf8, when

from citeweave.functions.codecs import with_parsed_variants
from citeweave.storage.scratch import materialize, read_snapshots, write_snapshot

# Nesting levels flattened per scan. Deeper values are materialized and handled by the next scan.
LEVELS_PER_SCAN = 4

# Captures a string, or the first 18 digits of a longer integer. A variant would store such an
# integer as a fractional type. Only the type matters here, so the remaining digits are truncated.
_STRING_OR_LONG_NUMBER = r'("(?:[^"\\]++|\\.)*+")|([0-9]{18})[0-9]++'

_JSON_TYPE_SQL = """
    CASE WHEN json_type IS NOT NULL THEN json_type
         WHEN members IS NOT NULL THEN 'object'
         WHEN elements IS NOT NULL THEN 'array'
         ELSE coalesce(
             map('STRING', 'string', 'BIGINT', 'long', 'BOOLEAN', 'boolean', 'VOID', 'null')
                 [coalesce(schema_of_variant(value), 'VOID')],
             'double')
    END
"""


def _explode_level(values_df: DataFrame) -> DataFrame:
    """Flatten one nesting level of the (path, json_type, value) rows whose type is still null.

    Each such row gets its type set and its value cleared, plus an untyped row per member or element.
    """
    return (
        values_df.selectExpr(
            "*",
            "try_variant_get(value, '$', 'map<string, variant>') AS members",
            "try_variant_get(value, '$', 'array<variant>') AS elements",
        )
        .selectExpr(
            "path",
            f"{_JSON_TYPE_SQL} AS json_type",
            "array_prepend(coalesce(map_keys(members), array()), NULL) AS key",
            "array_prepend(coalesce(map_values(members), elements), NULL) AS value",
        )
        .selectExpr(
            "path",
            "json_type",
            "posexplode_outer(arrays_zip(key, value)) AS (at, child)",
        )
        .selectExpr(
            "if(at > 0, path || coalesce('.' || child.key, '[]'), path) AS path",
            "if(at > 0, NULL, json_type) AS json_type",
            "child.value",
        )
    )


def _count_types(values_df: DataFrame) -> DataFrame:
    """Count values by path and type at any depth, without materializing the typed rows."""
    count_snapshots = []
    while True:
        for _ in range(LEVELS_PER_SCAN):
            values_df = _explode_level(values_df)
        counts_df = values_df.groupBy("path", "json_type").count()
        count_snapshots.append(
            write_snapshot(counts_df, n_untyped="count_if(json_type IS NULL)")
        )
        if not count_snapshots[-1].figures["n_untyped"]:
            typed_df = read_snapshots(count_snapshots).filter("json_type IS NOT NULL")
            return typed_df.groupBy("path", "json_type").agg(
                expr("sum(count) AS n_values")
            )
        values_df = materialize(values_df.filter("json_type IS NULL"))


def profile_fields(files_df: DataFrame) -> DataFrame:
    """Count the values in valid files by JSON type and field path, such as `authors[].name`.

    A number is a `long` if it is written without a fraction or exponent. Returns (path, json_type,
    n_values).
    """
    truncated = regexp_replace(
        try_validate_utf8("body"), _STRING_OR_LONG_NUMBER, "$1$2"
    )
    body = col("body")
    bodies_df = files_df.select(
        when(body.rlike("[0-9]{19}"), truncated).otherwise(body).alias("body")
    )
    fields_df = (
        with_parsed_variants(bodies_df, "body", "records")
        .selectExpr("explode_outer(records) AS record")
        .selectExpr("explode(try_variant_get(record, '$', 'map<string, variant>'))")
        .selectExpr("key AS path", "string(NULL) AS json_type", "value")
    )
    return _count_types(fields_df)
