"""Strict JSON parsing, and row serialization to JSON or delimited text."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    lit,
    replace,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

DELIMITER = ";"

# Internal keys used to wrap and parse the input. They are random to avoid collisions with the data.
_PAIR, _SEAL, _CORRUPT = (f"key_{uuid.uuid4().hex}" for _ in range(3))

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT,
}


def _parse_with_sentinel(
    df: DataFrame,
    input_col: str,
    output_col: str,
    data_type: str,
    sentinel: str,
    sentinel_check: str,
) -> DataFrame:
    """Parse JSON wrapped in a two-element array, followed by a `sentinel` of the same `data_type`.

    `from_json` alone ignores trailing content after the first value. The sentinel stays in second
    position only for well-formed input. `sentinel_check` is the SQL predicate that verifies this,
    with `{}` as a placeholder for the second element.
    """
    pair = f"{output_col}.{_PAIR}"
    wrapped = concat(
        lit(f'{{"{_PAIR}":['), try_validate_utf8(input_col), lit(f",{sentinel}]}}")
    )
    schema = f"{_PAIR} array<{data_type}>, {_CORRUPT} string"
    parsed = df.withColumn(output_col, from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
    is_valid = f"{output_col}.{_CORRUPT} IS NULL AND {sentinel_check.format(f'get({pair}, 1)')}"
    return parsed.withColumn(output_col, expr(f"if({is_valid}, {pair}[0], NULL)"))


def with_parsed_json(
    df: DataFrame, input_col: str, output_col: str, fields: str, is_array: bool
) -> DataFrame:
    """Parse `input_col` into `output_col` as a struct of `fields`, or an array of such structs.

    The result is null unless the entire input is exactly one JSON value matching that schema.
    """
    data_type = f"struct<{fields}, {_SEAL} boolean>"
    sentinel = f'{{"{_SEAL}":true}}'
    accessor = "{}"
    if is_array:
        data_type = f"array<{data_type}>"
        sentinel = f"[{sentinel}]"
        accessor = "get({}, 0)"
    return _parse_with_sentinel(
        df, input_col, output_col, data_type, sentinel, f"{accessor}.{_SEAL}"
    )


def with_parsed_variants(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Like `with_parsed_json`, but parse an array of arbitrary values as `array<variant>`."""
    sentinel_check = f"string(get({{}}, 0)) = '{_SEAL}'"
    return _parse_with_sentinel(
        df, input_col, output_col, "array<variant>", f'["{_SEAL}"]', sentinel_check
    )


def to_single_line(json_col: str) -> Column:
    """Replace line breaks with spaces. Safe for valid JSON, where they can only be whitespace."""
    return expr(rf"replace(replace({json_col}, '\n', ' '), '\r', ' ')")


def to_json_record(*columns: Column | str) -> Column:
    """Serialize columns as a compact JSON object, keeping nulls so every record has every key."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def to_delimited_record(*columns: str) -> Column:
    """Join columns with semicolons, quoting only values that would not otherwise round-trip."""

    def encode_field(column: str) -> Column:
        text = col(column).cast("string")
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        needs_quotes = text.rlike(rf'\A\z|\A\s|\s\z|[{DELIMITER}"\r\n]')
        return when(needs_quotes, quoted).otherwise(coalesce(text, lit("")))

    return concat_ws(DELIMITER, *map(encode_field, columns))
