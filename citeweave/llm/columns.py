"""Column expressions shared by the corpus operators. A corpus has `doc_id` and `text` columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)


def document_id() -> Column:
    """Return `doc_id` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return `text` with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with a replacement character for each invalid UTF-8 sequence."""
    return make_valid_utf8(text_or_empty()).alias("text")


def document_key() -> Column:
    """Build `doc`, a compact composite key that identifies documents despite null or duplicate IDs.

    Rows with the same ID and text get the same key.
    """
    return struct(document_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc"
    )


def wrap_rows(docs_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each row in a `row` struct to avoid name collisions with intermediate columns."""
    return docs_df.select(struct("*").alias("row"), *columns)


def unwrap_rows(wrapped_df: DataFrame, **results: Column) -> DataFrame:
    """Undo `wrap_rows` and add the result columns, replacing existing columns of the same name."""
    new_cols = {name.lower(): column.alias(name) for name, column in results.items()}
    names = wrapped_df.schema["row"].dataType.names
    row_cols = [
        new_cols.pop(name.lower(), col("row")[name].alias(name)) for name in names
    ]
    return wrapped_df.select(*row_cols, *new_cols.values())


def stash_columns(docs_df: DataFrame, *required_cols: str) -> DataFrame:
    """Rename all columns except `doc_id`, `text` and `required_cols` to avoid name collisions."""
    preserved_cols = {"doc_id", "text", *required_cols}
    return docs_df.toDF(
        *(
            name if name in preserved_cols else f"aside_{i}"
            for i, name in enumerate(docs_df.columns)
        )
    )


def restore_columns(result_df: DataFrame, original_cols: list[str]) -> DataFrame:
    """Undo `stash_columns` and drop any columns added since."""
    return result_df.select(*result_df.columns[: len(original_cols)]).toDF(
        *original_cols
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`.

    Spark would otherwise evaluate it again for each element of every array that `body` loops over.
    """
    return transform(array(value), lambda x: body(x))[0]
