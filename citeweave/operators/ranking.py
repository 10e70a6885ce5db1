"""Ranks, row numbers and running totals that never sort a whole table in one task."""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, monotonically_increasing_id, xxhash64

from citeweave.storage.scratch import Snapshot, write_snapshot

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """Rows numbered from 0 to `count` - 1."""

    rows: DataFrame
    count: int


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> NumberedRows:
    """Assign consecutive row numbers from 0 in the given order. An empty order needs no shuffle.

    Each partition numbers its own rows, offset by the total size of the preceding partitions. Only
    the per-partition row counts are collected to the driver.
    """
    if order_by:
        rows = rows.orderBy(*order_by)
    snapshot = write_snapshot(
        rows.withColumn(output_col, monotonically_increasing_id()),
        last=f"max({output_col})",
    )
    ordered = snapshot.rows
    if snapshot.figures["last"] in (None, snapshot.count - 1):
        return NumberedRows(ordered, snapshot.count)

    partition_id = f"int(shiftright({output_col}, {_ROW_BITS}))"
    sizes = dict(ordered.groupBy(expr(partition_id)).count().collect())
    offsets = itertools.accumulate(
        (sizes.get(index, 0) for index in range(max(sizes))), initial=0
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    row_number = expr(f"{offset_expr} + ({output_col} & {(1 << _ROW_BITS) - 1})")
    return NumberedRows(ordered.withColumn(output_col, row_number), snapshot.count)


def top_k_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `place`.

    For `k` up to 1,000 Spark applies the limit in every task before the shuffle, so even a large
    group shuffles only `k` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return (
        rows.withColumn("place", rank)
        .filter(f"place <= {k}")
        .withColumn("place", expr("bigint(place)"))
    )


def top_k_rows(rows: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows, ranked from 1 in `place`. The window processes only `k` rows."""
    top_rows = rows.orderBy(*order_by).limit(k)
    return top_rows.withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by)).cast("long")
    )


def uniform_sample(table: Snapshot, size: int, seed: int) -> DataFrame:
    """Materialize the `size` distinct rows with the lowest hashes, independent of row order.

    Only rows below a hash threshold are ranked, so tasks do not each send `size` rows. The
    threshold is expected to select twice the required rows, and is raised if it selects too few.
    """
    row_hash = xxhash64(*table.rows.columns, lit(seed))
    fraction = 2 * size / max(table.count, 1)
    while True:
        candidates = table.rows.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        sample = write_snapshot(
            candidates.orderBy(row_hash, *candidates.columns).limit(size)
        )
        if sample.count == min(size, table.count):
            return sample.rows
        fraction *= 4


def add_reverse_cumulative_sums(
    histogram: DataFrame, key: str, **sums: str
) -> DataFrame:
    """Add the named cumulative sums to a histogram, accumulating in descending key order.

    The keys must be distinct counts, such as degrees or sizes. As `k` distinct counts sum to at
    least `k (k - 1) / 2`, even a total of 10^12 produces fewer than 1.5 million rows.
    """
    window = Window.orderBy(desc(key)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return histogram.withColumns(
        {name: F.sum(expr(sql)).over(window) for name, sql in sums.items()}
    )
