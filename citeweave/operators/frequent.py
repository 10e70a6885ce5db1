"""Find the frequent values (heavy hitters) of a column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from citeweave.storage.scratch import write_snapshot

# Hash buckets per potentially frequent value, set high enough to keep false positives rare.
BUCKETS_PER_CANDIDATE = 64


def count_frequent_values(values: DataFrame, one_in: int) -> DataFrame:
    """Count the values that occur in at least 1 / `one_in` of a column's rows.

    The first pass counts hash buckets, which bounds each task's shuffle output. The second counts
    only the values in frequent buckets (Fang et al., "Computing iceberg queries efficiently",
    1998). The long tail is never shuffled, and the counts are exact. Returns (value, count,
    n_total).
    """
    bucketed = values.toDF("value").selectExpr(
        "value", f"pmod(xxhash64(value), {BUCKETS_PER_CANDIDATE * one_in}) AS bucket"
    )
    bucket_counts = write_snapshot(
        bucketed.groupBy("bucket").agg(expr("count(1) AS size")),
        n_total="coalesce(sum(size), 0)",
    )
    n_total = bucket_counts.figures["n_total"]
    # Safe to broadcast: at most `one_in` buckets can reach the threshold.
    frequent_buckets = broadcast(
        bucket_counts.rows.filter(f"size * {one_in} >= {n_total}")
    )
    counts = (
        bucketed.join(frequent_buckets, "bucket", "left_semi").groupBy("value").count()
    )
    return counts.filter(f"count * {one_in} >= {n_total}").selectExpr(
        "*", f"{n_total}L AS n_total"
    )
