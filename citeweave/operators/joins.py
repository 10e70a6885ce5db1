"""Skew-tolerant joins for data with hot keys, such as highly cited papers."""

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from citeweave.functions.signatures import signature_agg_sql

_SKEW_JOIN_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive execution can always split hot keys across tasks.

    Spark splits a skewed partition only if both inputs are shuffled for this join alone and no
    later step relies on the join's partitioning. An input that was just grouped by the join key
    violates the first condition, and grouping by that key afterwards violates the second. Wrapping
    the keys in the no-op `least(key, NULL)` hides the partitioning from the planner in both cases.
    Spark can still broadcast a small side.
    """
    for setting in _SKEW_JOIN_SETTINGS:
        if left.sparkSession.conf.get(setting).lower() != "true":
            warnings.warn(
                f"{setting} is off, so all the rows of a hot key go to one task"
            )
    keys = [on] if isinstance(on, str) else list(on)
    wrapped_keys = {key: expr(f"least({key}, NULL)") for key in keys}
    return (
        left.withColumns(wrapped_keys)
        .join(right.withColumns(wrapped_keys), keys, how)
        .withColumns(wrapped_keys)
    )


def join_on_endpoint(
    edges: DataFrame, lookup: DataFrame, end: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table, keyed by its first column, to one endpoint of each edge.

    The lookup table's other columns are prefixed with `<end>_`.
    """
    return skew_join(
        edges,
        lookup.toDF(end, *(f"{end}_{column}" for column in lookup.columns[1:])),
        end,
        how,
    )


def with_both_ends(
    edges: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Apply `join_on_endpoint` to both `src` and `dst`."""
    return join_on_endpoint(
        join_on_endpoint(edges, lookup, "src", how), lookup, "dst", how
    )


def with_shorter_end(
    edges: DataFrame, members: DataFrame, shared: str | None = None
) -> DataFrame:
    """Join each edge to `members`, keyed by its first column, on the endpoint with fewer members.

    The other endpoint is returned as `anchor`. Callers that compare the members of both endpoints
    can then aggregate or filter per anchor, avoiding a cross product of a hub's edges and members.

    When looking for members common to both endpoints, pass the member column name as `shared`.
    Edges whose signatures prove the member sets disjoint are then pruned before the join fans out.
    """
    key = members.columns[0]
    groups = members.groupBy(key)
    member_count = expr("count(1) AS count")
    if shared:
        signature = expr(signature_agg_sql(f"hash({shared})", n_words=1))[0].alias(
            "signature"
        )
        edges_with_counts = with_both_ends(edges, groups.agg(member_count, signature))
        edges_with_counts = edges_with_counts.filter(
            "(src_signature & dst_signature) != 0"
        )
    else:
        edges_with_counts = with_both_ends(edges, groups.agg(member_count))
    oriented_edges = edges_with_counts.selectExpr(
        "src",
        "dst",
        f"if(src_count <= dst_count, src, dst) AS {key}",
        "if(src_count <= dst_count, dst, src) AS anchor",
    )
    return skew_join(oriented_edges, members, key).drop(key)


def restrict_edges(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the edges with both endpoints in a single-column DataFrame of ids."""
    return with_both_ends(edges, ids, "left_semi").select(*edges.columns)


def anti_join_large_table(
    df: DataFrame, large_table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose keys are missing from a much larger table.

    A plain anti join would shuffle the large table. Filtering it with a semi join first lets Spark
    scan it without a shuffle whenever `df` is small.
    """
    matched_keys = large_table.select(*keys).join(
        df.select(*keys), list(keys), "left_semi"
    )
    return df.join(matched_keys, list(keys), "left_anti")
