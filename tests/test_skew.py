"""Tests that operators return exact results and distribute work across tasks under key skew."""

import itertools
import random

import pytest
from pyspark.sql.functions import spark_partition_id
from citeweave.operators.frequent import count_frequent_values
from citeweave.operators.joins import skew_join, with_shorter_end
from citeweave.operators.pairs import (
    assign_blocks,
    find_overlapping_pairs,
    pairs_within,
    expand_edges_by_members,
)
from citeweave.operators.ranking import top_k_per_group
from citeweave.plans import structure
from tests.comparing import to_multiset


def get_final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


def make_skewed_df(spark, n_rows: int):
    return spark.range(0, n_rows, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


def test_skew_join_warns_when_aqe_is_disabled(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    with pytest.warns(UserWarning, match="hot key"):
        skew_join(spark.range(1), spark.range(1), "id")


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(make_skewed_df(spark, 300), ["key"], ["value"], 2)
    assert "Partial" in get_final_plan(top_k_df)
    assert top_k_df.filter("key = 0").count() == 2


def test_large_group_pairs_are_distributed_across_partitions(spark):
    groups = {"large": range(60), "small": range(3), "single": range(1)}
    members = spark.createDataFrame(
        [(name, item) for name, items in groups.items() for item in items]
    )
    pairs = (
        pairs_within(members, block_size=8)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert to_multiset(row[:4] for row in pairs) == to_multiset(
        (name, len(items), a, b)
        for name, items in groups.items()
        for a, b in itertools.combinations(items, 2)
    )
    assert len({row.task for row in pairs}) > 4


def test_pairs_without_an_anchor_are_not_generated(spark):
    members = spark.range(50_000).selectExpr("'everyone'", "id")
    assert pairs_within(members, anchors="item < 2").count() == 2 * 49_998 + 1


def test_large_group_edge_expansion_is_distributed_across_partitions(spark):
    members = spark.range(203).selectExpr(
        "if(id < 3, 'short', 'long') AS grp", "id AS item"
    )
    edges = spark.createDataFrame(
        [("a", "short"), ("a", "long"), ("a", "absent")], ["src", "dst"]
    )
    expanded = expand_edges_by_members(
        edges, assign_blocks(members, block_size=8), "dst"
    )
    rows = expanded.select(
        "dst", "dst_item", spark_partition_id().alias("task")
    ).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(members)
    assert len({row.task for row in rows if row.dst == "long"}) > 4


def test_hub_with_many_members_does_not_cause_join_explosion(spark):
    edges = spark.range(1, 1000).selectExpr("0L AS src", "id AS dst")
    members = spark.range(1, 1000).selectExpr(
        "explode(array(0L, id)) AS paper", "id AS author"
    )
    assert with_shorter_end(edges, members).count() == 999


def sets_with_hubs() -> dict[int, set]:
    rng = random.Random(3)
    sets = {
        item: {0, 1, *rng.sample(range(2, 30), rng.randrange(8))} - {rng.randrange(3)}
        for item in range(150)
    }
    return sets | {
        200: set(range(100)),
        201: set(range(40, 45)),
        202: set(range(40, 45)),
        203: set(range(40, 50)),
    }


def make_membership_df(spark, sets):
    return spark.createDataFrame(
        [(item, element) for item, elements in sets.items() for element in elements]
    )


def test_frequent_values_are_exact_at_the_threshold(spark):
    values = spark.range(1000).selectExpr(
        "CASE WHEN id < 100 THEN -1 WHEN id < 199 THEN -2 ELSE id END"
    )
    assert count_frequent_values(values, one_in=10).collect() == [(-1, 100, 1000)]


def test_graph_jobs_prune_columns_and_do_not_broadcast_references(spark, sample_dir):
    plan = get_final_plan(structure.vertex_degrees(spark, sample_dir))
    assert "IsNotNull(id)" in plan and "title" not in plan and "abstract" not in plan
    assert "LeftOuter, BuildRight" in plan
