"""Tests that fan-out steps limit the number and width of the rows they shuffle."""

import random
import re

import pytest
from citeweave.operators import modularity, pairs, updates
from citeweave.plans import authors, collection, contractions
from tests import brute_force
from tests.comparing import to_multiset
from tests.datasets import author, change, make_paper, write_data_dir
from tests.test_skew import make_membership_df


def watch(monkeypatch, module, name: str) -> list:
    """Spy on a module-level function, recording the first argument and result of each call."""
    calls, original = [], getattr(module, name)

    def spy(first_arg, *args, **kwargs):
        calls.append((first_arg, original(first_arg, *args, **kwargs)))
        return calls[-1][1]

    monkeypatch.setattr(module, name, spy)
    return calls


def collect_shuffle_stats(df) -> list[tuple[list[str], int]]:
    """Execute a DataFrame and return the column names and row count written by each shuffle."""

    def walk_plan(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        elif node.nodeName() == "Exchange":
            n_rows = node.metrics().apply("shuffleRecordsWritten").value()
            yield list(node.schema().fieldNames()), n_rows
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def test_modularity_scores_all_levels_from_one_row_per_edge(spark, monkeypatch):
    edges = [(0, 1), (1, 2), (0, 2), (2, 3), (3, 4), (4, 5), (3, 5)]
    levels = {size: {node: node // size for node in range(6)} for size in (1, 2, 3)}
    rows = [(level, *member) for level in levels for member in levels[level].items()]
    join_calls = watch(monkeypatch, modularity, "with_both_ends")
    scores = modularity.compute_modularity_by_level(
        spark.createDataFrame(edges + [edge[::-1] for edge in edges], ["src", "dst"]),
        spark.createDataFrame(rows, ["level", "node", "community"]),
    )
    adjacency = brute_force.build_undirected_adjacency(edges)
    assert dict(scores.collect()) == pytest.approx(
        {level: brute_force.modularity(adjacency, levels[level]) for level in levels}
    )
    assert [joined_df.count() for _, joined_df in join_calls] == [len(edges)]


def test_aggregation_parallelism_scales_with_author_pairs(
    spark, sample_dir, tmp_path, monkeypatch
):
    rows = [
        make_paper(
            paper_id, refs=["b"], authors=[author(f"{paper_id}{n}") for n in range(40)]
        )
        for paper_id in "ab"
    ]
    monkeypatch.setattr(contractions, "ROWS_PER_TASK", 100)
    graph = contractions.author_citation_graph(
        spark, write_data_dir(sample_dir, tmp_path, papers=rows)
    )
    partition_ids = [
        row[0] for row in graph.selectExpr("spark_partition_id()").collect()
    ]
    assert (
        len(partition_ids) == 1600
        and max(map(partition_ids.count, set(partition_ids))) < 150
    )


def test_low_overlap_pairs_are_pruned_before_shuffle(spark, monkeypatch):
    rng = random.Random(9)
    sets = {item: {item % 60, *rng.sample(range(100, 120), 2)} for item in range(900)}
    pair_calls = watch(monkeypatch, pairs, "pairs_within")
    result_df = pairs.find_overlapping_pairs(make_membership_df(spark, sets), 3).select(
        "a", "b"
    )
    assert to_multiset(result_df) == to_multiset(
        (a, b) for b in sets for a in range(b) if sets[a] == sets[b]
    )
    assert pair_calls[0][1].count() < 60 * (15 * 14 // 2) / 10


def test_apply_changes_joins_endpoints_once_per_stored_reference(
    spark, sample_dir, tmp_path, monkeypatch
):
    ring = [make_paper(f"p{n}", refs=[f"p{(n + 1) % 30}"]) for n in range(30)]
    data_dir = write_data_dir(
        sample_dir, tmp_path, papers=ring, paper_changes=[change(1, "p0", ["p2"])]
    )
    join_calls = watch(monkeypatch, updates, "with_both_ends")
    citation_changes = collection.apply_paper_changes(spark, data_dir)
    assert to_multiset(citation_changes) == to_multiset(
        [("p0", "p1", "removed"), ("p0", "p2", "added")]
    )
    assert [edges.count() for edges, _ in join_calls] == [len(ring)]


def test_author_fan_out_is_limited_for_citations_without_shared_authors(
    spark, sample_dir, tmp_path, monkeypatch
):
    rows = [
        make_paper(
            f"p{n}",
            refs=[f"p{(n + 1) % 200}"],
            authors=[author(f"a{n}"), author(f"b{n}")],
        )
        for n in range(200)
    ]
    join_calls = watch(monkeypatch, authors, "with_shorter_end")
    impact = authors.author_impact(
        spark, write_data_dir(sample_dir, tmp_path, papers=rows)
    )
    assert to_multiset(impact.drop("author_id")) == {(1, 1, 0, 1): 400}
    assert join_calls[0][1].count() < 400 / 4
