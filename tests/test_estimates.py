"""Tests that compare approximate results with exact values."""

import json
import random
from collections import Counter

import pytest

from citeweave.plans import estimates, estimates_sql, structure_sql
from tests import brute_force
from tests.comparing import to_multiset, run_sql
from tests.datasets import read_rows, write_data_dir


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize(
    "job, sql",
    [
        pytest.param(
            estimates.approx_yearly_counts,
            estimates_sql.EXACT_YEARLY_COUNTS,
            id="years",
        ),
        pytest.param(
            estimates.approx_venue_reach, estimates_sql.EXACT_VENUE_REACH, id="venues"
        ),
    ],
)
def test_distinct_counts_are_within_five_percent(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    actual = sorted(job(spark, data_dir).collect())
    expected = sorted(run_sql(data_dir, sql)[1])
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [n for row in actual for n in row[2:]] == pytest.approx(
        [n for row in expected for n in row[2:]], rel=0.05
    )


def test_degree_quantiles_are_within_rank_tolerance(spark, sample_dir):
    degrees = [
        row[0]
        for row in run_sql(sample_dir, structure_sql.DEGREE_THRESHOLD_SWEEP)[1]
        for _ in range(row[1])
    ]
    rows = estimates.approx_degree_quantiles(spark, sample_dir).collect()
    assert [row.per_mille for row in rows] == [250, 500, 750, 900, 990, 999]
    for row in rows:
        assert row.n_vertices == len(degrees)
        assert sum(degree < row.degree for degree in degrees) <= (
            row.per_mille + 1
        ) / 1000 * len(degrees)
        assert sum(degree <= row.degree for degree in degrees) >= (
            row.per_mille - 1
        ) / 1000 * len(degrees)


def test_sample_is_uniform_exported_and_independent_of_row_order(
    spark, sample_dir, tmp_path
):
    rows = read_rows(sample_dir, "papers")
    _, edges = brute_force.extract_citation_graph(rows)
    sampled_rows = estimates.sample_graph_for_viewer(
        spark, sample_dir, str(tmp_path)
    ).collect()
    sample = {row[:2] for row in sampled_rows}
    assert (
        len(sampled_rows) == len(sample) == 5000
        and sample <= edges
        and {row.n_total for row in sampled_rows} == {len(edges)}
    )
    for hub, in_degree in Counter(dst for _, dst in edges).most_common(3):
        assert sum(dst == hub for _, dst in sample) / 5000 == pytest.approx(
            in_degree / len(edges), abs=0.01
        )

    assert to_multiset(
        json.loads((tmp_path / "sample_edges.json").read_bytes())
    ) == to_multiset(sample)
    nodes = json.loads((tmp_path / "sample_vertices.json").read_bytes())
    assert sorted(node["id"] for node in nodes) == sorted(
        {endpoint for edge in sample for endpoint in edge}
    )

    shuffled_dir = write_data_dir(
        sample_dir,
        tmp_path / "shuffled",
        papers=random.Random(6).sample(rows, len(rows)),
    )
    assert to_multiset(
        estimates.sample_graph_for_viewer(spark, shuffled_dir)
    ) == to_multiset(sampled_rows)
