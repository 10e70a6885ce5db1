"""Tests that streaming jobs produce the same tables regardless of batching or restarts."""

import json
import os
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from citeweave.cli import main
from citeweave.plans import streams
from citeweave.storage.files import FileSystem
from citeweave.storage.tables import TableSet
from citeweave.streaming.daily_top import LATE_CHANGES
from citeweave.streaming.latest_papers import QUARANTINE
from tests.comparing import to_multiset, run_sql, get_reference_sql
from tests.datasets import change, make_paper, read_rows, write_data_dir

JOBS = [
    streams.stream_paper_files,
    streams.stream_latest_papers,
    streams.stream_daily_top_cited,
    streams.stream_resolved_citations,
    streams.stream_degree_filter,
    streams.stream_components,
]


@pytest.fixture(scope="module")
def churn(awkward_dir, tmp_path_factory) -> str:
    """Write an out-of-order change feed that updates, deletes and reinserts a few papers."""
    rng = random.Random(9)
    ids = [None, *(f"p{n}" for n in range(45))]
    changes = [
        change(
            change_id,
            rng.choice(ids[:40]),
            rng.choices(ids, k=rng.choice([0, 1, 1, 6])),
            hour=rng.randrange(48),
            delay=timedelta(seconds=rng.uniform(0, 200_000)),
            op=rng.choice(["upsert"] * 3 + ["delete"]),
        )
        for change_id in range(120)
    ]
    tables = {
        "papers": [make_paper("p1"), make_paper("p44")],
        "dump_files": read_rows(awkward_dir, "dump_files"),
    }
    return write_data_dir(
        awkward_dir,
        tmp_path_factory.mktemp("churn"),
        paper_changes=changes + changes[:30],
        **tables,
    )


@pytest.mark.parametrize("job", JOBS)
def test_processes_files_added_between_runs(spark, churn, tmp_path, job):
    def write_input_files(file_index: int) -> None:
        for name in ("papers", "dump_files", "paper_changes"):
            table = pq.read_table(f"{churn}/{name}.parquet")
            table_dir = tmp_path / f"{name}.parquet"
            row_indices = (
                range(file_index, len(table), 4)
                if name != "papers"
                else range(len(table))
            )
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                table.take(list(row_indices)), table_dir / f"{file_index}.parquet"
            )

    for file_indices in ([0], [1], [2, 3]):
        for file_index in file_indices:
            write_input_files(file_index)
        result_df = job(spark, str(tmp_path), f"{tmp_path}/out", n_batches=1)
    assert to_multiset(result_df) == to_multiset(
        run_sql(churn, get_reference_sql(job))[1]
    )


@pytest.mark.parametrize("job", JOBS)
def test_recovers_from_failures_before_and_after_commit(
    spark, churn, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("citeweave.storage.tables.MAX_APPENDS", 2)
    original_write = FileSystem.write
    failure_points = ["after", "before"]

    def flaky_write(fs, path, parts, replace):
        failure_point = (
            failure_points.pop()
            if failure_points and json.loads(parts[0])["batch"] == 1
            else None
        )
        if failure_point != "before":
            original_write(fs, path, parts, replace)
        if failure_point:
            raise OSError("made-up failure")

    monkeypatch.setattr(FileSystem, "write", flaky_write)
    for last_batch in (0, 1):
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            job(spark, churn, str(tmp_path))
        assert TableSet(spark, str(tmp_path)).last_batch == last_batch
    expected = to_multiset(run_sql(churn, get_reference_sql(job))[1])
    assert expected and to_multiset(job(spark, churn, str(tmp_path))) == expected


@pytest.mark.parametrize(
    "job, table, condition",
    [
        (streams.stream_latest_papers, QUARANTINE, "id IS NULL"),
        (
            streams.stream_daily_top_cited,
            LATE_CHANGES,
            "received_at > changed_at + INTERVAL 24 HOURS",
        ),
    ],
)
def test_side_tables_store_each_rejected_change_once(
    spark, churn, tmp_path, job, table, condition
):
    job(spark, churn, str(tmp_path), n_batches=2)
    expected = to_multiset(
        run_sql(churn, f"SELECT DISTINCT * FROM paper_changes WHERE {condition}")[1]
    )
    assert (
        expected and to_multiset(table.read(TableSet(spark, str(tmp_path)))) == expected
    )


def test_watch_ingests_each_file_exactly_once(spark, tmp_path, configure):
    configure({"spark.sql.streaming.fileSource.log.compactInterval": 2})
    source = tmp_path / "inbox"
    output = str(tmp_path / "tables")
    source.mkdir()
    body = '[{"id": "a", "references": ["b", null]}, {}]'
    (source / "first é+%.json").write_text(body)
    main(["watch", str(source), output])
    (source / "copy.json").write_text(body)
    os.utime(source / "copy.json", (1e9, 1e9))
    (source / "cut.json").write_text(body[:-1])
    (source / "empty é+%.json").touch()
    main(["watch", str(source), output])
    (source / "alone.json").touch()
    main(["watch", str(source), output])

    tables = TableSet(spark, output)
    assert to_multiset(
        (Path(row.file_name).name, *row[1:]) for row in tables.read("ledger").collect()
    ) == to_multiset(
        [
            ("first é+%.json", "loaded", 2, 1, 2),
            ("copy.json", "loaded", 2, 1, 2),
            ("cut.json", "rejected", 0, 0, 0),
            ("empty é+%.json", "rejected", 0, 0, 0),
            ("alone.json", "rejected", 0, 0, 0),
        ]
    )
    assert tables.read("papers").count() == 4
    assert sorted(row.body for row in tables.read("quarantine").collect()) == [
        "",
        "",
        body[:-1],
    ]
