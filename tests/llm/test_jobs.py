"""Tests for the corpus jobs and the pipeline on sample data."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from citeweave.llm import jobs
from tests.comparing import to_multiset
from tests.datasets import read_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    corpus,
    replace_words,
    edge_case_rows,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)


def table(data_dir, name, *columns) -> list[tuple]:
    return [tuple(map(row.get, columns)) for row in read_rows(data_dir, name)]


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def rows(sample_dir) -> list[tuple[int, str]]:
    return sorted(table(sample_dir, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def ids(rows) -> dict[int, list[int]]:
    return {
        row[0]: [*token_ids, 0]
        for row, token_ids in zip(rows, reference_token_ids([text for _, text in rows]))
    }


def test_packed_pieces(spark, sample_dir, ids):
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for piece in jobs.packed_pieces(spark, sample_dir).orderBy("start").collect():
        token_ids = ids[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        tokens_per_doc[piece.doc_id] += piece.length
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    assert max(
        tokens_per_sequence.values()
    ) == 1024 and tokens_per_sequence.total() > 0.995 * 1024 * len(tokens_per_sequence)


def test_stored_token_records(spark, sample_dir, ids):
    offsets = itertools.accumulate(map(len, ids.values()), initial=0)
    expected = zip(ids, offsets, map(len, ids.values()), map(crc32, ids.values()))
    assert to_multiset(jobs.stored_token_records(spark, sample_dir)) == to_multiset(
        expected
    )


def test_repeated_substrings(spark, sample_dir, rows):
    reference_results = brute_force.remove_duplicate_substrings(
        [text for _, text in rows], 400
    )
    sizes = [(doc_id, len(text.encode())) for doc_id, text in rows]
    shared_passage_flags = brute_force.shares_passage([text for _, text in rows], 51)
    assert to_multiset(jobs.repeated_substrings(spark, sample_dir)) == to_multiset(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            brute_force.sha256(kept_bytes),
            bool(spans),
            shares_passage,
        )
        for (doc_id, size), (spans, kept_bytes), shares_passage in zip(
            sizes, reference_results, shared_passage_flags
        )
    )


def test_repeated_substrings_reports_shared_passages_below_removal_threshold(
    spark, tmp_path
):
    passage = " ".join(f"p{n}" for n in range(51))
    short_passage = " ".join(f"s{n}" for n in range(50))
    rows = [
        (1, f"{random_text(5, 1)} {passage}"),
        (2, f"{random_text(900, 2)} {passage} {random_text(5, 3)}"),
        (3, f"{random_text(5, 4)} {short_passage} {random_text(5, 5)}"),
        (4, f"{short_passage} {random_text(2000, 6)}"),
        (5, None),
    ]
    corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    result_df = jobs.repeated_substrings(spark, str(tmp_path))
    assert to_multiset(
        result_df.select("doc_id", "n_removed", "shares_passage")
    ) == to_multiset((doc_id, 0, doc_id < 3) for doc_id, _ in rows)


def test_repeated_substrings_flags_documents_with_removed_bytes(spark, tmp_path):
    shared_passage = random_text(80, "passage")
    repeated_passage = random_text(80, "refrain")
    short_passage = random_text(40, "short")
    rows_with_repeats = [
        (1, f"{random_text(5, 1)} {shared_passage}"),
        (2, f"{random_text(900, 2)} {shared_passage} {random_text(5, 3)}"),
        (3, f"{repeated_passage} {repeated_passage}"),
        *[(None, random_text(80, "copy"))] * 2,
    ]
    clean_rows = [
        (3, random_text(2000, 4)),
        (4, short_passage),
        (5, short_passage),
        (6, ""),
        (7, None),
    ]
    corpus(spark, rows_with_repeats + clean_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    result_df = jobs.repeated_substrings(spark, str(tmp_path))
    assert to_multiset(
        result_df.select("doc_id", "n_bytes", "has_repeats")
    ) == to_multiset(
        (doc_id, len((text or "").encode()), (doc_id, text) in rows_with_repeats)
        for doc_id, text in rows_with_repeats + clean_rows
    )


def test_near_duplicate_groups(spark, sample_dir, rows):
    expected = brute_force.near_duplicate_groups(rows, 85)
    assert to_multiset(jobs.near_duplicate_groups(spark, sample_dir)) == to_multiset(
        expected
    )


def test_host_rule_verdicts(spark, sample_dir, rows):
    expected_metrics = [
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in rows
    ]
    result_df = jobs.host_rule_verdicts(spark, sample_dir).drop(
        "host", "host_failure_rate"
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, not row[-1]) for row in expected_metrics
    )


def test_secret_spans(spark, sample_dir, rows):
    result_rows = jobs.secret_spans(spark, sample_dir).orderBy("doc_id").collect()
    for row, (doc_id, text) in zip(result_rows, rows, strict=True):
        spans = brute_force.find_pattern_secrets(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[:5] == (
            doc_id,
            *counts,
            brute_force.sha256(",".join(serialized_spans).encode()),
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_benchmark_leaks(spark, sample_dir, rows):
    def extract_ngrams(text):
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(5))))

    benchmark_items = [text for (text,) in table(sample_dir, "benchmark", "text")]
    is_contaminated = dict(
        jobs.benchmark_leaks(spark, sample_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert any(is_contaminated.values())
    for doc_id, text in rows:
        if any(item in text for item in benchmark_items):
            assert is_contaminated[doc_id]
        elif is_contaminated[doc_id]:
            assert any(
                len(extract_ngrams(item) & extract_ngrams(text))
                > len(extract_ngrams(item)) / 4
                for item in benchmark_items
            )


def test_deduplicated_lines_preserves_every_distinct_line(spark, sample_dir, rows):
    result_rows = jobs.deduplicated_lines(spark, sample_dir).collect()
    assert len(result_rows) == len(rows) and any(
        row.n_removed_lines for row in result_rows
    )
    retained_lines = {line for row in result_rows for line in row.text.split("\n")}
    assert retained_lines - {""} == {
        line for _, text in rows for line in text.split("\n")
    } - {""}


@pytest.mark.parametrize(
    "job, label, fold, n_folds",
    [(jobs.toxicity_scores, "toxic", 2, 4), (jobs.quality_scores, "quality", 1, 3)],
)
def test_classifiers_on_held_out_labels(
    spark, sample_dir, rows, job, label, fold, n_folds
):
    predictions = job(spark, sample_dir).collect()
    true_labels = dict(table(sample_dir, "labels", "doc_id", label))
    assert len(predictions) == len(rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % n_folds == fold)
        for row in predictions
    )
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.95
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    def make_multiline_text(seed):
        return "\n".join(
            random_text(12, f"{seed} {line_index}") for line_index in range(30)
        )

    # "Snargle" is a made-up insult.
    toxic_texts = {n: f"{random_text(40, n)} snargle" for n in range(100, 140)}
    clean_texts = {n: random_text(40, n) for n in range(100)} | {
        200: make_multiline_text(0),
        203: random_text(200, "near"),
    }
    injected_texts = {
        201: make_multiline_text(0),
        202: f"{make_multiline_text(1)}\n{make_multiline_text(0)}",
        204: replace_words(clean_texts[203], 2, 0),
        205: f"{random_text(50, 'before')} {random_text(30, 'item')}",
    }
    rows = [*(clean_texts | toxic_texts | injected_texts).items(), *edge_case_rows()]
    rows_with_metadata = [(*row, None, len(row[1] or "")) for row in rows]
    docs_df = with_conflicting_columns(
        corpus(spark, rows_with_metadata, "lang string, n_chars int")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.range(130).selectExpr("id AS doc_id", "int(id >= 100) AS toxic")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(0, random_text(30, "item"))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    pieces_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    remaining_ids = Counter(doc_id for doc_id, _ in rows)
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [list(toxic_texts), [201], [204, 9004], [205]]
    ):
        stage = spark.read.parquet(f"{tmp_path}/out/{stage_name}")
        remaining_ids -= Counter(dropped_ids)
        assert stage.dtypes == docs_df.dtypes
        assert Counter(row.doc_id for row in stage.collect()) == remaining_ids
    final_rows = stage.collect()
    assert all(row.n_chars == len(row.text or "") for row in final_rows)
    assert [
        row.n_chars < 0.7 * len(injected_texts[202])
        for row in final_rows
        if row.doc_id == 202
    ] == [True]
    n_tokens = sum(
        len(token_ids) + 1
        for token_ids in reference_token_ids([row.text for row in final_rows])
    )
    assert pieces_df.groupBy().sum("length").first()[0] == n_tokens

    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df.limit(0), str(tmp_path)).count() == 0
