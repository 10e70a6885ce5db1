"""Tests for tokenization, sequence packing and token record storage."""

import itertools
import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from citeweave.llm import tokenizing
from citeweave.llm.packing import (
    find_best_fill,
    pack_sequences,
    explode_sequence_pieces,
)
from citeweave.llm.token_records import write_token_records
from citeweave.llm.tokenizing import Encoder
from tests.llm.corpora import (
    corpus,
    edge_case_rows,
    reference_token_ids,
    get_executed_plan,
    random_text,
    tokenizer_file,
    with_conflicting_columns,
)


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 50_000)
    fragments = [
        "",
        " ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        " ",
        " ",
        "\u3000",
        "a",
        "é",
        "'s",
        "1",
    ]
    fragments += ["😀", "<|endoftext|>"]
    texts = ["".join(parts) for parts in itertools.product(fragments, repeat=4)] + [
        random_text(5000, 0)
    ]
    encoder = Encoder(Path(tokenizer_file(name)).read_text())
    batches = (pa.array(batch) for batch in itertools.batched(texts, 5000))
    actual_ids = [
        unpack_token_ids(ids) for batch in batches for ids in encoder.encode(batch)
    ]
    assert actual_ids == reference_token_ids(texts, name)


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.integers(1, 39), min_size=1, max_size=10))
def test_best_fill_minimizes_slack(lengths):
    *other_lengths, longest = sorted(lengths)
    subsets = (
        subset
        for n in range(len(lengths))
        for subset in itertools.combinations(other_lengths, n)
    )
    totals = (longest + sum(subset) for subset in subsets)
    fill = find_best_fill(Counter(lengths), 40)
    assert fill <= Counter(lengths) and longest in fill
    assert sum(fill.elements()) == max(total for total in totals if total <= 40)


def test_best_fill_outperforms_greedy_packing():
    assert find_best_fill(Counter([10, 8, 3, 3, 3]), 19) == Counter([10, 3, 3, 3])


def test_every_token_is_packed_once_with_little_padding(spark):
    rows = [(n, random_text(n * 37 % 500, n)) for n in range(400)] + edge_case_rows()
    packed_df = pack_sequences(
        with_conflicting_columns(corpus(spark, rows)), pool_size=150
    )
    sequences = packed_df.collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        end_offsets = list(
            itertools.accumulate(piece.length for piece in sequence.pieces)
        )
        assert [piece.offset for piece in sequence.pieces] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] == sequence.n_tokens <= 1024 and not any(
            unpack_token_ids(sequence.ids)[sequence.n_tokens :]
        )
    assert sum(sequence.n_tokens for sequence in sequences) > 0.99 * 1024 * len(
        sequences
    )

    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in explode_sequence_pieces(packed_df).collect()
        for position, token in enumerate(unpack_token_ids(piece.ids), piece.start)
    )
    assert packed_tokens == Counter(
        (doc_id, len(ids) + 1, position, token)
        for (doc_id, _), ids in zip(
            rows, reference_token_ids([text for _, text in rows])
        )
        for position, token in enumerate([*ids, 0])
    )
    assert "Exchange" not in get_executed_plan(packed_df)


@pytest.mark.parametrize("max_slack, sizes", [(0, [10] * 3), (10, [6] * 5)])
def test_documents_are_split_when_slack_exceeds_limit(spark, max_slack, sizes):
    docs_df = corpus(spark, [(n, "a b c d e") for n in range(5)]).coalesce(1)
    sequences = pack_sequences(docs_df, capacity=10, max_slack=max_slack).collect()
    assert [sequence.n_tokens for sequence in sequences] == sizes
    assert {len(unpack_token_ids(sequence.ids)) for sequence in sequences} == {10}


def test_power_of_two_length_is_not_padded_and_empty_input_returns_no_sequences(spark):
    (sequence,) = pack_sequences(corpus(spark, [(1, "a b c")])).collect()
    assert len(unpack_token_ids(sequence.ids)) == sequence.n_tokens == 4
    assert pack_sequences(corpus(spark, [])).count() == 0


def test_frames_match_binary_format_and_corruption_is_detected(spark, tmp_path):
    def compute_masked_crc(data: bytes) -> bytes:
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    docs_df = corpus(spark, [(7, "hello world")])
    store = write_token_records(docs_df, str(tmp_path))
    (record_file,) = (tmp_path / "records").iterdir()
    payload = struct.pack(
        "<qBB3H", 7, 1, 2, *reference_token_ids(["hello world"])[0], 0
    )
    length_prefix = struct.pack("<Q", len(payload))
    frame = (
        length_prefix
        + compute_masked_crc(length_prefix)
        + payload
        + compute_masked_crc(payload)
    )
    assert record_file.read_bytes() == frame
    with pytest.raises(FileExistsError):
        write_token_records(docs_df, str(tmp_path))

    # Simulate corruption with a modified token and a truncated frame.
    for corrupted_frame in (frame[:-6] + b"\xff" + frame[-5:], frame[:-1]):
        record_file.write_bytes(corrupted_frame)
        with pytest.raises(PythonException, match="checksum"):
            store.read().collect()


def test_large_ids_and_empty_tables_can_be_stored(spark, tmp_path):
    large_id_store = write_token_records(
        corpus(spark, [(1, "")]), str(tmp_path / "wide"), end_id=70_000
    )
    assert unpack_token_ids(large_id_store.read().first().ids) == [70_000]
    empty_store = write_token_records(corpus(spark, []), str(tmp_path / "empty"))
    assert empty_store.read().count() == empty_store.read_shuffled(0).count() == 0


def test_invalid_utf8_is_tokenized_as_replacement_characters(spark):
    # The text intentionally contains an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    (piece,) = explode_sequence_pieces(pack_sequences(docs_df)).collect()
    assert unpack_token_ids(piece.ids) == [*reference_token_ids(["a\ufffdb"])[0], 0]
