"""Tests for column expressions."""

import random

from pyspark.sql.functions import array, expr

from citeweave.functions.codecs import (
    to_delimited_record,
    to_json_record,
    with_parsed_json,
)
from citeweave.functions.display import random_position
from citeweave.functions.ids import vertex_id, wide_vertex_id
from citeweave.functions.text import normalize_name, sanitize_title, words
from citeweave.operators.abstracts import abstracts_from_index
from tests.brute_force import string_hash


def evaluate(spark, expression, texts) -> dict:
    return dict(
        spark.createDataFrame([(text,) for text in texts], "text string")
        .select("text", expression)
        .collect()
    )


def test_vertex_id_matches_known_hashes(spark):
    expected = {
        "Aa": 2112,
        "BB": 2112,
        "": 0,
        "é": 233,
        "\U0001f600": 1772899,
        "polygenelubricants": -(2**31),
        None: None,
    }
    assert evaluate(spark, vertex_id("text"), expected) == expected


def test_vertex_id_matches_reference_hash_for_random_strings(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices("0af \n\r\0é数\uffff\U00010000\U0010ffff", k=rng.randrange(80))
        )
        for _ in range(300)
    ]
    assert evaluate(spark, vertex_id("text"), texts) == {
        text: string_hash(text) for text in texts
    }


def test_wide_vertex_id_avoids_32_bit_hash_collision(spark):
    ids = evaluate(spark, wide_vertex_id("text"), ["Aa", "BB", None])
    assert ids["Aa"] != ids["BB"] and ids[None] is None


def test_sanitize_title_keeps_only_ascii_alphanumerics_and_whitespace(spark):
    expected = {
        "Béta; 2": "Bta 2",
        " a\t\x0b\x0c\r\n": " a\t\x0b\x0c\r\n",
        "数\xa0\u2003_": "",
        None: None,
    }
    assert evaluate(spark, sanitize_title("text"), expected) == expected


def test_normalize_name_only_lowercases_and_trims_spaces(spark):
    expected = {"  A  B ": "a  b", "\tÉ": "\té", "  ": None}
    assert evaluate(spark, normalize_name("text"), expected) == expected


def test_tokenization_ignores_case_and_punctuation(spark):
    assert evaluate(spark, words("text"), ["Über-Graph, 2D"]) == {
        "Über-Graph, 2D": ["über", "graph", "2d"]
    }


def test_json_parsing_accepts_only_a_single_valid_array(spark):
    # The malformed inputs are synthetic.
    valid = [
        '[{"n": 1}]',
        ' \r\n[{"n": 1, "other": [{}]}, {}]\n',
        "[]",
        '[{"_seal": "any"}]',
    ]
    invalid = [
        "",
        "null",
        '{"n": 1}',
        '[{"n": 1}',
        '[{"n": 1},]',
        '[{"n": 1}] x',
        "[]]",
        "[],[]",
        "[],[]]}",
        "[1]",
        '[]],"pair":[[]',
        '[]],"x":[[]',
        "[{'n': 1}]",
        '[{"other": NaN}]',
        '[{"n": "one"}]',
        '[{"other": "a\nb"}]',
    ]
    input_df = spark.createDataFrame(
        [(text,) for text in valid + invalid], "text string"
    )
    parsed_df = with_parsed_json(input_df, "text", "items", "n bigint", is_array=True)
    assert {row.text for row in parsed_df.collect() if row["items"] is not None} == set(
        valid
    )


def test_malformed_abstract_indexes_are_skipped(spark):
    indexes = [
        '{"a": [1], "B": [1]}',
        '{"a": null}',
        '{"a": [null]}',
        '{"a": [0.5]}',
        '{"a": ["0"]}',
        '{"a": 0}',
        "[]",
    ]
    rows = [
        (index, f'{{"IndexLength": 2, "InvertedIndex": {index}}}') for index in indexes
    ]
    abstracts = abstracts_from_index(
        spark.createDataFrame(rows, "id string, indexed_abstract string")
    )
    assert abstracts.collect() == [(indexes[0], "B", 1)]


def test_delimited_and_json_record_encoding(spark):
    df = spark.createDataFrame(
        [("plain text", 'a;"b"', "", None, 7)],
        "a string, b string, c string, d string, e int",
    )
    assert df.select(
        to_delimited_record(*df.columns),
        to_json_record("b", "d", array("e").alias("list")),
    ).first() == (
        'plain text;"a;""b""";"";;7',
        '{"b":"a;\\"b\\"","d":null,"list":[7]}',
    )


def test_random_position_is_uniformly_distributed(spark):
    positions = spark.range(-10_000, 10_000).withColumns(random_position("id"))
    cell_counts = dict(
        positions.groupBy(expr("(floor(x / 200), floor(y / 150))")).count().collect()
    )
    assert set(cell_counts) == {
        (column, row) for column in range(4) for row in range(4)
    }
    assert all(1100 < count < 1400 for count in cell_counts.values())
