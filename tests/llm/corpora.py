"""Small corpora for tests. All texts are synthetic."""

import os
import random
import string
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

# Names that operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "threshold",
    "rejected",
    "leaks",
    "row",
    "doc",
    "label",
    "count",
    "kept",
    "node",
    "start",
    "ids",
    "n_removed_chunks",
    "kept_bytes",
    "host",
    "aside_2",
    "odd.name",
)


def random_text(n_words: int, seed: int | str) -> str:
    """Generate a text of random words, nearly all of them unique."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase + "éü", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def replace_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words with new ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty, blank, unusual and long texts, and duplicate rows and IDs."""
    long_text = "\n".join(random_text(30, f"long {line}") for line in range(3000))
    return [
        (-5, None),
        (9001, ""),
        (9002, " \n\t\r\n\x0b\x0c"),
        (9003, "Ünï 😀 漢字  \x00 it's  <|endoftext|> A  \n\n  b "),
        (None, random_text(90, "no id")),
        (None, None),
        (9004, random_text(90, "twice")),
        (9004, random_text(90, "twice")),
        (9004, random_text(90, "same id")),
        (1 << 40, long_text),
    ]


def corpus(spark: SparkSession, rows: list[tuple], extra_schema: str = "") -> DataFrame:
    """Create a DataFrame of (doc_id, text) plus any extra columns, in at most two partitions."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return spark.createDataFrame(rows, schema).coalesce(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each conflicting name, using a map type that cannot be sorted or grouped."""
    return docs.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Return the path to a public tokenizer file."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    texts: list[str | None], name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    """Return the token IDs from encoding each full text directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
