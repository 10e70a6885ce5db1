"""Write papers as small files, each a complete JSON array that a task can read independently."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, transform, when

from citeweave.functions.codecs import to_json_record, to_single_line
from citeweave.schema import json_key
from citeweave.sinks.task_files import PartFormat, write_parts
from citeweave.storage.files import published_folder

RECORDS_PER_FILE = 10_000

# Also roll over to a new file at this size, to bound writer and reader memory usage.
BYTES_PER_FILE = 4 << 20


def write_record_files(
    records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> str:
    """Write the JSON strings in the `record` column to JSON array files, without a shuffle.

    Overwrites and returns the output directory. It has a Hive-style partition name and each array
    is on a single line, so `spark.read.json(path)` returns every record exactly once.
    """
    if records_per_file < 1:
        raise ValueError("records_per_file must be at least 1")
    folder = f"{path}/format=json"
    part_format = PartFormat("[", ",", "]\n", BYTES_PER_FILE, records_per_file)
    with published_folder(records.sparkSession, folder) as staging:
        lines = records.select(concat(lit(","), to_single_line("record")))
        write_parts(lines, staging.path, ".json", part_format)
    return folder


def write_paper_files(
    papers: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> str:
    """Serialize all rows and columns of a paper table and write them with `write_record_files`.

    JSON does not support NaN or infinity, so non-finite field-of-study weights are written as null.
    """

    def nullify_non_finite_weight(field: Column) -> Column:
        return field.withField("w", when(F.abs(field["w"]) < math.inf, field["w"]))

    papers = papers.withColumn("fos", transform("fos", nullify_non_finite_weight))
    record = to_json_record(
        *(col(column).alias(json_key(column)) for column in papers.columns)
    )
    return write_record_files(
        papers.select(record.alias("record")), path, records_per_file
    )
