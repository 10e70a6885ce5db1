"""Load files as (file_name, body) rows, the input format shared by all file readers.

Spark lists zero-byte files but does not scan them. Reports must include them, so these readers
reconcile the file listing with the scanned rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, replace

from citeweave.functions.text import percent_decode

# File streams skip files more than `maxFileAge` older than the newest file (default: one week).
ANY_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _normalize_file_name(uri_col: str) -> Column:
    return percent_decode(replace(uri_col, lit(":///"), lit(":/"))).alias("file_name")


def _list_scan_files(files: DataFrame) -> DataFrame:
    """Return the URIs in the scan's file index as a DataFrame, keeping them in the JVM."""
    spark = files.sparkSession
    scala = spark._jvm.scala
    paths = scala.collection.immutable.ArraySeq.unsafeWrapArray(files._jdf.inputFiles())
    uris = spark._jsc.parallelize(
        scala.jdk.CollectionConverters.SeqHasAsJava(paths).asJava()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris.rdd(), encoder).toDF(), spark
    )


def with_empty_files(files: DataFrame, uris: DataFrame) -> DataFrame:
    """Add an empty-body row for each file in the single-column `uris` missing from `files`."""
    listed = uris.toDF("uri").select(_normalize_file_name("uri"))
    empty = listed.join(files.select("file_name"), "file_name", "left_anti")
    return files.union(
        empty.withColumn("body", lit("").cast(files.schema["body"].dataType))
    )


def read_binary_files(
    spark: SparkSession, path: str, is_nested: bool = False
) -> DataFrame:
    """Read a file, directory or glob as binary content. Each file must be under 2 GB."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=is_nested)
    scanned = files.select(
        _normalize_file_name("_metadata.file_path"), col("content").alias("body")
    )
    return with_empty_files(scanned, _list_scan_files(files))


def read_text_files(
    spark: SparkSession, path: str, is_nested: bool = False
) -> DataFrame:
    """Read files with `read_binary_files` and decode each body as UTF-8."""
    return read_binary_files(spark, path, is_nested).withColumn(
        "body", expr("string(body)")
    )


def watch_text_files(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream files as they arrive in a directory, regardless of age. Empty files are skipped."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.load(
        folder, maxFilesPerTrigger=files_per_batch, maxFileAge=ANY_FILE_AGE
    )
    return files.select(
        _normalize_file_name("_metadata.file_path"),
        col("content").cast("string").alias("body"),
    )
