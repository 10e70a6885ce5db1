"""Summary metrics for a job run."""

import json
import logging

from pyspark.sql import SparkSession

from citeweave.storage.files import FileSystem

logger = logging.getLogger(__name__)


def write_report(spark: SparkSession, path: str, **metrics) -> None:
    """Log the metrics and write them to a JSON file."""
    text = json.dumps(metrics, ensure_ascii=False, indent=2)
    logger.info("%s\n%s", path, text)
    FileSystem(spark, path).write(path, [text, "\n"])
