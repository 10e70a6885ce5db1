"""Labels for training classifiers, as rows of (doc_id, label)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from citeweave.llm.columns import document_id
from citeweave.operators.ranking import uniform_sample
from citeweave.storage.scratch import write_snapshot


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one binary label per id, dropping rows with nulls and resolving conflicts to 1."""
    valid_labels = labels.select(
        document_id(), expr("int(int(label) > 0) AS label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(expr("max(label) AS label"))


def with_sampled_labels(df: DataFrame, labels: DataFrame, max_ids: int) -> DataFrame:
    """Join `df` to a uniform sample of at most `max_ids` cleaned labels.

    The sample is broadcast to avoid shuffling `df`.
    """
    sample = uniform_sample(write_snapshot(labels), max_ids, seed=0)
    return df.join(broadcast(sample), "doc_id")
