"""Quality classifier using gradient-boosted trees over document-level text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from citeweave.llm.arrays import make_text_udf
from citeweave.llm.boosting import BoostingConfig, TreeEnsemble
from citeweave.llm.columns import document_id, text_or_empty
from citeweave.llm.labels import clean_labels, with_sampled_labels
from citeweave.llm.text_statistics import count_statistics

# Raw counts expose a short low-quality section in a long text, which ratios would dilute.
_COUNT_FEATURES = (
    "n_words",
    "n_lines",
    "n_dup_lines",
    "n_symbols",
    "n_exclaims",
    "n_stutters",
)
# Maps each ratio's denominator to its numerators.
_RATIO_FEATURES = {
    "word_chars": (
        "n_symbols",
        "n_upper",
        "n_digits",
        "n_stops",
        "n_exclaims",
        "n_wide_chars",
    ),
    "n_words": (
        "word_chars",
        "n_short_words",
        "n_long_words",
        "n_reused_words",
        "n_stutters",
        "n_repeat_words",
        "n_lines",
    ),
    "n_lines": ("n_dup_lines",),
}
N_FEATURES = len(_COUNT_FEATURES) + sum(map(len, _RATIO_FEATURES.values()))


def extract_document_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text."""
    counts = count_statistics(texts)
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for denominator, numerators in _RATIO_FEATURES.items()
        for numerator in numerators
    ]
    return np.column_stack([*(counts[name] for name in _COUNT_FEATURES), *ratios])


def _feature_lists(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1) * N_FEATURES
    return pa.ListArray.from_arrays(offsets, extract_document_features(texts).ravel())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Train on a uniform sample of at most `max_rows` documents labelled by (doc_id, label) rows.

    The model does not depend on row order or partitioning. Duplicate rows count once. Label rows
    with a null field or no matching document are ignored; if none remain, every score is 0.5.
    """
    texts = docs.select(document_id(), text_or_empty())
    features = make_text_udf(_feature_lists, "array<double>")(col("text"))
    sample = (
        with_sampled_labels(texts, clean_labels(labels), max_rows)
        .select("doc_id", "label", features.alias("features"))
        .distinct()
        .orderBy(xxhash64("doc_id", "features"))
        .limit(max_rows)
        .toArrow()
    )
    feature_matrix = (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    return config.fit(feature_matrix, sample["label"].to_numpy())


def score_quality(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add `score`, the probability of label 1 based only on the full text. Requires no shuffle.

    Null text is scored as empty, and identical texts get identical scores. All rows and columns
    are preserved, except that an existing `score` is overwritten. Empty input produces empty output.
    """
    score_udf = make_text_udf(
        lambda texts: pa.array(model.predict(extract_document_features(texts))),
        "double",
    )
    return docs.withColumn("score", score_udf(text_or_empty()))
