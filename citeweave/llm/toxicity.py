"""Toxicity filtering using a convolutional classifier with per-language thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from citeweave.llm.arrays import make_text_udf
from citeweave.llm.columns import document_id, unwrap_rows, valid_utf8_text, wrap_rows
from citeweave.llm.convnet import ConvNet, TrainingConfig
from citeweave.llm.labels import clean_labels, with_sampled_labels
from citeweave.operators.joins import skew_join
from citeweave.storage.scratch import materialize, write_snapshot

THRESHOLD_GRID = tuple(step / 20 for step in range(1, 20))
# Penalty per unit of distance from the base threshold, so languages with few labels stay near it.
THRESHOLD_INERTIA = 2.0


def _language_column(docs: DataFrame) -> Column:
    return (
        (col("lang") if "lang" in docs.columns else lit(None))
        .cast("string")
        .alias("lang")
    )


def _score(weights: Broadcast) -> Column:
    score_udf = make_text_udf(
        lambda texts: pa.array(ConvNet(*weights.value).predict(texts)), "double"
    )
    return score_udf(valid_utf8_text()).alias("score")


def calibrate_thresholds(examples: DataFrame, base_threshold: float) -> DataFrame:
    """Select the minimum-cost threshold for each language, using all (lang, score, label) rows.

    A false positive costs `base_threshold` and a false negative costs `1 - base_threshold`, so
    `base_threshold` is optimal when scores are calibrated probabilities. Returns (lang, threshold).
    """

    def evaluate_threshold(threshold: float) -> Column:
        is_rejected = col("score") >= threshold
        label = col("label")
        error_cost = F.sum(
            when(is_rejected, base_threshold * (1 - label)).otherwise(
                (1 - base_threshold) * label
            )
        )
        cost = error_cost + THRESHOLD_INERTIA * abs(threshold - base_threshold)
        return struct(cost.alias("cost"), lit(threshold).alias("threshold"))

    best_threshold = least(*map(evaluate_threshold, {base_threshold, *THRESHOLD_GRID}))[
        "threshold"
    ]
    return (
        examples.filter("lang IS NOT NULL")
        .groupBy("lang")
        .agg(best_threshold.alias("threshold"))
    )


@dataclass(frozen=True)
class ToxicityFilter:
    """A trained network with a (lang, threshold) row for each language that had labels."""

    weights: Broadcast
    thresholds: DataFrame
    base_threshold: float

    @property
    def network(self) -> ConvNet:
        """The trained network. Its weights are broadcast once for calibration and all scoring."""
        return ConvNet(*self.weights.value)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the `threshold` for the row's `lang`, and a `rejected` flag.

        The score is the probability of label 1, based only on the full text. Null texts are scored
        as empty. Rows scoring at or above the threshold are rejected. A null, unknown or missing
        `lang` falls back to the base threshold. All rows are preserved, including duplicates, as
        are all columns that don't share a name with an added one. Empty input gives empty output.
        """
        scored = wrap_rows(docs, _language_column(docs), _score(self.weights))
        score = col("score")
        threshold = coalesce("threshold", lit(self.base_threshold))
        return unwrap_rows(
            skew_join(scored, self.thresholds, "lang", "left"),
            score=score,
            threshold=threshold,
            rejected=score >= threshold,
        )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray, DataFrame]:
    """Sample distinct full texts and their labels in hash order, up to `max_rows` and `max_bytes`.

    Also returns (doc_id, lot) for the source rows, where `lot` is the hash of the text.
    """
    labelled = with_sampled_labels(
        docs.select(document_id(), valid_utf8_text()), labels, max_rows
    )
    deduplicated = labelled.groupBy("text").agg(
        expr("max(label) AS label"), expr("collect_set(doc_id) AS ids")
    )
    snapshot = write_snapshot(
        deduplicated.selectExpr(
            "*", "xxhash64(text) AS lot", "octet_length(text) AS size"
        )
    )
    candidates = snapshot.rows.filter(col("size") <= max_bytes)
    sizes = candidates.select("lot", "size").orderBy("lot").limit(max_rows).toArrow()
    sampled_hashes = sizes["lot"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    is_sampled = (
        col("lot") <= int(sampled_hashes[-1]) if len(sampled_hashes) else lit(False)
    )
    sampled_rows = candidates.filter(is_sampled)
    training_keys = materialize(
        sampled_rows.selectExpr("explode(ids) AS doc_id", "lot")
    )
    sample = sampled_rows.drop("ids").orderBy("lot").toArrow()
    snapshot.discard()
    # Unlike Arrow's default allocator, the system one releases memory as soon as training ends.
    chunks = sample["text"].chunks or [pa.array([], pa.string())]
    texts = pa.concat_arrays(chunks, pa.system_memory_pool())
    return texts, sample["label"].to_numpy().copy(), training_keys


def fit_toxicity_filter(
    docs: DataFrame,
    labels: DataFrame,
    base_threshold: float = 0.3,
    max_rows: int = 12_000,
    max_bytes: int = 32 << 20,
    calibration_percent: int = 10,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityFilter:
    """Fit a toxicity filter from (doc_id, label) rows, where label 1 means toxic.

    The network is trained on a uniform sample of at most `max_rows` distinct full texts, totalling
    at most `max_bytes`. All labelled rows outside the sample are used to calibrate the thresholds.
    A random `calibration_percent` of the ids is held out so that small inputs also have calibration
    data. The result is independent of row order and partitioning. Label rows that contain a null or
    have no matching document are ignored; if none remain, every score is 0.5.
    """
    labels = materialize(clean_labels(labels))
    is_holdout = pmod(xxhash64("doc_id", lit("calibration")), 100) < calibration_percent
    *sample, training_keys = _sample_training_data(
        docs, labels.filter(~is_holdout), max_rows, max_bytes
    )
    weights = docs.sparkSession.sparkContext.broadcast(tuple(training.fit(*sample)))
    del sample

    # Score before joining to avoid shuffling the texts.
    text_hash = xxhash64(valid_utf8_text()).alias("lot")
    scored = docs.select(
        document_id(), text_hash, _language_column(docs), _score(weights)
    )
    examples = skew_join(
        skew_join(scored, labels, "doc_id"),
        training_keys,
        ["doc_id", "lot"],
        "left_anti",
    )
    thresholds = materialize(calibrate_thresholds(examples, base_threshold))
    return ToxicityFilter(weights, thresholds, base_threshold)
