"""Tests for the toxicity ConvNet and gradient-boosted quality model. Toxic words are synthetic."""

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from citeweave.llm.boosting import BoostingConfig
from citeweave.llm.convnet import ConvNet, TrainingConfig
from citeweave.llm.quality import fit_quality_model, score_quality
from citeweave.llm.toxicity import (
    _sample_training_data,
    calibrate_thresholds,
    fit_toxicity_filter,
)
from tests.comparing import to_multiset
from tests.llm.corpora import (
    corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, label int"
EDGE_CASE_LABELS = [
    (None, 1),
    (9001, None),
    (9004, 0),
    (9004, 0),
    (123_456, 1),
    (-5, 0),
]
SMALL_TRAINING_CONFIG = TrainingConfig(bucket_bits=16)


def make_text(seed: int, *extra_phrases: str) -> str:
    rng = random.Random(seed)
    words = rng.choices(random_text(300, "vocabulary").split(), k=rng.randint(20, 120))
    for phrase in extra_phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (64, 3), (3, 3, 4), (4,), (2, 4), (1,)
    net = ConvNet(*(0.3 * rng.standard_normal(shape) for shape in shapes))
    net.embeddings[0] = 0
    texts = pa.array([random_text(9, 1), random_text(2, 2), "", random_text(20, 3)])
    labels = np.array([1, 0, 1, 0])
    grads, row_indices = net.gradients(texts, labels)
    dense_grad = np.zeros_like(net.embeddings)
    dense_grad[row_indices] = grads.embeddings

    def compute_loss(**overrides):
        return -np.log(
            np.abs(1 - labels - net._replace(**overrides).predict(texts))
        ).mean()

    for name, grad in grads._replace(embeddings=dense_grad)._asdict().items():
        weights = getattr(net, name)
        step = 1e-3 * rng.standard_normal(weights.shape) * (weights != 0)
        loss_delta = compute_loss(**{name: weights + step}) - compute_loss(
            **{name: weights - step}
        )
        assert loss_delta == pytest.approx(2 * (grad * step).sum(), rel=0.02)


def test_wide_filters_learn_word_order():
    labels = np.arange(1200) % 2
    texts = pa.array(
        [make_text(n, "zork blip" if n % 2 else "blip zork") for n in range(1200)]
    )
    net = TrainingConfig(bucket_bits=16, epochs=20).fit(texts[:1000], labels[:1000])
    assert ((net.predict(texts[1000:]) > 0.5) == labels[1000:]).mean() > 0.95


def test_detects_toxicity_in_unseen_variants_and_at_end_of_long_texts(spark):
    def make_doc_text(n):
        return make_text(n, *([f"Snargle{random_text(1, n)}"] * (n % 5 == 0)))

    rows = [(n, make_doc_text(n), ["en", "de", None][n % 3]) for n in range(600)]
    long_text = " ".join(make_text(n) for n in range(1000, 2500))
    rows += [(701, long_text, "en"), (705, f"{long_text} snargles", "xx")]
    rows += [(*row, None) for row in edge_case_rows()]
    docs = with_conflicting_columns(corpus(spark, rows, "lang string"))
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(400)] + EDGE_CASE_LABELS, LABEL_SCHEMA
    )

    model = fit_toxicity_filter(docs, labels, training=SMALL_TRAINING_CONFIG)
    scored_docs = model.apply(docs)
    assert scored_docs.columns == docs.columns
    scored_rows = scored_docs.collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    holdout_rows = [row for row in scored_rows if 400 <= (row.doc_id or 0) < 1000]
    assert all(row.rejected == (row.doc_id % 5 == 0) for row in holdout_rows)
    assert len({row.score for row in scored_rows if not row.text}) == 1
    assert to_multiset(
        model.apply(docs.drop("lang")).select("threshold").distinct()
    ) == to_multiset([(0.3,)])

    refit_model = fit_toxicity_filter(
        corpus(spark, rows[::-1], "source string"),
        labels,
        training=SMALL_TRAINING_CONFIG,
    )
    assert all(map(np.array_equal, model.network, refit_model.network))


def test_training_sample_respects_row_and_byte_limits_without_truncating(spark):
    docs = corpus(spark, [(n, f"{n:0100}") for n in range(50)] + [(50, "x" * 5000)])
    labels = spark.createDataFrame([(n, 0) for n in range(51)], LABEL_SCHEMA)
    assert len(_sample_training_data(docs, labels, 10, 10_000)[0]) == 10
    assert [
        len(text) for text in _sample_training_data(docs, labels, 60, 750)[0].tolist()
    ] == [100] * 7


@pytest.mark.parametrize("bound", [{"max_rows": 20}, {"max_bytes": 2000}])
def test_labeled_rows_are_split_between_training_and_calibration(spark, bound):
    rows = [(n, f"{n:0100}", f"language {n}") for n in range(120)]
    labels = spark.createDataFrame([(n, n % 2) for n in range(100)], LABEL_SCHEMA)
    training_spy = mock.Mock(wraps=SMALL_TRAINING_CONFIG)
    docs = corpus(spark, rows, "lang string")
    model = fit_toxicity_filter(docs, labels, training=training_spy, **bound)
    training_texts = training_spy.fit.call_args.args[0].tolist()
    assert len(training_texts) == 20
    calibration_langs = [
        (lang,) for _, text, lang in rows[:100] if text not in training_texts
    ]
    assert to_multiset(model.thresholds.select("lang")) == to_multiset(
        calibration_langs
    )


def test_thresholds_are_calibrated_per_language(spark):
    rows = [
        ("high", 0.58, 0),
        ("high", 0.9, 1),
        ("low", 0.02, 0),
        ("low", 0.16, 1),
    ] * 20
    rows += [("fine", 0.1, 0), ("fine", 0.9, 1), ("few", 0.9, 0), (None, 0.5, 0)]
    examples = spark.createDataFrame(rows, "lang string, score double, label int")
    thresholds = dict(calibrate_thresholds(examples, 0.3).collect())
    assert thresholds == {"high": 0.6, "low": 0.15, "fine": 0.3, "few": 0.3}


def test_boosted_trees_learn_feature_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(0).random((4000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)).astype(int)
    model = BoostingConfig().fit(rows[:3000], labels[:3000])
    scores = model.predict(rows[3000:])
    assert ((scores > 0.5) == labels[3000:]).mean() > 0.97

    def predict_tree(row, features, thresholds, leaves, node=0):
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    logits = [
        sum(predict_tree(row, *tree) for tree in zip(*model[:3]))
        for row in rows[3000:3020]
    ]
    assert np.allclose(1 / (1 + np.exp(-model.bias - np.array(logits))), scores[:20])


def test_quality_model_learns_from_bounded_sample(spark):
    def make_doc_text(n):
        text = make_text(n)
        return [text.replace(" ", "### "), text.upper(), text[:12] * 40, *[text] * 3][
            n % 6
        ]

    rows = [(n, make_doc_text(n)) for n in range(600)] + edge_case_rows()
    docs = with_conflicting_columns(corpus(spark, rows))
    labels = spark.createDataFrame(
        [(n, int(n % 6 > 2)) for n in range(400)] + EDGE_CASE_LABELS, LABEL_SCHEMA
    )
    model = fit_quality_model(docs, labels, max_rows=300)
    scored_rows = score_quality(docs, model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    holdout_rows = [row for row in scored_rows if 400 <= (row.doc_id or 0) < 600]
    assert all((row.score >= 0.5) == (row.doc_id % 6 > 2) for row in holdout_rows)
    refit_model = fit_quality_model(corpus(spark, rows[::-1]), labels, max_rows=300)
    assert all(map(np.array_equal, model, refit_model))


def test_scores_default_to_one_half_without_labels(spark):
    empty_docs = corpus(spark, [])
    docs = corpus(spark, [(1, "some text"), (2, None)])
    labels = spark.createDataFrame([], LABEL_SCHEMA)
    toxicity_model = fit_toxicity_filter(empty_docs, labels)
    quality_model = fit_quality_model(empty_docs, labels)
    for score_fn in (toxicity_model.apply, lambda df: score_quality(df, quality_model)):
        assert [row.score for row in score_fn(docs).collect()] == [0.5, 0.5]
        assert score_fn(empty_docs).count() == 0
