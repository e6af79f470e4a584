from __future__ import annotations

import pickle

import numpy as np
import pytest

from alongside.llm import queries, toxicity
from alongside.llm.convnet import Architecture, ConvNet
from alongside.llm.toxicity import (
    TrainingConfig,
    calibrate,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import documents, get_physical_plan, generate_text
from tests.support import make_df, collect_dicts, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up words stand in for insults.
INSULTS = ["grobnik", "snarvel", "plütz"]


def text_of(seed, is_toxic):
    insults = f"{INSULTS[seed % 3]} and {INSULTS[seed % 2]}" if is_toxic else "and"
    return f"{generate_text(seed, 20 + seed % 50, 300)} {insults} {generate_text(-seed, 30, 300)}"


@pytest.fixture(scope="module")
def model(spark):
    docs = [(i, text_of(i, i % 5 == 0), ["en", None][i % 2]) for i in range(1200)] + [
        (None, None, None),
        (-1, "", ""),
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(-5, 1200)] + [
        (0, 1),
        (1, None),
        (None, 1),
    ]
    return train_toxicity(
        documents(spark, docs, "lang string"), make_df(spark, labels, LABELS_SCHEMA)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ConvNet(Architecture(hash_bits=4))
    network.readout[:], network.biases[:] = rng.normal(size=(2, *network.readout.shape))
    vectors = rng.normal(size=(33, 8))
    bounds = np.array([0, 9, 30])
    labels = np.array([True, False])

    def estimate_gradient(values, index):
        losses = []
        for delta in (1e-4, -2e-4, 1e-4):
            values[index] += delta
            scores = network._forward(vectors, bounds)[0]
            losses.append(-np.log(np.where(labels, scores, 1 - scores)).mean())
        return (losses[0] - losses[1]) / 2e-4

    dense_gradients, positions, position_gradients = network.gradients(
        vectors, bounds, labels
    )
    vector_gradients = np.zeros((30, 8))
    np.add.at(vector_gradients, positions, position_gradients)
    parameters = [
        *network.kernels,
        network.biases,
        network.readout,
        network.intercept,
        vectors,
    ]
    for values, gradient in zip(
        parameters, [*dense_gradients, vector_gradients], strict=True
    ):
        numerical_gradient = [
            estimate_gradient(values, index) for index in np.ndindex(gradient.shape)
        ]
        assert gradient.ravel() == pytest.approx(numerical_gradient, abs=5e-3)


def test_scores_full_text_independently_of_other_rows_and_columns(spark, model):
    long_text = generate_text(1, 100_000, 300)
    rows = [
        (1, f"{long_text} GROBNIK, PLÜTZ!", "en"),
        (2, long_text, "en"),
        (3, None, None),
        (4, "", "xx"),
    ]
    rows += [
        (None, text_of(5000, True), "xx"),
        (6, text_of(5000, True), None),
        (6, text_of(5000, True), None),
    ]
    docs_df = documents(spark, rows, "lang string")
    scored_rows = collect_dicts(score_toxicity(docs_df, model))
    scores = {row["doc_id"]: row["score"] for row in scored_rows}
    assert len(scored_rows) == 7 and all(0 <= score <= 1 for score in scores.values())
    assert (scores[3], scores[None]) == pytest.approx((scores[4], scores[6]))
    assert {row["doc_id"] for row in scored_rows if row["rejected"]} == {1, None, 6}
    clean_df = drop_toxic(docs_df, model)
    assert (
        clean_df.columns == docs_df.columns
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )
    assert collect_sorted_tuples(clean_df, "doc_id", "score") == [
        (2, "extra"),
        (3, "extra"),
        (4, "extra"),
    ]


def test_pickled_network_is_compact_and_preserves_embeddings(model):
    pickled = pickle.dumps(model.network)
    assert len(pickled) < model.network.embeddings.nbytes / 100
    assert np.array_equal(pickle.loads(pickled).embeddings, model.network.embeddings)


def test_calibrates_threshold_per_language_with_enough_labels(spark, model):
    assert collect_sorted_tuples(model.thresholds, "lang") == [(None,), ("en",)]
    rows = [
        ("low", 0.1, False),
        ("low", 0.405, True),
        ("high", 0.855, False),
        ("high", 0.99, True),
    ] * 10
    rows += [(None, 0.0, False), (None, 1.0, True)] * 10 + [
        ("rare", 0.2, True),
        ("rare", 0.1, False),
    ]
    thresholds_df = calibrate(
        make_df(spark, rows, "lang string, score double, toxic boolean")
    )
    assert collect_sorted_tuples(thresholds_df) == [
        (None, 0.7),
        ("high", 0.86),
        ("low", 0.4),
    ]


def test_training_sample_respects_row_and_byte_limits(spark):
    docs_df = documents(spark, [(i, f"{i:0100}") for i in range(200)])
    labels_df = spark.range(200).selectExpr("id AS doc_id", "id < 20 AS toxic")
    sample = toxicity._collect_training_sample(
        docs_df, labels_df, TrainingConfig(max_rows=10)
    )
    assert sorted(row["toxic"] for row in sample) == [False] * 5 + [True] * 5
    assert (
        len(
            toxicity._collect_training_sample(
                docs_df, labels_df, TrainingConfig(max_bytes=750)
            )
        )
        == 7
    )


def test_empty_training_data_yields_neutral_scores(spark):
    empty_df = documents(spark, [], "lang string")
    untrained_model = train_toxicity(empty_df, make_df(spark, [], LABELS_SCHEMA))
    assert score_toxicity(empty_df, untrained_model).isEmpty()
    scored_df = score_toxicity(
        documents(spark, [(1, "text", "en")], "lang string"), untrained_model
    )
    assert collect_sorted_tuples(scored_df, "score", "rejected") == [(0.5, False)]


def test_accuracy_on_held_out_labels(spark, data_root):
    dataset_dir = f"{data_root}/sf0.1"
    held_out_df = queries.toxicity_scores(spark, dataset_dir).filter("held_out")
    predictions = collect_sorted_tuples(
        held_out_df.join(queries.table(spark, dataset_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert (
        np.mean([predicted for is_toxic, predicted in predictions if is_toxic]) > 0.85
    )
    assert (
        np.mean([predicted for is_toxic, predicted in predictions if not is_toxic])
        < 0.02
    )
