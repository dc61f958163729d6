import zlib

import numpy as np
import pytest

from ledgerloom.llm import gru, queries
from ledgerloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    documents_from_texts,
    edge_case_documents,
    random_text,
    read_rows,
)

LABELS_SCHEMA = "doc_id long, label int"


def insert_slur(text, position, suffix="ish"):
    # The slur is made up for the test.
    words = text.split()
    return " ".join([*words[:position], f"zorgwump{suffix}", *words[position:]])


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            insert_slur(random_text(n, 90), n % 90, "aeiou"[n % 5])
            if n % 4 == 0
            else random_text(n, 90)
        )
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (9001, 0),
        (9002, 1),
        (9004, None),
        (None, 1),
        (9007, 0),
        (0, 1),
    ]
    return fit_toxicity(
        create_documents_df(spark, documents_from_texts(texts) + edge_case_documents()),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_detects_unseen_slur_variant_anywhere_in_long_text(spark, model):
    clean_text = random_text("clean", 5000)
    rows = documents_from_texts(
        [
            clean_text,
            *(
                insert_slur(clean_text, position)
                for position in (0, 31, 32, 2500, 5000)
            ),
        ]
    )
    results = collect_by_id(
        score_toxicity(create_documents_df(spark, rows), model), rows
    )
    assert results[0]["score"] < 0.3
    for row in rows[1:]:
        result = results[row["doc_id"]]
        assert (
            result["score"] > 0.3
            and "zorgwumpish" in row["text"][result["start"] : result["end"]]
        )


def test_scores_edge_case_documents(spark, model):
    results = collect_by_id(
        score_toxicity(create_documents_df(spark, edge_case_documents()), model),
        edge_case_documents(),
    )
    assert all(0 <= row["score"] < 0.3 for row in results.values())
    assert [
        (results[doc_id]["score"], results[doc_id]["start"])
        for doc_id in (9001, 9002, 9003)
    ] == [(0, None)] * 3
    assert (
        score_toxicity(create_documents_df(spark, documents_from_texts([None])), model)
        .first()
        .score
        == 0
    )
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


def test_model_fitted_without_labels_returns_constant_score(spark):
    untrained_model = fit_toxicity(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    (score,) = {
        row.score
        for row in score_toxicity(
            create_documents_df(spark, documents_from_texts(["a", "b c"])),
            untrained_model,
        ).collect()
    }
    assert score < 0.3


def test_held_out_f1_and_auc_on_sample_corpus(spark, sample):
    data_dir = sample.replace("sf0.01", "sf0.1")
    results = collect_by_id(
        queries.toxicity_scores(spark, data_dir), read_rows(data_dir)
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in results.items()
    )
    labeled_results = [
        (row["toxic"], results[row["doc_id"]]) for row in read_rows(data_dir, "labels")
    ]
    y_true, y_pred, scores = np.array(
        [
            (toxic, row["predicted"], row["score"])
            for toxic, row in labeled_results
            if row["held_out"]
        ]
    ).T
    assert 2 * (y_true * y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.9
    assert (scores[y_true == 1, None] > scores[y_true == 0]).mean() > 0.95


def test_gru_forward_pass_matches_reference_loop():
    def sigmoid(values):
        return 1 / (1 + np.exp(-values))

    def compute_hidden_states(sequence, direction):
        state, states = np.zeros(2), []
        for features in sequence:
            input_proj = np.split(
                weights["input"][direction] @ features
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            reset = sigmoid(input_proj[1] + hidden_proj[1])
            update = sigmoid(input_proj[2] + hidden_proj[2])
            states.append(
                state := (1 - update) * state
                + update * np.tanh(input_proj[0] + reset * hidden_proj[0])
            )
        return np.array(states)

    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in gru.initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    lengths = [5, 1, 3, 5]
    for window, logit in enumerate(
        gru.forward(weights, inputs, np.arange(5)[:, None] < lengths).logits
    ):
        sequence = inputs[:, :, window]
        outputs = np.hstack(
            [
                compute_hidden_states(sequence, 0),
                compute_hidden_states(sequence[::-1], 1)[::-1],
            ]
        )[: lengths[window]]
        pooled = np.average(
            outputs, axis=0, weights=np.exp(outputs @ weights["attention"])
        )
        assert logit == pytest.approx(pooled @ weights["output"] + weights["bias"][0])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in gru.initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 1, 3, 5]
    logit_gradients = rng.normal(size=4)
    weight_gradients, input_gradients = gru.backward(
        weights, gru.forward(weights, inputs, mask, training=True), logit_gradients
    )
    for values, gradient in [
        *((weights[name], weight_gradients[name]) for name in weights),
        (inputs, input_gradients),
    ]:
        for index in np.ndindex(values.shape):
            baseline_logits = gru.forward(weights, inputs, mask).logits
            values[index] += 1e-7
            delta = (
                gru.forward(weights, inputs, mask).logits - baseline_logits
            ) @ logit_gradients
            assert gradient[index] == pytest.approx(delta / 1e-7, abs=1e-4)
