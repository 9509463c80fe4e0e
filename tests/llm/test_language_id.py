from __future__ import annotations

import random

import numpy as np
import pytest

from millrace.llm import gru, queries
from millrace.llm.language_id import fit_language_model, identify_languages
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    collect_records,
    with_conflicting_columns,
)
from tests.support import create_df, run_sql

# Two synthetic languages that use the same letters and differ only in letter order.
SYLLABLES = {"up": ["abc", "bcd", "cde"], "down": ["cba", "dcb", "edc"]}


def generate_text(lang: str, num_words: int, seed: int = 0) -> str:
    return " ".join(random.Random(seed).choices(SYLLABLES[lang], k=num_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(lang, 40, n), lang) for n in range(30) for lang in SYLLABLES
    ]
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows, (None, None, "xx"), (1, "abc", None), (2, "12", "yy")],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, steps_per_language=15)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.Network(*(w.astype(float) for w in gru.Network.untrained(3, 2, rng)))
    windows = rng.integers(97, 100, (6, 4))
    labels = np.array([0, 1, 1, 0])
    windows[4:, 0] = gru.PAD

    def loss(weights: gru.Network) -> float:
        true_class_probs = weights.probabilities(windows)[:, labels, np.arange(4)]
        return -np.log(true_class_probs[windows != gru.PAD]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + s})
            for s in (step, -step)
        )
        assert (loss(network_plus) - loss(network_minus)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_padding_does_not_affect_predictions():
    network = gru.Network.untrained(4, 3, np.random.default_rng(2))
    unpadded = np.array([[97], [98], [99]])
    padded = np.vstack([unpadded, [[gru.PAD]] * 5])
    assert network.probabilities(padded)[:3] == pytest.approx(
        network.probabilities(unpadded)
    )


def test_pools_over_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    mixed_language_text = (
        f"{generate_text('up', 10_000)} {generate_text('down', 30_000)}"
    )
    texts = [generate_text("up", 9, 99), mixed_language_text, None, "", "12 %"]
    docs_df = create_documents_df(spark, texts)
    docs_df = with_conflicting_columns(docs_df.union(docs_df), "lang_pred", "score")
    predictions = collect_records(identify_languages(docs_df, model))
    assert model.languages == ("down", "up")
    assert [row["lang_pred"] for row in predictions] == [
        "up",
        "down",
        "und",
        "und",
        "und",
    ] * 2
    assert predictions[0]["score"] > 0.8 and predictions[1][
        "byte_share"
    ] == pytest.approx(0.75, abs=0.03)
    assert {row["score"] for row in predictions[2:5]} == {0}


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_language_model(create_documents_df(spark, []))
    [row] = collect_records(
        identify_languages(create_documents_df(spark, ["abc"]), model)
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert not collect_records(
        identify_languages(create_documents_df(spark, []), model)
    )


def test_rejects_too_many_languages(labelled):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(labelled, documents_per_language=5, max_languages=1)


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    true_labels = run_sql(sample_dir, "SELECT doc_id, lang FROM documents").to_pydict()
    true_labels = dict(zip(true_labels["doc_id"], true_labels["lang"]))
    predictions = collect_records(queries.language_id(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert (
        len(predictions) == len(true_labels) and len(is_correct) > len(true_labels) / 5
    )
    assert np.mean(is_correct) > 0.98
