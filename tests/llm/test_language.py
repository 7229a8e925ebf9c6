"""Tests for language identification: gradients, held-out accuracy, and prediction invariance."""

import zlib

import numpy as np
import pytest

from routebeat.llm import language, queries, recurrent
from routebeat.llm.language import LanguageSettings
from tests.llm.corpora import (
    SYLLABLES,
    assert_columns_preserved,
    create_df,
    generate_prose,
    texts_by_id,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows, read_rows

SCHEMA = "doc_id bigint, text string, lang string"
FAST_SETTINGS = LanguageSettings(steps=40, window_bytes=32)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (doc_id, generate_prose(doc_id, 100, lang), lang)
        for doc_id in range(30)
        for lang in SYLLABLES
    ]
    return create_df(
        spark,
        [
            *rows,
            rows[0],
            (None, None, "cc"),
            (70, "1 2 3", "cc"),
            (71, "unlabelled", None),
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language.train_language_model(labelled, FAST_SETTINGS)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = recurrent.Network(
        *(weights.astype(float) for weights in recurrent.init_network(3, 4, 5, rng))
    )
    windows = rng.integers(6, size=(4, 9), dtype=np.uint8)
    labels = np.array([0, 2, 1, 2])
    windows[1, 5:] = recurrent.PADDING

    def compute_loss(perturbed_network):
        probabilities = recurrent.predict_position_probabilities(
            perturbed_network, windows
        )[:, labels, np.arange(4)]
        return -np.log(probabilities[windows.T != recurrent.PADDING]).mean()

    for (name, weights), gradient in zip(
        network._asdict().items(), recurrent.compute_gradients(network, windows, labels)
    ):
        perturbation = rng.normal(0, 1e-6, weights.shape)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weights + sign * perturbation}))
            for sign in (1, -1)
        )
        assert (gradient * perturbation).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


def test_held_out_accuracy_meets_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    held_out = queries.document_languages(spark, data_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.98


def test_only_texts_without_letters_are_undetermined(spark, odd_dir):
    rows = queries.document_languages(spark, odd_dir).collect()
    texts = texts_by_id(odd_dir)
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        has_letter = any(map(str.isalpha, texts[row.doc_id]))
        assert (
            (row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1)
            if has_letter
            else row[2:] == ("und", 0)
        )


def test_prediction_uses_full_text_and_ignores_other_columns(spark, model):
    text = generate_prose(1, 3000, "aa") + " " + generate_prose(2, 9000, "bb")
    docs = with_conflicting_columns(
        create_df(spark, [(1, text, "aa"), (None, text, None), (1, text, "aa")], SCHEMA)
    )
    rows = language.with_language(docs, model).collect()
    byte_fraction = len(generate_prose(2, 9000, "bb").encode()) / len(text.encode())
    assert [(row.lang_pred, row.score) for row in rows] == [
        ("bb", pytest.approx(byte_fraction, abs=0.02))
    ] * 3
    assert_columns_preserved(rows)


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    texts = [(generate_prose(seed, 30), "aa") for seed in range(3000)] + [
        (generate_prose(seed, 30, "bb"), "bb") for seed in range(150)
    ]
    skewed_df = create_df(
        spark,
        [(doc_id, *fields) for doc_id, fields in enumerate(texts + texts[:1] * 500)],
        SCHEMA,
    )
    settings = LanguageSettings(excerpt_bytes=50, docs_per_language=100, max_docs=150)
    sample = language.sample_training_excerpts(skewed_df, settings).collect()
    assert len(set(sample)) == len(sample) == 150 and {
        len(row.excerpt) for row in sample
    } == {50}
    assert 55 < sum(row.lang == "bb" for row in sample) < 100
    assert (
        sample
        == language.sample_training_excerpts(
            skewed_df.repartition(5).drop("doc_id"), settings
        ).collect()
    )


def test_filter_drops_undetermined_low_confidence_and_excluded_languages(spark, model):
    texts = [
        generate_prose(1, 50, "aa"),
        generate_prose(1, 50, "bb"),
        generate_prose(1, 50, "aa") + generate_prose(1, 40, "bb"),
        None,
        "42",
    ]
    docs = create_df(spark, enumerate(texts))
    assert_rows(
        language.filter_identified_languages(docs, model, min_score=0.8),
        enumerate(texts[:2]),
    )
    assert_rows(
        language.filter_identified_languages(
            docs, model, min_score=0.8, languages=["bb"]
        ),
        [(1, texts[1])],
    )


def test_model_trained_without_labels_predicts_undetermined(spark, no_documents_dir):
    empty_model = language.train_language_model(create_df(spark, [], SCHEMA))
    assert_rows(
        language.with_language(create_df(spark, [(1, "words")]), empty_model),
        [(1, "words", "und", 0.0)],
    )
    assert queries.document_languages(spark, no_documents_dir).isEmpty()
