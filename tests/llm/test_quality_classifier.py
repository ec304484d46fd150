"""Tests for the additive model on synthetic patterns and the quality classifier on held-out documents."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from plumehouse.llm.additive_model import AdditiveModel, BoostingConfig
from plumehouse.llm.quality_classifier import (
    get_feature_importances,
    fit_quality_model,
    score_quality,
)
from plumehouse.llm.text_features import FEATURES, extract_text_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    random_prose,
    records,
    with_conflicting_columns,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id long, quality int"


def random_labelled_texts(rng: Random, count: int) -> list[tuple[str, int]]:
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:40] * 20,
    ]
    texts = [random_prose(rng, rng.randint(3, 20)) for _ in range(count)]
    return [
        (text, 1) if rng.random() < 0.7 else (rng.choice(corruptions)(text), 0)
        for text in texts
    ]


def test_extracts_features_from_short_text():
    features = extract_text_features(
        pa.array([None, "", "go go go go NOW!\n\n#1 x\n #1 x", "go"])
    )
    assert not features[:2].any()
    expected = {
        "words": 9,
        "word_length": 2,
        "symbol_share": 2 / 28,
        "shouted_words": 1 / 9,
        "distinct_words": 4 / 9,
        "commonest_word": 4 / 9,
        "doubled_words": 3 / 9,
        "repeated_trigrams": 1 / 9,
        "words_per_line": 3,
        "finished_lines": 1 / 3,
        "repeated_lines": 1 / 3,
    }
    assert {
        name: features[2][FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_main_effects_learn_interval_but_xor_requires_pairwise_interaction():
    features = np.random.default_rng(1).uniform(-1, 1, (6000, 5))

    def fit_and_evaluate(labels: np.ndarray, pairs: int) -> tuple[float, AdditiveModel]:
        model = AdditiveModel.fit(
            features[:4000], labels[:4000].astype(float), BoostingConfig(pairs=pairs)
        )
        return (
            np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:]),
            model,
        )

    xor_labels = (features[:, 1] > 0) != (features[:, 3] > 0)
    assert fit_and_evaluate(np.abs(features[:, 2]) < 0.4, pairs=0)[0] > 0.97
    assert fit_and_evaluate(xor_labels, pairs=0)[0] < 0.6
    accuracy, model = fit_and_evaluate(xor_labels, pairs=1)
    assert accuracy > 0.95 and model.terms[-1].features == (1, 3)


def test_model_trained_on_bounded_sample_classifies_unseen_documents(
    spark, monkeypatch
):
    train_examples = random_labelled_texts(Random(2), 900)
    test_examples = random_labelled_texts(Random(3), 200)
    docs_df = documents(spark, [text for text, _ in train_examples])
    invalid_labels = [(None, 1), (5, None), (6, 7), (10**6, 0)]
    labels_df = create_df(
        spark,
        [
            *[(doc_id, label) for doc_id, (_, label) in enumerate(train_examples)] * 2,
            *invalid_labels,
        ],
        LABELS_SCHEMA,
    )

    sample_sizes, original_fit = [], AdditiveModel.fit
    monkeypatch.setattr(
        AdditiveModel,
        "fit",
        lambda values, *args: sample_sizes.append(len(values))
        or original_fit(values, *args),
    )
    model = fit_quality_model(
        with_conflicting_columns(docs_df.union(docs_df), "quality", "label", "words"),
        labels_df,
        max_examples=400,
    )
    refit_model = fit_quality_model(
        docs_df.repartition(7),
        with_conflicting_columns(labels_df, "text"),
        max_examples=400,
    )
    assert sample_sizes == [400, 400] and get_feature_importances(
        model
    ) == get_feature_importances(refit_model)

    scored_rows = records(
        score_quality(documents(spark, [text for text, _ in test_examples]), model)
    )
    assert (
        np.mean(
            [
                (row["score"] > 0.5) == label
                for row, (_, label) in zip(scored_rows, test_examples)
            ]
        )
        > 0.97
    )

    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_prose(Random(4), 20_000)]),
        (None, "one"),
    ]
    edge_case_scores = [
        row["score"]
        for row in records(
            score_quality(
                with_conflicting_columns(create_documents_df(spark, rows), "score"),
                model,
            )
        )
    ]
    assert (
        all(0 <= score <= 1 for score in edge_case_scores)
        and edge_case_scores[0] == edge_case_scores[1]
        and edge_case_scores[3] == edge_case_scores[-1]
    )


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([(0, 1), (1, 1)], 0.7, 1)],
    ids=["none", "one class"],
)
def test_scoring_handles_empty_or_single_class_labels(spark, labels, low, high):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    )
    assert all(low <= row["score"] <= high for row in records(scored_df))
