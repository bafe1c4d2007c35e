"""Tests for the factorisation machine and quality classifier, using synthetic low-quality text."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit

from tableferry.llm import quality
from tableferry.llm.quality import (
    FactorisationMachine,
    QualityClassifier,
    TrainingConfig,
)
from tests.llm.corpus import documents, junk, text, add_conflicting_columns
from tests.support import assert_rows, create_df

LABELS_SCHEMA = "doc_id bigint, quality int"
FAST_TRAINING_CONFIG = TrainingConfig(steps=120)


@pytest.fixture
def machine():
    weights = np.random.default_rng(0).normal(0, 0.1, (quality.N_FEATURES, 4))
    return FactorisationMachine(0.1, weights)


def test_linear_time_score_matches_pairwise_sum(machine):
    features = quality.extract_features(
        pa.array(["Some words, some more!", None]), pa.array([3, 4])
    )
    for row, probability in zip(
        features.split(), machine.probabilities(features), strict=True
    ):
        terms = [machine.weights[index] * value for index, value in row]
        interaction_sum = sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        logit = machine.bias + sum(term[0] for term in terms) + interaction_sum
        assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradient_matches_finite_difference_of_log_loss(machine):
    features = quality.extract_features(pa.array(["a b c a"]))
    step = np.random.default_rng(1).normal(0, 1e-7, machine.weights.shape)
    perturbed = FactorisationMachine(machine.bias, machine.weights + step)
    loss_delta = np.log(
        machine.probabilities(features) / perturbed.probabilities(features)
    )[0]
    assert (machine.gradient(features, np.ones(1)) * step).sum() == pytest.approx(
        loss_delta, rel=1e-3
    )


def test_interaction_terms_learn_xor():
    features = quality.extract_features(
        pa.array(["up", "up", "on", "on"]), pa.array([1, 2, 1, 2])
    )
    model = quality.train_machine(
        features, np.array([1.0, 0, 0, 1]), FAST_TRAINING_CONFIG
    )
    assert model.probabilities(features) == pytest.approx([1, 0, 0, 1], abs=0.1)


def test_classifies_held_out_documents_after_training_on_bounded_sample():
    texts = [text(n, 20 + n % 50) if n % 4 else junk(n) for n in range(400)]
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    docs_df = documents(*texts).withColumn("length", length("text"))
    config = TrainingConfig(max_documents=200, max_features=12_000, steps=120)
    labels = add_conflicting_columns(create_df(LABELS_SCHEMA, *labels))
    classifier = QualityClassifier.fit(docs_df, labels, ["length", "key"], config)

    filtered_df = classifier.keep_good(docs_df.where("doc_id >= 300"), 0.5)
    assert_rows(
        filtered_df, *docs_df.where("doc_id >= 300 AND doc_id % 4 > 0").collect()
    )
    edge_case_df = documents((1, None), (None, ""), (1, None), (2, text(1, 100_000)))
    scores = classifier.score(
        edge_case_df.withColumn("length", lit(None).cast("int"))
    ).collect()
    assert len({row.score for row in scores[:3]}) == 1
    assert all(0 <= row.score <= 1 for row in scores)


def test_scores_default_to_half_without_labels():
    classifier = QualityClassifier.fit(documents(), create_df(LABELS_SCHEMA))
    assert_rows(classifier.score(documents("a", None)).select("score"), 0.5, 0.5)
    assert_rows(classifier.score(documents()))
