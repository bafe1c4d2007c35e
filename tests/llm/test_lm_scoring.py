"""Tests for the log-bilinear language model and document scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tableferry.llm.lm_scoring import LanguageModel, TrainingConfig
from tableferry.llm.log_bilinear import LogBilinear, ModelConfig
from tableferry.llm.support.arrays import RaggedArray
from tests.llm.corpus import documents, text, split_words
from tests.support import assert_rows


def counting(seed, length=60):
    """Generate text from a predictable word cycle, with occasional rare words substituted."""
    rng = random.Random(seed)
    start = rng.randrange(20)
    words = [f"w{(start + offset) % 20}" for offset in range(length)]
    return " ".join(
        w if rng.random() > 0.05 else f"Rare{rng.randrange(300)}" for w in words
    )


TRAINING_TEXTS = [*map(counting, range(300)), None, "", counting(0)]


@pytest.fixture(scope="module")
def model():
    config = TrainingConfig(max_units=18, max_listed=3_000, shares=2, epochs=2)
    return LanguageModel.fit(documents(*TRAINING_TEXTS).repartition(2), config)


def test_counts_and_base_scores_are_exact_for_frequent_rare_and_unknown_tokens(model):
    counts = Counter(
        token for value in TRAINING_TEXTS for token in [*split_words(value), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    rows = [
        (1, counting(1000)),
        (1, counting(1000)),
        (None, "W1 rare7\tnew"),
        (2, None),
        (3, ""),
    ]
    rows.append((4, f"{counting(5, 50_000)} {text(1, 50_000)}"))
    texts_by_id = dict(rows)
    scores = model.score(documents(*rows)).collect()

    assert len(scores) == len(rows) and len(model.lexicon.tokens) < len(counts) / 2
    for row in scores:
        token_counts = [
            counts[token] for token in [*split_words(texts_by_id[row.doc_id]), None]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score < 0


def test_model_outperforms_unigram_baseline_on_held_out_text_and_penalises_shuffling(
    model,
):
    words = counting(2000, 400).split()
    shuffled_text = " ".join(random.Random(0).sample(words, len(words)))
    ordered, shuffled = sorted(
        model.score(documents(" ".join(words), shuffled_text)).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > 0.6 * ordered.base_score
        and shuffled.score < shuffled.base_score
    )


def test_probabilities_sum_to_one_before_and_after_training():
    unigram_weights = 1 / np.arange(1.0, 41)
    network = LogBilinear(unigram_weights, ModelConfig(classes=6, batch_size=64))
    candidates = RaggedArray.of([np.array([3, 1, token_id]) for token_id in range(40)])

    def predict_next_token_probs():
        return np.exp(network.log_probabilities(candidates)[2::3])

    assert predict_next_token_probs() == pytest.approx(
        unigram_weights / unigram_weights.sum(), rel=1e-4
    )
    network.learn(
        RaggedArray.of([np.array([3, 1, 30, 2])] * 2_000), np.random.default_rng(0)
    )
    assert (
        predict_next_token_probs().sum() == pytest.approx(1, rel=1e-4)
        and predict_next_token_probs()[30] > 0.8
    )


def test_fit_and_score_handle_empty_input():
    empty_model = LanguageModel.fit(documents(), TrainingConfig(shares=1))
    assert_rows(empty_model.score(documents("a b")), (0, 3, 0, 0.0, 0.0))
    assert_rows(empty_model.score(documents()))
