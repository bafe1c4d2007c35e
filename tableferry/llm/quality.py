"""Document quality scoring with a factorisation machine (Rendle, 2010).

Features are hashed words, structural text statistics and metadata columns. Each pairwise feature
interaction is the dot product of two latent vectors. The sum over all pairs is computed in linear
time, as half the difference between the square of the sum and the sum of the squares.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    log2,
    octet_length,
    pmod,
    rint,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tableferry.functions.paths import column
from tableferry.llm.support.arrays import (
    RaggedArray,
    lengths_to_offsets,
    run_offsets,
    run_starts,
)
from tableferry.llm.support.storage import ScratchSpace, broadcast_with_code
from tableferry.llm.support.texts import TokenizedTexts, make_text_udf

WORD_BUCKETS = 2**15
METADATA_BUCKETS = 2**10
KNOTS = 16

# Byte categories whose proportions are used as features. All other bytes form one more category.
BYTE_KINDS = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
)
N_STATISTICS = len(BYTE_KINDS) + 1 + 5
N_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + N_STATISTICS * KNOTS

FEATURE = np.dtype([("index", "<i4"), ("value", "<f4")])


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sample limits for training the classifier.

    Training runs in memory in the submitting process, on labelled rows sampled by a hash of the
    ID. The sample is limited to ``max_documents`` complete documents and ``max_features`` feature
    values of eight bytes each.
    """

    max_documents: int = 20_000
    max_features: int = 8_000_000
    rank: int = 8
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 0.2
    decay: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with a global bias and, per feature, a linear weight followed by latent factors."""

    bias: float
    weights: np.ndarray

    def probabilities(self, features: RaggedArray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of features."""
        return self._forward(features)[0]

    def gradient(self, features: RaggedArray, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean log loss with respect to the weights."""
        probs, terms, sums = self._forward(features)
        partials = sums[features.owners] - terms
        partials[:, 0] = 1
        errors = ((probs - labels) / len(labels))[features.owners] * features.values[
            "value"
        ]
        indices = features.values["index"].astype(np.intp)
        grads = [
            np.bincount(indices, partial * errors, len(self.weights))
            for partial in partials.T
        ]
        return np.column_stack(grads).astype(self.weights.dtype)

    def _forward(
        self, features: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.weights.take(features.values["index"], axis=0)
        terms *= features.values["value"][:, None]
        starts = features.offsets[:-1]
        sums = np.add.reduceat(terms, starts)
        sum_squares = np.add.reduceat(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), starts
        )
        logits = (
            self.bias
            + sums[:, 0]
            + (np.square(sums[:, 1:]).sum(axis=1) - sum_squares) / 2
        )
        return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, terms, sums


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted factorisation machine that reads only the named text and metadata columns."""

    machine: FactorisationMachine
    text_column: str = "text"
    metadata: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        config: TrainingConfig = TrainingConfig(),
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> QualityClassifier:
        """Train on the documents that have a 0 or 1 label in ``labels``, joined by ID.

        Null IDs and null labels are ignored, and multiple labels for one ID are averaged. If no
        documents are labelled, every score is 0.5.
        """
        doc_id = column(id_column).alias("id")
        labels = labels.select(
            doc_id, column(label_column).cast("double").alias("label")
        )
        labels = labels.dropna().groupBy("id").agg(avg("label").alias("label"))
        labels = labels.join(docs.select(doc_id).distinct(), "id", "left_semi")
        sampled_ids = labels.withColumn("lot", xxhash64("id")).orderBy("lot")
        sampled_ids = broadcast(sampled_ids.limit(config.max_documents))

        inputs = docs.select(doc_id, *_build_input_columns(docs, text_column, metadata))
        extract_udf = make_text_udf(
            lambda *columns: extract_features(*columns).to_binary(), "binary"
        )
        features = extract_udf(*inputs.columns[1:]).alias("features")
        with ScratchSpace(docs.sparkSession, "quality") as scratch:
            sample = scratch.table(
                inputs.join(sampled_ids, "id").select("lot", "label", features)
            )
            sample = _collect_within_budget(
                sample, config.max_features * FEATURE.itemsize
            )
        features = RaggedArray.from_binary(sample["features"], FEATURE)
        model = train_machine(features, sample["label"].to_numpy(), config)
        return cls(model, text_column, tuple(metadata))

    def score(self, docs: DataFrame, into: str = "score") -> DataFrame:
        """Add a column named ``into`` with each row's predicted probability of label 1.

        Null text is scored as an empty string, and null metadata is treated as a distinct value.
        Rows are scored independently. An existing column named ``into`` is overwritten, and all
        other columns are preserved.
        """
        return docs.withColumn(into, self._score(docs))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.where(self._score(docs) >= threshold)

    def _score(self, docs: DataFrame) -> Column:
        broadcast_model = broadcast_with_code(docs.sparkSession, self.machine)

        def score(*columns: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_model.value.probabilities(extract_features(*columns))
            )

        return make_text_udf(score, "double")(
            *_build_input_columns(docs, self.text_column, self.metadata)
        )


def extract_features(texts: pa.Array, *metadata: pa.Array) -> RaggedArray:
    """Build a sparse feature vector for each document from its full text and metadata buckets."""
    words = TokenizedTexts.of(texts).hashed()
    rows = np.arange(len(texts))
    buckets = (words.values % WORD_BUCKETS).astype(np.int64)
    keys = np.sort(words.owners * WORD_BUCKETS + buckets)
    runs = run_offsets(keys)
    (row_ids, buckets), counts = np.divmod(keys[runs[:-1]], WORD_BUCKETS), np.diff(runs)
    parts = [(row_ids, buckets, np.sqrt(counts / words.lengths[row_ids]))]
    parts += [
        (rows, WORD_BUCKETS + bucket.to_numpy(), np.ones(len(rows)))
        for bucket in metadata
    ]

    # Interpolate each statistic between its two nearest knots so its effect can be nonlinear.
    counts = RaggedArray(counts, np.searchsorted(row_ids, np.arange(len(texts) + 1)))
    for i, statistic in enumerate(_compute_text_statistics(texts, words, counts)):
        fraction, knot = np.modf(np.minimum(np.sqrt(statistic), 0.999) * (KNOTS - 1))
        index = WORD_BUCKETS + METADATA_BUCKETS + i * KNOTS + knot.astype(np.int64)
        parts += [(rows, index, 1 - fraction), (rows, index + 1, fraction)]

    row_ids, indices, values = (
        np.concatenate(field) for field in zip(*parts, strict=True)
    )
    order = np.argsort(row_ids, kind="stable")
    features = np.empty(len(order), FEATURE)
    features["index"], features["value"] = indices[order], values[order]
    return RaggedArray(
        features, lengths_to_offsets(np.bincount(row_ids, minlength=len(texts)))
    )


def train_machine(
    features: RaggedArray, labels: np.ndarray, config: TrainingConfig
) -> FactorisationMachine:
    """Train a factorisation machine, minimising log loss with Adagrad on random mini-batches."""
    weights = np.zeros((N_FEATURES, 1 + config.rank), np.float32)
    positives = labels.sum()
    model = FactorisationMachine(
        math.log((positives + 1) / (len(labels) - positives + 1)), weights
    )
    if not len(labels):
        return model
    rng = np.random.default_rng(config.seed)
    weights[:, 1:] = rng.normal(0, 0.01, (N_FEATURES, config.rank))
    # A positive initial accumulator prevents an oversized first update for rare words.
    accumulator = np.full_like(weights, 1e-3)
    for batch in rng.integers(len(labels), size=(config.steps, config.batch_size)):
        gradient = (
            model.gradient(features.take(batch), labels[batch]) + config.decay * weights
        )
        accumulator += np.square(gradient)
        weights -= config.learning_rate * gradient / np.sqrt(accumulator)
    return model


def _compute_text_statistics(
    texts: pa.Array, words: RaggedArray, counts: RaggedArray
) -> list[np.ndarray]:
    """Compute ``N_STATISTICS`` structural statistics per text, each ranging from 0 to about 1."""
    kinds = np.full(256, len(BYTE_KINDS))
    for kind, byte_values in enumerate(BYTE_KINDS):
        kinds[list(byte_values)] = kind
    raw = RaggedArray.from_binary(texts.fill_null("").cast(pa.binary()), np.uint8)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in raw.split()]
    ).reshape(-1, 256)
    n_bytes = np.maximum(raw.lengths, 1)
    n_words = np.maximum(words.lengths, 1)
    adjacent_repeats = RaggedArray(
        ~run_starts(words.values, words.owners), words.offsets
    ).sums()
    return [
        *(
            byte_counts[:, kinds == kind].sum(axis=1) / n_bytes
            for kind in range(len(BYTE_KINDS) + 1)
        ),
        np.square(np.log2(words.lengths + 1) / 16),
        words.lengths / n_bytes,
        counts.lengths / n_words,
        adjacent_repeats / n_words,
        RaggedArray(counts.values * (counts.values - 1), counts.offsets).sums()
        / np.square(n_words),
    ]


def _build_input_columns(
    docs: DataFrame, text_column: str, metadata: Sequence[str]
) -> list[Column]:
    """Return the text column and a hash bucket per metadata column, log-binning numbers first."""
    inputs = [column(text_column).alias("text")]
    for number, name in enumerate(metadata):
        value = column(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = value.cast("double")
            value = signum(value) * rint(log2(F.abs(value) + 1))
        bucket = pmod(xxhash64(lit(name), value), lit(METADATA_BUCKETS))
        inputs.append(bucket.alias(f"metadata_{number}"))
    return inputs


def _collect_within_budget(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect up to ``max_bytes`` of features, deterministically ordered by ID hash (``lot``)."""
    sizes = sample.groupBy("lot").agg(F.sum(octet_length("features")).alias("bytes"))
    sizes = sizes.toArrow().sort_by("lot")
    over_budget_hashes = sizes["lot"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) > max_bytes
    ]
    if len(over_budget_hashes):
        sample = sample.where(col("lot") < int(over_budget_hashes[0]))
    return sample.toArrow().sort_by([("lot", "ascending"), ("features", "ascending")])
