"""Score texts with a log-bilinear language model trained on the corpus itself.

Each text is tokenized into lowercased words followed by an end token. The most frequent tokens
each get their own model unit. All others share one fallback unit, whose probability is split in
proportion to their smoothed counts. The model therefore defines a distribution over all training
tokens plus one unknown token, regardless of the number of distinct tokens.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tableferry.functions.paths import column
from tableferry.llm.log_bilinear import LogBilinear, ModelConfig
from tableferry.llm.support.arrays import RaggedArray, lengths_to_offsets
from tableferry.llm.support.storage import (
    ScratchSpace,
    broadcast_with_code,
    materialize_result,
)
from tableferry.llm.support.texts import (
    SLICE_BYTES,
    TokenizedTexts,
    slices,
    build_struct_array,
    make_text_udf,
)

SMOOTHING = 0.1
END = b""

# The batch size is reduced if the corpus would otherwise yield fewer training steps than this.
MIN_STEPS = 100

# Model states are sharded and averaged in two stages so that no task holds many full copies.
STATE_PARTS = 64
STATES_PER_SUM = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Every token in the corpus is counted, and trained on once per epoch.

    The model has a unit for each of the ``max_units`` most frequent tokens that occur at least
    ``min_count`` times. Counts are broadcast for tokens with a relative frequency of at least
    ``1 / max_listed``, which caps the broadcast vocabulary at ``max_listed`` tokens; rarer tokens
    are looked up with a join. Each epoch processes the corpus in ``shares`` shards, and the
    per-task models are averaged after each shard.
    """

    shape: ModelConfig = ModelConfig()
    max_units: int = 2**14
    min_count: int = 10
    max_listed: int = 2**20
    shares: int = 3
    epochs: int = 1


@dataclass(frozen=True)
class _Vocabulary:
    """The broadcast vocabulary, most frequent token first, with totals for the full training corpus."""

    tokens: pa.Array
    counts: np.ndarray
    n_units: int
    n_tokens: int
    n_distinct: int

    @property
    def total_mass(self) -> float:
        return self.n_tokens + SMOOTHING * (self.n_distinct + 1)

    @property
    def unit_mass(self) -> np.ndarray:
        """The smoothed count of each unit. Unit 0 is the fallback for tokens without their own."""
        unit_counts = self.counts[: self.n_units]
        fallback_mass = (
            self.n_tokens
            - unit_counts.sum()
            + SMOOTHING * (self.n_distinct + 1 - self.n_units)
        )
        return np.append(fallback_mass, unit_counts + SMOOTHING)

    def look_up(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct token's unit id and count. Both are 0 if it is out of vocabulary."""
        token_ids = (
            pc.index_in(tokens.distinct, self.tokens).fill_null(-1).to_numpy() + 1
        )
        return (
            np.where(token_ids <= self.n_units, token_ids, 0),
            np.append(0, self.counts)[token_ids],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, with a ``(token, count)`` table of all its training tokens."""

    network: LogBilinear
    lexicon: _Vocabulary
    counts: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        config: TrainingConfig = TrainingConfig(),
        text_column: str = "text",
    ) -> LanguageModel:
        """Train on the full text of every row, including duplicates. Null text is treated as empty."""
        texts = docs.select(column(text_column).alias("text"))
        counts = texts.mapInArrow(_count_tokens, "token binary, count bigint")
        counts = materialize_result(
            counts.groupBy("token").agg(F.sum("count").alias("count")), "token_counts"
        )
        vocab = _build_vocabulary(counts, config)
        batch_size = min(config.shape.batch_size, 1 + vocab.n_tokens // MIN_STEPS)
        network = LogBilinear(
            vocab.unit_mass, replace(config.shape, batch_size=batch_size)
        )
        for step in range(config.epochs * config.shares):
            in_shard = (
                pmod(xxhash64("text"), lit(config.shares)) == step % config.shares
            )
            network.state = _train_and_average(
                texts.where(in_shard), network, vocab, step
            )
        return cls(network, vocab, counts)

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the text's log10 probability under the model, and ``base_score`` is the same
        under a smoothed unigram baseline. ``n_known`` counts the tokens seen in training. A null or
        empty text has only the end token. A model trained on an empty corpus scores every text 0.
        Null and duplicate ids pass through, other columns are ignored, and empty input produces an
        empty result.
        """
        broadcast_model = broadcast_with_code(
            docs.sparkSession, (self.network, self.lexicon)
        )
        score_udf = make_text_udf(
            lambda texts: _score_in_vocabulary(texts, *broadcast_model.value),
            """struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double,
                      unlisted: array<binary>>""",
        )
        scores = docs.select(column(id_column), score_udf(column(text_column))).toDF(
            "id", "scores"
        )
        scores = scores.select(
            monotonically_increasing_id().alias("row"), "id", "scores.*"
        )
        with ScratchSpace(docs.sparkSession, "lm_scoring") as scratch:
            scores = scratch.table(scores)
            scores = scores.drop("unlisted").join(
                self._credit_rare_tokens(scores), "row", "left"
            )
            adjustment = coalesce("credit", lit(0.0))
            result = scores.select(
                col("id").alias(id_column),
                "n_tokens",
                (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
                (col("base_score") + adjustment).alias("base_score"),
                (col("score") + adjustment).alias("score"),
            )
            return materialize_result(result, "scores")

    def _credit_rare_tokens(self, scores: DataFrame) -> DataFrame:
        """Return each row's rare-token count and their log10 probability gain over unknown tokens.

        Rare tokens were seen in training but are not in the broadcast vocabulary. Each token is
        looked up once per record batch, so a heavily repeated token doesn't skew the join.
        """
        oov_tokens = scores.select("row", "unlisted")
        oov_tokens = oov_tokens.mapInArrow(
            _rows_by_token, "token binary, rows array<bigint>"
        )
        rare_tokens = oov_tokens.join(self.counts, "token").select(
            log10(col("count") / SMOOTHING + 1).alias("credit"),
            explode("rows").alias("row"),
        )
        aggregates = count("*").alias("n_rare"), F.sum("credit").alias("credit")
        return rare_tokens.groupBy("row").agg(*aggregates)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    distinct_tokens, codes = TokenizedTexts.of(texts)
    values = np.insert(codes.values, codes.offsets[1:], len(distinct_tokens))
    distinct_tokens = pa.concat_arrays([distinct_tokens, pa.array([END])])
    return TokenizedTexts(
        distinct_tokens, RaggedArray(values, lengths_to_offsets(codes.lengths + 1))
    )


def _iter_token_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = SLICE_BYTES
) -> Iterator[TokenizedTexts]:
    for batch in batches:
        for chunk in slices(batch["text"], chunk_bytes):
            yield _tokenize(batch["text"][chunk])


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for distinct_tokens, codes in _iter_token_batches(batches, 4 * SLICE_BYTES):
        counts = np.bincount(codes.values, minlength=len(distinct_tokens))
        yield pa.record_batch({"token": distinct_tokens, "count": counts})


def _build_vocabulary(counts: DataFrame, config: TrainingConfig) -> _Vocabulary:
    n_distinct, n_tokens = counts.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    vocab_counts = counts.where(col("count") >= n_tokens / config.max_listed).toArrow()
    vocab_counts = vocab_counts.sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    frequencies = vocab_counts["count"].to_numpy()
    n_units = min(config.max_units, int((frequencies >= config.min_count).sum()))
    tokens = vocab_counts["token"].combine_chunks().cast(pa.binary())
    return _Vocabulary(tokens, frequencies, n_units, n_tokens, n_distinct)


def _train_and_average(
    texts: DataFrame, network: LogBilinear, vocab: _Vocabulary, step: int
) -> np.ndarray:
    """Train a copy of the model on each partition and average the states, weighted by token count."""
    unit_tokens = vocab.tokens.take(np.arange(vocab.n_units))
    broadcast_model = broadcast_with_code(texts.sparkSession, (network, unit_tokens))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network, unit_tokens = copy.deepcopy(broadcast_model.value)
        partition_id = TaskContext.get().partitionId()
        n_tokens = 0
        rng = np.random.default_rng([local_network.shape.seed, step, partition_id])
        for tokens in _iter_token_batches(batches):
            unit_ids = (
                pc.index_in(tokens.distinct, unit_tokens).fill_null(-1).to_numpy() + 1
            )
            local_network.learn(tokens.mapped(unit_ids), rng)
            n_tokens += len(tokens.codes.values)
        if n_tokens:
            parts = [
                part.tobytes()
                for part in np.array_split(local_network.state.ravel(), STATE_PARTS)
            ]
            columns = {
                "part": range(STATE_PARTS),
                "group": [partition_id // STATES_PER_SUM] * STATE_PARTS,
            }
            yield pa.record_batch(
                columns | {"weight": [n_tokens] * STATE_PARTS, "state": parts}
            )

    schema = "part bigint, group bigint, weight bigint, state binary"
    states = texts.mapInArrow(train_partition, schema)
    states = states.groupBy("part", "group").applyInArrow(_average_states, schema)
    states = (
        states.groupBy("part")
        .applyInArrow(_average_states, schema)
        .toArrow()
        .sort_by("part")
    )
    if not len(states):
        return network.state
    return RaggedArray.from_binary(states["state"], np.float32).values.reshape(
        network.state.shape
    )


def _average_states(states: pa.Table) -> pa.Table:
    weights = states["weight"].to_numpy()
    values = np.stack(RaggedArray.from_binary(states["state"], np.float32).split())
    mean = (weights @ values / weights.sum()).astype(np.float32)
    averaged = {"weight": [weights.sum()], "state": [mean.tobytes()]}
    return pa.table(
        {"part": states["part"][:1], "group": states["group"][:1], **averaged}
    )


def _score_in_vocabulary(
    texts: pa.Array, network: LogBilinear, vocab: _Vocabulary
) -> pa.Array:
    """Score texts with out-of-vocabulary tokens treated as unknown, and also return those tokens."""
    tokens = _tokenize(texts)
    unit_ids, counts = vocab.look_up(tokens)
    log_counts = np.log10(counts + SMOOTHING)
    within_unit_log_probs = np.where(
        unit_ids == 0, log_counts - math.log10(vocab.unit_mass[0]), 0
    )
    unit_log_probs = RaggedArray(
        network.log_probabilities(tokens.mapped(unit_ids)), tokens.codes.offsets
    )
    oov_codes = tokens.codes.where(tokens.mapped(counts == 0).values)
    return build_struct_array(
        n_tokens=tokens.codes.lengths,
        n_known=tokens.codes.lengths - oov_codes.lengths,
        base_score=tokens.mapped(log_counts - math.log10(vocab.total_mass)).sums(),
        score=unit_log_probs.sums() / math.log(10)
        + tokens.mapped(within_unit_log_probs).sums(),
        unlisted=pa.ListArray.from_arrays(
            oov_codes.offsets, tokens.distinct.take(oov_codes.values)
        ),
    )


def _rows_by_token(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch["unlisted"].flatten().dictionary_encode()
        codes = tokens.indices.to_numpy()
        row_ids = np.repeat(
            batch["row"].to_numpy(), batch["unlisted"].value_lengths().to_numpy()
        )
        row_ids = RaggedArray(
            row_ids[np.argsort(codes)], lengths_to_offsets(np.bincount(codes))
        )
        yield pa.record_batch({"token": tokens.dictionary, "rows": row_ids.to_lists()})
