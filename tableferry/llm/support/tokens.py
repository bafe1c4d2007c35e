"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tableferry.llm.support.arrays import RaggedArray, lengths_to_offsets, ranges
from tableferry.llm.support.storage import broadcast_with_code
from tableferry.llm.support.texts import TokenizedTexts, make_text_udf

CACHE_SLOTS = 2**22
CACHE_IDS = 2**24
WORDS_PER_CALL = 256

_SPACING_PROBE = " Two  words,\tthen it's\n12 more.\r\n"


class TextEncoder:
    """Encodes whole texts without the tokenizer's own special tokens, and appends ``end_id``.

    Set ``by_word`` for a tokenizer that drops whitespace and never merges across it. The ids are
    the same, but each worker then caches the ids of each word, which is many times faster.
    """

    def __init__(self, tokenizer_file: str, end_id: int, by_word: bool = False):
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id, self._by_word = end_id, by_word
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        if by_word and not self._ignores_spacing():
            raise ValueError(
                "this tokenizer keeps white space, so it can't encode by word"
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids. A null or empty text encodes to just ``end_id``."""
        if self._by_word:
            words = TokenizedTexts.of(texts, lower=False)
            ids = self._word_ids(words).take(words.codes.values)
            ids = RaggedArray(ids.values, ids.offsets[words.codes.offsets])
        else:
            raw = texts.fill_null("").cast(pa.binary()).to_pylist()
            ids = RaggedArray.of(
                [self._encode_text(_decode(text)) for text in raw], self.dtype
            )
        values = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return RaggedArray(values, lengths_to_offsets(ids.lengths + 1))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of token ids that ``encode`` produces for each text."""
        if not self._by_word:
            return self.encode(texts).lengths
        words = TokenizedTexts.of(texts, lower=False)
        return words.mapped(self._word_ids(words).lengths).sums().astype(np.int64) + 1

    @cached_property
    def _cache(self) -> _WordCache:
        return _WordCache(self.dtype)

    def _word_ids(self, words: TokenizedTexts) -> RaggedArray:
        distinct = words.distinct.to_numpy(zero_copy_only=False)
        return self._cache.look_up(distinct, self._encode_words)

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype
        )

    def _encode_words(self, words: np.ndarray) -> RaggedArray:
        ids, lengths = [], []
        for batch in batched(map(_decode, words), WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        return RaggedArray(
            np.array(ids, self.dtype),
            lengths_to_offsets(RaggedArray.of(lengths).values),
        )

    def _ignores_spacing(self) -> bool:
        ids_by_word = self._encode_words(_SPACING_PROBE.encode().split()).values
        return np.array_equal(ids_by_word, self._encode_text(_SPACING_PROBE))


def token_count(
    spark: SparkSession, encoder: TextEncoder, text: Column | str
) -> Column:
    """Return a column with each text's token count, including the end token."""
    broadcast_encoder = broadcast_with_code(spark, encoder)
    return make_text_udf(
        lambda texts: pa.array(broadcast_encoder.value.count(texts)), "bigint"
    )(text)


def token_ids(spark: SparkSession, encoder: TextEncoder, text: Column | str) -> Column:
    """Return an array column with each text's token ids, including the end token."""
    broadcast_encoder = broadcast_with_code(spark, encoder)

    def encode(texts: pa.Array) -> pa.Array:
        return (
            broadcast_encoder.value.encode(texts).to_lists().cast(pa.list_(pa.int32()))
        )

    return make_text_udf(encode, "array<int>")(text)


class _WordCache:
    """A bounded-memory cache of token ids for recent words, keyed by 86 bits of the word's hash."""

    def __init__(self, dtype: np.dtype):
        self._checks = np.zeros(CACHE_SLOTS, np.uint64)
        self._starts = np.zeros(CACHE_SLOTS, np.int32)
        self._lengths = np.zeros(CACHE_SLOTS, np.int32)
        self._ids, self._used = np.empty(0, dtype), 0

    def look_up(
        self, words: np.ndarray, encode: Callable[[np.ndarray], RaggedArray]
    ) -> RaggedArray:
        if self._used > CACHE_IDS:
            self._checks[:], self._used = 0, 0
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64)
        slots = (digests[::2] % len(self._checks)).astype(np.intp)
        tags = digests[1::2]
        starts = self._starts[slots]
        lengths = self._lengths[slots]

        misses = np.flatnonzero(self._checks[slots] != tags)
        encoded = encode(words[misses])
        starts[misses], lengths[misses] = (
            self._append(encoded.values) + encoded.offsets[:-1],
            encoded.lengths,
        )
        miss_slots, first_idx = np.unique(slots[misses], return_index=True)
        self._checks[miss_slots] = tags[misses[first_idx]]
        self._starts[miss_slots], self._lengths[miss_slots] = (
            starts[misses[first_idx]],
            lengths[misses[first_idx]],
        )
        return RaggedArray(
            self._ids[ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def _append(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used * 5 // 4)
        self._ids[start : self._used] = ids
        return start


def _decode(raw: bytes) -> str:
    return raw.decode(errors="replace")
