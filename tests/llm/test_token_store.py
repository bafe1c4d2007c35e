"""Tests for text encoding and token store round trips."""

import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PySparkException

from tableferry.llm.support import tokens
from tableferry.llm.support.tokens import TextEncoder
from tableferry.llm.token_store import TokenStore
from tests.llm.corpus import (
    documents,
    get_reference_token_ids,
    text,
    get_tokenizer_path,
)
from tests.support import assert_rows, settings

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  ΟΔΟΣ e\u0301 \u0301x İ 12,5\xa0€\u2003ok\x1f\x00 🧭",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "\xa0 x" + "y" * 3_000,
]


@pytest.fixture
def encoder():
    return TextEncoder(get_tokenizer_path(), 2, by_word=True)


@pytest.fixture
def store(spark, tmp_path):
    return TokenStore(spark, f"{tmp_path}/token store")


def test_per_word_encoding_matches_reference_with_small_cache(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_SLOTS", 64)
    monkeypatch.setattr(tokens, "CACHE_IDS", 5_000)
    for seed in range(6):
        texts = [*EDGE_CASE_TEXTS, text(seed // 2, 300)]
        expected = get_reference_token_ids(texts)
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts)).split()
        ] == expected
        assert encoder.count(pa.array(texts)).tolist() == list(map(len, expected))


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(get_tokenizer_path("byte_bpe_50k.json"), 2, by_word=True)


def test_shards_store_ids_in_order_with_trained_zstd_dictionary(
    spark, store, encoder, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        text(0, 30_000),
        *(text(seed, 40) for seed in range(400)),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store.write(documents(*reversed(list(enumerate(texts)))), encoder)
    ids = get_reference_token_ids(texts)
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    expected = [(n, starts[n], len(ids[n]), ids[n]) for n in range(len(texts))]
    assert_rows(store.read().select("doc_id", "start", "n_tokens", "ids"), *expected)
    index_subset_df = store.index().where("doc_id IN (7, 9, 300)")
    assert_rows(store.read(index_subset_df).select("ids"), ids[7], ids[9], ids[300])

    store_dir = tmp_path / "token store"
    entry = index_subset_df.where("doc_id = 300").first()
    dictionary = (store_dir / "dictionary.bin").read_bytes()
    manifest = json.loads((store_dir / "manifest.json").read_text())
    assert hashlib.sha256(dictionary).hexdigest() == manifest["dictionary_sha256"]
    assert zstandard.ZstdCompressionDict(dictionary).dict_id() != 0
    assert len(list(store_dir.glob("shards/*.bin"))) > 1
    compressed = (store_dir / "shards" / entry.shard).read_bytes()[entry.offset :][
        : entry.length
    ]
    raw = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress(compressed)
    assert np.frombuffer(raw, manifest["dtype"]).tolist() == ids[300]


def test_round_trip_preserves_large_token_ids_null_doc_ids_and_duplicates(store):
    tokenizer_name = "byte_bpe_50k.json"
    encoder = TextEncoder(get_tokenizer_path(tokenizer_name), 70_000)
    store.write(documents((None, "c"), (1, " a\n"), (1, " a\n")), encoder)
    dup_ids, last_ids = get_reference_token_ids([" a\n", "c"], tokenizer_name, 70_000)
    expected = [
        (1, 0, dup_ids),
        (1, len(dup_ids), dup_ids),
        (None, 2 * len(dup_ids), last_ids),
    ]
    assert_rows(store.read().select("doc_id", "start", "ids"), *expected)


def test_empty_store_returns_no_rows_and_rejects_overwrite(store, encoder):
    store.write(documents(), encoder)
    assert_rows(store.read())
    with pytest.raises(FileExistsError):
        store.write(documents("a"), encoder)


def test_read_detects_corruption_and_ignores_orphaned_shards(store, encoder, tmp_path):
    store.write(documents("a few words"), encoder)
    (shard,) = tmp_path.glob("*/shards/*.bin")
    # Simulate a partial shard left by a failed task, then corruption of the stored files.
    shard.with_name("0000000-lost.bin").write_bytes(shard.read_bytes()[:-3])
    assert_rows(store.read().select("ids"), *get_reference_token_ids(["a few words"]))
    shard.write_bytes(shard.read_bytes()[:-4] + b"harm")
    with pytest.raises(PySparkException, match="checksum"):
        store.read().collect()
    (shard.parent.parent / "dictionary.bin").write_bytes(b"another")
    with pytest.raises(ValueError, match="manifest"):
        store.read()
