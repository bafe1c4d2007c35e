"""On-disk token ids, with each document compressed separately using a shared zstandard dictionary.

A store is a directory containing:

- ``dictionary.bin``: the dictionary, trained on serialized token id arrays;
- ``shards/*.bin``: the dictionary's SHA-256, then a zstandard frame per document, by ascending id.
  A frame holds the token ids as little-endian unsigned 16-bit integers, or 32-bit if needed;
- ``index/``: Parquet with each document's shard, byte ``offset`` and ``length``, ``n_tokens``, and
  ``start``, its global token offset;
- ``manifest.json``: the integer type and the dictionary's hash. It is written last.

Each task attempt writes a uniquely named shard, and only shards listed in the index belong to the
store. A failed or retried task therefore leaves at worst an orphaned file.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, left, lit, xxhash64
from pyspark.sql.types import StructType

from tableferry.functions.paths import column
from tableferry.functions.types import as_schema
from tableferry.llm.support.arrays import RaggedArray, lengths_to_offsets, run_offsets
from tableferry.llm.support.storage import ScratchSpace, broadcast_with_code
from tableferry.llm.support.texts import slices
from tableferry.llm.support.tokens import TextEncoder, token_ids
from tableferry.session import create_small_frame
from tableferry.sources.filesystem import Folder, arrow_filesystem

DICTIONARY_BYTES = 2**16
MIN_DICTIONARY_SAMPLES = 16
SAMPLE_CHARACTERS = 4096
DECODED_IDS = 2**21

_MANIFEST = "manifest.json"
_FRAME_FIELDS = """shard string, offset bigint, length bigint, n_tokens bigint, start bigint,
    part int"""


class TokenStore:
    """A token store in a directory that executors can access through ``pyarrow.fs``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        id_column: str = "doc_id",
        text_column: str = "text",
        sample_documents: int = 1000,
    ) -> None:
        """Tokenize each document in full and write it to the store, which must not already exist.

        The dictionary is trained on prefixes of at most ``sample_documents`` documents and only
        affects file size. A null or empty text is stored as just the end token. Every row is
        stored, including duplicates. Null ids sort last, and ties are broken by a hash of the
        text. Other columns are ignored, and empty input produces a store with no shards.
        """
        if self._folder.exists("dictionary.bin"):
            raise FileExistsError(
                f"{self._folder.path} holds a token store, or part of one"
            )
        texts = docs.select(
            column(id_column).alias("id"), column(text_column).alias("text")
        )
        samples = _sample_ids(texts, encoder, sample_documents)
        shards = _Shards(self._folder.uri, _train_dictionary(samples), encoder.dtype)
        shards.create()
        broadcast_encoder = broadcast_with_code(self._spark, encoder)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[row_slice]
                for batch in batches
                for row_slice in slices(batch["text"])
            )
            return shards.write(
                (chunk["id"], broadcast_encoder.value.encode(chunk["text"]))
                for chunk in chunks
            )

        sort_keys = col("id").asc_nulls_last(), xxhash64("text")
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        schema = StructType([texts.schema["id"], *as_schema(_FRAME_FIELDS)])
        with ScratchSpace(self._spark, "token_store") as scratch:
            index = _with_global_offsets(
                scratch.table(sorted_texts.mapInArrow(write_partition, schema))
            )
            index.withColumnRenamed("id", id_column).write.parquet(
                f"{self._folder.path}/index"
            )
        manifest = {
            "dtype": encoder.dtype.str,
            "dictionary_sha256": shards.header.hex(),
        }
        self._folder.create(_MANIFEST, json.dumps(manifest))

    def index(self) -> DataFrame:
        """Return each document's id, ``shard``, ``offset``, ``length``, ``n_tokens``, ``start``."""
        return self._spark.read.parquet(f"{self._folder.path}/index")

    def read(self, index: DataFrame | None = None) -> DataFrame:
        """Return the index, or the given subset, with an ``ids`` array read from the shards."""
        return self.map_ids(
            lambda ids: ids.to_lists().cast(pa.list_(pa.int32())), index=index
        )

    def map_ids(
        self,
        func: Callable[[RaggedArray], pa.Array],
        field: str = "ids array<int>",
        index: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``read``, but compute ``field`` from the token ids in the task that decodes them.

        Only the given rows' frames are fetched. Raises on a dictionary mismatch or a corrupt frame.
        """
        shards = _Shards.open(
            self._folder.uri, json.loads(self._folder.read(_MANIFEST))
        )
        index = self.index() if index is None else index
        output_field = as_schema(field)[0]

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bounds = run_offsets(
                    lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1] // DECODED_IDS
                )
                for chunk in map(batch.slice, bounds, np.diff(bounds)):
                    yield chunk.append_column(
                        output_field.name, func(shards.read(chunk))
                    )

        # The index is far smaller than the shards, so size-based partitioning gives too few tasks.
        n_partitions = max(1, index.select("shard").distinct().count())
        sorted_index = index.repartition(n_partitions, "shard").sortWithinPartitions(
            "shard", "offset"
        )
        return sorted_index.mapInArrow(
            read_partition, StructType([*index.schema, output_field])
        )


@dataclass(frozen=True)
class _Shards:
    """Reads and writes a store's shards from within a task."""

    uri: str
    dictionary: bytes
    dtype: np.dtype

    @classmethod
    def open(cls, uri: str, manifest: dict) -> _Shards:
        fs, root = arrow_filesystem(uri)
        with fs.open_input_stream(f"{root}/dictionary.bin") as source:
            shards = cls(uri, source.read(), np.dtype(manifest["dtype"]))
        if shards.header.hex() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary of {uri} isn't the one that its manifest names"
            )
        return shards

    @property
    def header(self) -> bytes:
        return hashlib.sha256(self.dictionary).digest()

    def create(self) -> None:
        fs, root = arrow_filesystem(self.uri)
        fs.create_dir(f"{root}/shards")
        with fs.open_output_stream(f"{root}/dictionary.bin") as sink:
            sink.write(self.dictionary)

    def write(
        self, batches: Iterator[tuple[pa.Array, RaggedArray]]
    ) -> Iterator[pa.RecordBatch]:
        """Write a partition to a new shard and yield index rows with a shard-relative ``start``."""
        if (first_batch := next(batches, None)) is None:
            return
        fs, root = arrow_filesystem(self.uri)
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        shard_name = f"{partition_id:07d}-{uuid.uuid4().hex}.bin"
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        codec = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        with fs.open_output_stream(f"{root}/shards/{shard_name}") as sink:
            sink.write(self.header)
            for doc_ids, ids in chain([first_batch], batches):
                frames = [
                    codec.compress(document.tobytes()) for document in ids.split()
                ]
                offsets = sink.tell() + lengths_to_offsets(
                    [len(frame) for frame in frames]
                )
                sink.write(b"".join(frames))
                yield pa.record_batch(
                    {
                        "id": doc_ids,
                        "shard": pa.repeat(shard_name, len(frames)),
                        "offset": offsets[:-1],
                        "length": np.diff(offsets),
                        "n_tokens": ids.lengths,
                        "start": tokens_written + ids.offsets[:-1],
                        "part": np.full(len(frames), partition_id, np.int32),
                    }
                )
                tokens_written += len(ids.values)

    def read(self, index: pa.RecordBatch) -> RaggedArray:
        """Return the token ids for the given index rows, fetching contiguous frames in one read."""
        fs, root = arrow_filesystem(self.uri)
        codec = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        rows = index.select(["shard", "offset", "length"]).to_pylist()
        documents = []
        for shard_name, shard_rows in groupby(rows, lambda row: row["shard"]):
            offsets, lengths = np.array(
                [(row["offset"], row["length"]) for row in shard_rows]
            ).T
            runs = run_offsets(offsets - lengths_to_offsets(lengths)[:-1])
            with fs.open_input_file(f"{root}/shards/{shard_name}") as source:
                if source.read_at(len(header := self.header), 0) != header:
                    raise ValueError(
                        f"the shard {shard_name} was written with another dictionary"
                    )
                for offset, sizes in zip(
                    offsets[runs[:-1]], RaggedArray(lengths, runs).split()
                ):
                    raw = np.frombuffer(source.read_at(sizes.sum(), offset), np.uint8)
                    documents += map(
                        codec.decompress,
                        RaggedArray(raw, lengths_to_offsets(sizes)).split(),
                    )
        return RaggedArray.of(
            [np.frombuffer(raw, self.dtype) for raw in documents], self.dtype
        )


def _sample_ids(
    texts: DataFrame, encoder: TextEncoder, max_documents: int
) -> list[bytes]:
    """Sample documents by id hash and return the serialized token ids of their prefixes."""
    id_hash = xxhash64("id")
    modulus = max(1, math.ceil(texts.count() / max_documents))
    prefixes = texts.where(id_hash % modulus == 0).select(
        id_hash.alias("lot"), left("text", lit(SAMPLE_CHARACTERS)).alias("text")
    )
    sample = prefixes.orderBy("lot", "text").limit(max_documents)
    ids = (
        sample.select(token_ids(texts.sparkSession, encoder, "text"))
        .toArrow()
        .column(0)
    )
    return [
        document.values.to_numpy().astype(encoder.dtype).tobytes() for document in ids
    ]


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a dictionary, falling back to the raw samples if there is too little training data."""
    content = b"".join(samples)
    if len(samples) < MIN_DICTIONARY_SAMPLES or len(content) <= DICTIONARY_BYTES:
        return content[:DICTIONARY_BYTES]
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=6).as_bytes()


def _with_global_offsets(index: DataFrame) -> DataFrame:
    """Add the token count of all earlier shards to ``start``. Collects only one row per task."""
    totals = sorted(index.groupBy("part").agg(F.sum("n_tokens")).collect())
    shard_offsets = zip(
        (part for part, _ in totals), accumulate((n for _, n in totals), initial=0)
    )
    shard_offsets = create_small_frame(
        index.sparkSession, list(shard_offsets), "part int, before bigint"
    )
    index = index.join(broadcast(shard_offsets), "part")
    return index.withColumn("start", col("start") + col("before")).drop(
        "part", "before"
    )
