"""Micro-batch execution with automatic stream restarts on failure.

A failed or interrupted batch is replayed with the same rows and the same ``BatchId``. Steps pass
that ID to ``StoredTable.append_once`` to make their writes idempotent.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tableferry.session import create_small_frame
from tableferry.sources.filesystem import Folder
from tableferry.sources.stored_table import BatchId, StoredTable

log = logging.getLogger(__name__)

MAX_RETRY_LIMIT = 100
METRICS_SCHEMA = (
    "stream_id string, batch_no bigint, record_count bigint, processing_ms bigint"
)

BatchStep = Callable[[DataFrame, BatchId], object]


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for running a streaming query.

    Attributes:
        interval: Trigger interval, such as ``30 seconds``.
        checkpoint: Checkpoint directory on shared storage. Reuse it to resume a job.
        drain: Process all available data in back-to-back batches, then stop.
        max_retries: Maximum number of restarts after consecutive failures.
        retry_waits: Backoff in seconds before each restart. The last value repeats.
        storage_level: Storage level for caching a batch during its step, or None to skip caching.
        metrics: Optional table that receives one ``METRICS_SCHEMA`` row per batch.
    """

    interval: str
    checkpoint: str
    drain: bool = False
    max_retries: int = 3
    retry_waits: Sequence[float] = (1, 2, 5)
    storage_level: StorageLevel | None = field(
        default_factory=lambda: StorageLevel.MEMORY_AND_DISK
    )
    metrics: StoredTable | None = None

    def __post_init__(self) -> None:
        if not self.interval or not self.checkpoint:
            raise ValueError("a stream needs a batch interval and a checkpoint folder")
        if self.max_retries not in range(MAX_RETRY_LIMIT + 1):
            raise ValueError(
                f"max_retries must be a whole number from 0 to {MAX_RETRY_LIMIT}"
            )
        if not self.retry_waits:
            raise ValueError("retry_waits needs at least one value")


def run_batches(stream: DataFrame, step: BatchStep, options: StreamOptions) -> None:
    """Call ``step(batch_df, batch_id)`` on each non-empty batch until the stream stops cleanly.

    A failure restarts the stream from its checkpoint, and a successful batch resets the failure
    count. The error is re-raised once that count exceeds ``options.max_retries``.
    """
    failures = 0

    @cache
    def get_stream_id() -> str:
        # Batch numbers restart for each new checkpoint, so they are only unique per query ID.
        return json.loads(
            Folder(stream.sparkSession, options.checkpoint).read("metadata")
        )["id"]

    def on_batch(batch_df: DataFrame, batch_number: int) -> None:
        nonlocal failures
        _process_batch(batch_df, BatchId(get_stream_id(), batch_number), step, options)
        failures = 0

    trigger = (
        {"availableNow": True}
        if options.drain
        else {"processingTime": options.interval}
    )
    writer = stream.writeStream.foreachBatch(on_batch).trigger(**trigger)
    while True:
        query = writer.start(checkpointLocation=options.checkpoint)
        try:
            query.awaitTermination()
            return
        except StreamingQueryException:
            failures += 1
            if failures > options.max_retries:
                raise
        finally:
            query.stop()
        delay = options.retry_waits[min(failures, len(options.retry_waits)) - 1]
        log.warning(
            "stream failed; retry %d of %d in %s s",
            failures,
            options.max_retries,
            delay,
        )
        time.sleep(delay)


def _process_batch(
    df: DataFrame, batch_id: BatchId, step: BatchStep, options: StreamOptions
) -> None:
    start_time = time.monotonic()
    should_cache = options.storage_level is not None
    if should_cache:
        df.persist(options.storage_level)
    try:
        count = df.count() if should_cache or options.metrics else None
        has_rows = not df.isEmpty() if count is None else count > 0
        if has_rows:
            step(df, batch_id)
    finally:
        if should_cache:
            df.unpersist()
    elapsed_ms = int((time.monotonic() - start_time) * 1000)
    log.info("batch %d: %s records in %d ms", batch_id.number, count, elapsed_ms)
    if options.metrics:
        metrics_df = create_small_frame(
            df.sparkSession, [(*batch_id, count, elapsed_ms)], METRICS_SCHEMA
        )
        options.metrics.append_once(metrics_df, batch_id)
