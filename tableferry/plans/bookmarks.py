"""Incremental loads with job bookmarks, simulated over weeks of message and lake file arrivals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tableferry.functions.times import utc_literal
from tableferry.jobs.incremental import load_new_files, load_new_rows
from tableferry.operators.collection import stack_frames
from tableferry.plans.sql_fragments import split_lines_sql
from tableferry.plans.workbench import RunContext
from tableferry.session import create_small_frame
from tableferry.sources.bookmarks import (
    BookmarkedRun,
    get_bookmarks_after_run,
    get_current_bookmark,
    files_read,
)
from tableferry.sources.object_store import KEY
from tableferry.sources.text_files import explode_object_lines

JOB = "weekly_load"
MESSAGES = "device_messages"
LAKE = "lake"


def _arrived_before(timestamp_col: str, cutoff_day: int | None) -> Column:
    """Build a filter for rows that arrived before a day in February 2024. None matches all rows."""
    if cutoff_day is None:
        return lit(True)
    return col(timestamp_col) < utc_literal(datetime(2024, 2, cutoff_day))


def bookmark_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six loads in all three modes, one uncommitted, and report each run's reads and state."""
    ctx = RunContext(spark, data_dir, "incremental")
    messages_df = ctx.load(MESSAGES)
    output = ctx.table("output")
    schedule = [
        (8, "enable"),
        (15, "enable"),
        (22, "pause"),
        (26, "enable"),
        (None, "enable"),
        (None, "disable"),
    ]
    uncommitted_run_no = 2
    run_stats = []
    snapshots = {}
    for run_no, (day, mode) in enumerate(schedule, start=1):
        available_df = messages_df.where(_arrived_before("received_at", day))
        if run_no == uncommitted_run_no:
            run = BookmarkedRun(output, JOB, mode)
            batch = run.read_rows(MESSAGES, available_df, "received_at")
            run.write(batch.rows)
        else:
            batch = load_new_rows(
                JOB, MESSAGES, available_df, "received_at", output, mode
            )
        bookmark = get_current_bookmark(output, JOB, MESSAGES)
        run_stats.append((run_no, batch.count, batch.first, batch.last, bookmark))
        snapshots[str(run_no)] = output.read(messages_df.schema)

    timestamp_cols = ["first_received", "last_received", "bookmark_after"]
    schema = "run_no int, rows_read bigint, " + ", ".join(
        f"{name} string" for name in timestamp_cols
    )
    runs_df = create_small_frame(spark, run_stats, schema)
    runs_df = runs_df.withColumns(
        {name: col(name).cast("timestamp_ntz") for name in timestamp_cols}
    )
    snapshots_df = stack_frames(snapshots, "run_no")
    counts_df = snapshots_df.groupBy(col("run_no").cast("int").alias("run_no")).count()
    committed_rows = zeroifnull("count").alias("committed_rows")
    return runs_df.join(counts_df, "run_no", "left").select(
        *runs_df.columns, committed_rows
    )


BOOKMARKED_RUNS_SQL = """
    WITH runs(run_no, read_from, read_until, committed_until) AS (VALUES
        (1, '-infinity', '2024-02-08', '2024-02-08'),
        (2, '2024-02-08', '2024-02-15', '2024-02-08'),
        (3, '2024-02-08', '2024-02-22', '2024-02-08'),
        (4, '2024-02-08', '2024-02-26', '2024-02-26'),
        (5, '2024-02-26', 'infinity', 'infinity'),
        (6, '-infinity', 'infinity', 'infinity'))
    SELECT run_no, seen.*, kept.*
    FROM runs,
         (SELECT count(*) AS rows_read, min(received_at) AS first_received,
                 max(received_at) AS last_received
          FROM device_messages
          WHERE received_at >= read_from::TIMESTAMP AND received_at < read_until::TIMESTAMP) seen,
         (SELECT max(received_at) AS bookmark_after, count(*) AS committed_rows
          FROM device_messages WHERE received_at < committed_until::TIMESTAMP) kept"""


def bookmark_range_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit four runs, then replay the second and third without advancing the bookmark."""
    ctx = RunContext(spark, data_dir, "replay")
    messages_df = ctx.load(MESSAGES)
    output = ctx.table("output")
    for day in (8, 15, 22, None):
        run = BookmarkedRun(output, JOB, "enable")
        run.read_rows(
            MESSAGES,
            messages_df.where(_arrived_before("received_at", day)),
            "received_at",
        )
        run.commit()

    replay_run = BookmarkedRun(output, JOB, "pause", replay_from=1, replay_to=3)
    replayed_df = replay_run.read_rows(MESSAGES, messages_df, "received_at").rows
    second_bookmark = lit(get_bookmarks_after_run(output, JOB, 2).get(MESSAGES)).cast(
        "timestamp_ntz"
    )
    first_run = (
        when(col("received_at") <= second_bookmark, 2).otherwise(3).alias("first_run")
    )
    return replayed_df.select(
        "message_id", "device_id", "received_at", "payload", first_run
    )


REPLAYED_MESSAGES_SQL = """
    SELECT message_id, device_id, received_at, payload,
           if(received_at < '2024-02-15', 2, 3) AS first_run
    FROM device_messages WHERE received_at >= '2024-02-08' AND received_at < '2024-02-22'"""


def bookmark_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lake files incrementally in four runs, one of them retried, and count lines per file."""
    ctx = RunContext(spark, data_dir, "new_files")
    store, output = ctx.store(), ctx.table("output")
    is_lake_json = col(KEY).startswith("lake/") & col(KEY).endswith(".json")
    first_filter, second_filter = (
        is_lake_json & _arrived_before("modified_at", day) for day in (15, 24)
    )

    load_new_files(JOB, LAKE, store, first_filter, output)
    uncommitted_run = BookmarkedRun(output, JOB, "enable")
    if (files_df := uncommitted_run.read_files(LAKE, store, second_filter)) is not None:
        uncommitted_run.write(explode_object_lines(files_df))
    for file_filter in (second_filter, is_lake_json, is_lake_json):
        load_new_files(JOB, LAKE, store, file_filter, output)

    line_counts_df = (
        output.read(f"{KEY} string").groupBy(KEY).agg(count("*").alias("line_count"))
    )
    return (
        files_read(output, JOB, LAKE)
        .join(line_counts_df, KEY, "left")
        .fillna(0, ["line_count"])
    )


LOADED_FILES_SQL = f"""
    WITH files AS (
        SELECT * FROM stored_objects WHERE object_key LIKE 'lake/%.json' AND content_bytes NOTNULL)
    SELECT object_key,
           CASE WHEN files.modified_at < '2024-02-15' THEN 1
                WHEN files.modified_at < '2024-02-24' THEN 2 ELSE 3 END AS run_no,
           count(line) AS line_count
    FROM files LEFT JOIN ({split_lines_sql("SELECT * FROM files")}) USING (object_key)
    GROUP BY ALL"""
