"""Tests for bookmark-based incremental reads of tables and files."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from tableferry.jobs.incremental import load_new_files, load_new_rows
from tableferry.sources.bookmarks import (
    BookmarkedRun,
    get_bookmarks_after_run,
    files_read,
)
from tests.support import assert_rows, create_df, create_object_table


def load(table, *numbers, job="job", source="numbers", **mode):
    return load_new_rows(
        job, source, create_df("n int", *numbers), "n", table("output"), **mode
    ).rows


def test_only_committed_enabled_runs_advance_bookmark(table):
    assert_rows(load(table, 9, mode="enable"), 9)
    uncommitted_run = BookmarkedRun(table("output"), "job", "enable")
    uncommitted_run.write(
        uncommitted_run.read_rows("numbers", create_df("n int", 9, 10), "n").rows
    )

    assert_rows(load(table, 9, 10, mode="pause"), 10)
    assert_rows(load(table, 9, 10), 9, 10)
    assert_rows(load(table, 9, 10, 10, mode="enable"), 10, 10)
    assert_rows(load(table, 9, 10, 10, mode="enable"))
    assert_rows(table("output").read(), 9, 10, 10)


def test_bookmarks_are_tracked_per_job_and_source(table):
    load(table, 5, mode="enable")
    assert_rows(load(table, 1, job="other", mode="enable"), 1)
    assert_rows(load(table, 2, source="other", mode="enable"), 2)
    assert_rows(load(table, 5, 6, mode="enable"), 6)


def test_replay_reads_run_range_without_modifying_history(table):
    for max_value in (0, 2, 4, 6):
        load(table, *range(1, max_value + 1), mode="enable")
    source_df = create_df("n int", *range(1, 9))

    for run_range, expected in {
        (2, 3): [3, 4],
        (1, 2): [1, 2],
        (0, 1): [],
        (4, 4): [],
    }.items():
        replay = BookmarkedRun(table("output"), "job", "pause", *run_range)
        assert_rows(replay.read_rows("numbers", source_df, "n").rows, *expected)
        replay.commit()
    bookmarks = [
        get_bookmarks_after_run(table("output"), "job", run).get("numbers")
        for run in range(5)
    ]
    assert (
        bookmarks == [None, None, "2", "4", "6"] and table("output").version.number == 4
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ("pause", 0, None),
        ("pause", None, 1),
        ("enable", 0, 1),
        ("pause", 0, 2),
        ("on",),
    ],
)
def test_rejects_invalid_modes_and_run_ranges(table, arguments):
    load(table, 1, mode="enable")
    with pytest.raises(ValueError):
        BookmarkedRun(table("output"), "job", *arguments)


def test_rejects_nulls_in_bookmark_column(table):
    for _ in range(2):
        with pytest.raises(ValueError, match="holds nulls"):
            load(table, 1, None, mode="enable")
        load(table, 1, mode="enable")


def test_timestamp_bookmark_handles_ambiguous_dst_hour(table):
    df = create_df("at timestamp", datetime(2024, 11, 3, 5, 0, 0, 1, tzinfo=UTC))
    runs = [
        load_new_rows("job", "times", df, "at", table("output"), "enable")
        for _ in range(2)
    ]
    assert [run.count for run in runs] == [1, 0]


def test_files_load_exactly_once_even_if_late_or_previously_unreadable(table, tmp_path):
    def load_files(objects):
        return load_new_files(
            "job",
            "lake",
            create_object_table(tmp_path, objects),
            lit(True),
            table("out"),
        )

    assert load_files({"a": b"1\n \r\n2", "empty": b"", "locked": None})
    updated_objects = {
        "a": b"1\n2",
        "locked": b"3\n",
        "old": {"content": b"4", "at": datetime(1999, 1, 1)},
    }
    assert load_files(updated_objects)
    output_files = sorted(tmp_path.glob("out/**/*.parquet"))
    assert not load_files(updated_objects)

    assert sorted(tmp_path.glob("out/**/*.parquet")) == output_files
    assert_rows(
        table("out").read(), ("a", "1"), ("a", "2"), ("locked", "3"), ("old", "4")
    )
    assert_rows(
        files_read(table("out"), "job", "lake"),
        ("a", 1),
        ("empty", 1),
        ("locked", 2),
        ("old", 2),
    )
