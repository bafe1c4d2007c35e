"""Job bookmarks that track progress per source for incremental reads.

A run's output and bookmarks are committed atomically. If a run fails before the commit, neither is
published, so the next run reprocesses the same rows without creating duplicates.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, date_format, lit, raise_error
from pyspark.sql.types import DataType, TimestampType

from tableferry.functions.paths import column
from tableferry.session import materialize, create_small_frame, unique_name
from tableferry.sources.object_store import CONTENT, KEY, ObjectStore
from tableferry.sources.stored_table import StoredTable, align_to_schema

Bookmarks = dict[str, Any]


class BookmarkMode(StrEnum):
    """Whether a run applies and advances bookmarks, only applies them, or ignores them."""

    ENABLE = "enable"
    PAUSE = "pause"
    DISABLE = "disable"


@dataclass(frozen=True)
class Increment:
    """An incremental batch of rows, with its min and max bookmark values as strings."""

    rows: DataFrame
    count: int
    first: str | None
    last: str | None


class BookmarkedRun:
    """A single job run. Read the sources, ``write`` the results, then ``commit``.

    Bookmarks are stored in the output table's state, per job and source. In pause mode, pass
    committed run numbers as ``replay_from`` (exclusive) and ``replay_to`` (inclusive) to reprocess
    the input of the runs in that range.
    """

    def __init__(
        self,
        output: StoredTable,
        job: str,
        mode: BookmarkMode | str = BookmarkMode.DISABLE,
        replay_from: int | None = None,
        replay_to: int | None = None,
    ):
        self.output = output
        self.job = job
        self.mode = BookmarkMode(mode)
        if (replay_from is None) != (replay_to is None):
            raise ValueError("a replay needs both of its bounds")
        if replay_from is not None and self.mode != BookmarkMode.PAUSE:
            raise ValueError("a replay is possible only in pause mode")
        job_state = _get_job_state(output.state, job)
        self.number: int = job_state["run"] + 1
        self._marks: Bookmarks = dict(job_state["marks"])
        self._after: Bookmarks = (
            {} if self.mode == BookmarkMode.DISABLE else job_state["marks"]
        )
        self._up_to: Bookmarks | None = None
        if replay_from is not None:
            if not 0 <= replay_from <= replay_to < self.number:
                raise ValueError(
                    f"{job} has no committed runs from {replay_from} to {replay_to}"
                )
            self._after = get_bookmarks_after_run(output, job, replay_from)
            self._up_to = get_bookmarks_after_run(output, job, replay_to)
        self._staged: list[str] = []
        self._schema = output.version.schema

    def read_rows(self, source: str, df: DataFrame, bookmark_key: str) -> Increment:
        """Read the rows after the bookmark. ``bookmark_key`` must be monotonically increasing."""
        key_col = column(bookmark_key)
        data_type = df.schema[bookmark_key].dataType
        if source in self._after:
            df = df.where(
                key_col.isNull() | (key_col > lit(self._after[source]).cast(data_type))
            )
        if self._up_to is not None:
            df = df.where(key_col <= lit(self._up_to.get(source)).cast(data_type))
        bounds = (
            _serialize_position(agg, data_type)
            for agg in (F.min(key_col), F.max(key_col))
        )
        count, non_null_count, low, high = df.agg(
            F.count("*"), F.count(key_col), *bounds
        ).first()
        if non_null_count < count:
            raise ValueError(
                f"{source} can't be bookmarked by {bookmark_key}, which holds nulls"
            )
        if count:
            self._marks[source] = high
        # Cap at the high-water mark so rows that arrive later are left for the next run.
        return Increment(
            df.where(key_col <= lit(high).cast(data_type)), count, low, high
        )

    def read_files(
        self, source: str, store: ObjectStore, predicate: Column
    ) -> DataFrame | None:
        """Return the text of new, readable objects matching a predicate, or None if there are none.

        New files are detected by key rather than timestamp, so late-arriving files are still read.
        The bookmark points to a single table of all keys processed so far.
        """
        processed_df = _read_file_keys(self.output, self._after.get(source))
        if self._up_to is None:
            keys_df = store.readable(predicate, except_keys=processed_df)
        else:
            keys_df = _read_file_keys(self.output, self._up_to.get(source)).join(
                processed_df, KEY, "left_anti"
            )
            keys_df = keys_df.join(
                store.listing().where(predicate), KEY, "left_semi"
            ).select(KEY)
        if keys_df.isEmpty():
            return None
        if self.mode == BookmarkMode.ENABLE:
            self._marks[source] = keys_dir = f"files_read/{unique_name('run')}"
            all_keys_df = processed_df.union(
                keys_df.withColumn("run_no", lit(self.number))
            )
            all_keys_df.write.parquet(self.output.absolute(keys_dir))
            keys_df = _read_file_keys(self.output, keys_dir).where(
                col("run_no") == self.number
            )
        else:
            keys_df = materialize(keys_df, "new_files")
        error = raise_error(concat(col(KEY), lit(" became unreadable during the run")))
        return store.read_text(predicate, keys_df).withColumn(
            CONTENT, coalesce(CONTENT, error)
        )

    def write(self, df: DataFrame) -> None:
        """Stage rows to be appended to the output table on commit."""
        self._schema = self._schema or df.schema
        self._staged.append(self.output.stage(align_to_schema(df, self._schema)))

    def commit(self) -> None:
        """Commit the staged rows. In enable mode, advance the bookmarks in the same commit."""
        state = {}
        if self.mode == BookmarkMode.ENABLE:
            state[_state_key(self.job)] = {"run": self.number, "marks": self._marks}
        if state or self._staged:
            self.output.commit(
                [*self.output.version.folders, *self._staged], self._schema, state
            )
        self._staged = []


def get_current_bookmark(output: StoredTable, job: str, source: str) -> Any:
    """Return the job's latest committed bookmark for a source, or None."""
    return _get_job_state(output.state, job)["marks"].get(source)


def files_read(output: StoredTable, job: str, source: str) -> DataFrame:
    """Return the ``object_key`` and ``run_no`` of each file read by the job's committed runs."""
    return _read_file_keys(output, get_current_bookmark(output, job, source))


def get_bookmarks_after_run(
    output: StoredTable, job: str, run_number: int
) -> Bookmarks:
    """Return each source's bookmark as of a committed run, by binary search over table versions."""

    def get_job_state_at(version: int) -> dict[str, Any]:
        return _get_job_state(output.state_at(version) if version else {}, job)

    versions = range(output.version.number + 1)
    version = bisect_left(
        versions, run_number, key=lambda v: get_job_state_at(v)["run"]
    )
    if version not in versions:
        raise ValueError(f"{job} has no committed run {run_number}")
    return get_job_state_at(version)["marks"]


def _get_job_state(state: Mapping[str, Any], job: str) -> dict[str, Any]:
    return state.get(_state_key(job), {"run": 0, "marks": {}})


def _state_key(job: str) -> str:
    return f"bookmark:{job}"


def _read_file_keys(output: StoredTable, keys_dir: str | None) -> DataFrame:
    schema = f"{KEY} string, run_no int"
    if not keys_dir:
        return create_small_frame(output.spark, [], schema)
    return output.spark.read.schema(schema).parquet(output.absolute(keys_dir))


def _serialize_position(position: Column, data_type: DataType) -> Column:
    """Serialize a bookmark position to a string that round-trips in any session time zone."""
    if isinstance(data_type, TimestampType):
        return date_format(position, "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX")
    return position.cast("string")
