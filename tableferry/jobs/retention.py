"""Retention jobs that purge expired files or transition them to a colder storage class.

Files are selected using only the store listing, and are matched to tables and partitions with an
equi-join on their ancestor folders. Files under legal hold are marked failed and the run continues.

A run first saves its plan to a journal in the manifests folder. It then updates the store and the
catalog, and finally writes ``run=<number>/Success.csv`` and ``Failed.csv``, both folders of CSV
files. If a run is interrupted after updating the store, the next run resumes from the saved plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, explode, isnull, when

from tableferry.functions.object_keys import ancestor_folders, is_under
from tableferry.functions.times import utc_literal
from tableferry.operators.joins import keep_matching
from tableferry.operators.keyed import build_lookup_table
from tableferry.session import run_concurrently
from tableferry.sources.definitions import (
    PARTITION_KEY,
    TABLE_KEY,
    StoredCatalog,
    data_folder,
)
from tableferry.sources.files import write_files
from tableferry.sources.filesystem import Folder
from tableferry.sources.object_store import KEY, ObjectTable
from tableferry.sources.stored_table import BatchId, StoredTable

DEFAULT_RETENTION_HOURS = 168

PURGED = "purged"
MOVED = "moved"
FAILED = "failed"


@dataclass(frozen=True)
class RetentionPolicy:
    """Expires files modified more than ``hours`` before ``now``, except in ``excluded_classes``."""

    now: datetime
    hours: float = DEFAULT_RETENTION_HOURS
    excluded_classes: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.hours < 0:
            raise ValueError(
                f"the retention period can't be negative, got {self.hours}"
            )

    def assess(self, listing: DataFrame, success_outcome: str) -> DataFrame:
        """Return each file's key, size and outcome.

        The outcome is retained, excluded, failed or ``success_outcome``. This has no side effects,
        so it can be used as a dry run.
        """
        cutoff = utc_literal(self.now - timedelta(hours=self.hours))
        outcome = (
            when(isnull("modified_at") | (col("modified_at") >= cutoff), "retained")
            .when(col("storage_class").isin(*self.excluded_classes), "excluded")
            .when(col("legal_hold"), FAILED)
            .otherwise(success_outcome)
        )
        return listing.select(KEY, "size_bytes", outcome.alias("outcome"))

    def sparing(self, storage_class: str) -> RetentionPolicy:
        """Return a copy of this policy that also excludes ``storage_class``."""
        return replace(self, excluded_classes=(*self.excluded_classes, storage_class))


class _RetentionRun:
    """A journaled run. Resumes the previous run if it was interrupted after updating the store."""

    def __init__(self, store: ObjectTable, manifests: str, *request: object):
        self._store = store
        self._manifests = manifests
        self._request = repr(request)
        self._journal = StoredTable(
            store.listing().sparkSession, f"{manifests}/journal"
        )
        last_state = {"run": 0, "done": True, **self._journal.state}
        last_batch = BatchId(self._journal.path, last_state["run"])
        self._resumes = not last_state["done"] and store.has_batch(last_batch)
        if self._resumes and last_state["request"] != self._request:
            raise RuntimeError(
                f"first complete the run that stopped: {last_state['request']}"
            )
        self._batch = last_batch._replace(number=last_state["run"] + last_state["done"])

    def change_store(
        self, plan: DataFrame, apply_change: Callable[..., None]
    ) -> DataFrame:
        """Save the plan to the journal, apply its purges or moves, and return the saved plan."""
        if self._resumes:
            return self._journal.read()
        state = {"run": self._batch.number, "request": self._request, "done": False}
        plan = self._journal.replace(plan, state)
        apply_change(_select_files_by_outcome(plan, PURGED, MOVED), batch=self._batch)
        return plan

    def finish(self) -> None:
        """Write any missing manifests and mark the run as done."""
        journal = self._journal
        plan = self._journal.read()
        folder = Folder(journal.spark, f"{self._manifests}/run={self._batch.number}")
        manifest_dfs = {
            "Success.csv": _select_files_by_outcome(plan, PURGED, MOVED),
            "Failed.csv": _select_files_by_outcome(plan, FAILED),
        }
        write_tasks = [
            partial(
                folder.create_folder, name, partial(write_files, df, file_format="csv")
            )
            for name, df in manifest_dfs.items()
            if not folder.exists(name)
        ]
        run_concurrently(journal.spark, *write_tasks)
        journal.commit(journal.version.folders, plan.schema, {"done": True})


def purge_path(
    store: ObjectTable, path: str, policy: RetentionPolicy, manifests: str
) -> DataFrame:
    """Recursively purge expired files under ``path`` and return each file's outcome."""
    run = _RetentionRun(store, manifests, "purge", path)
    files = store.listing().where(is_under(col(KEY), path))
    outcomes = run.change_store(policy.assess(files, PURGED), store.remove)
    run.finish()
    return outcomes


def transition_path(
    store: ObjectTable,
    path: str,
    storage_class: str,
    policy: RetentionPolicy,
    manifests: str,
) -> DataFrame:
    """Move expired files under ``path`` to ``storage_class`` and return each file's outcome."""
    run = _RetentionRun(store, manifests, "transition", path, storage_class)
    files = store.listing().where(is_under(col(KEY), path))
    transition = partial(store.set_storage_class, storage_class=storage_class)
    outcomes = run.change_store(
        policy.sparing(storage_class).assess(files, MOVED), transition
    )
    run.finish()
    return outcomes


def purge_tables(
    store: ObjectTable,
    catalog: StoredCatalog,
    tables: Column | str,
    policy: RetentionPolicy,
    manifests: str,
    partition_predicate: Column | str | None = None,
) -> DataFrame:
    """Purge expired files from the matching tables and drop fully purged partitions.

    ``tables`` is a predicate on ``db_name`` and ``table_name``. Without a partition predicate,
    files under a table's folder but outside all of its partitions are also purged. Returns one row
    per partition and purged or failed file, with a ``partition_dropped`` flag.
    """
    run = _RetentionRun(store, manifests, "purge tables", tables, partition_predicate)
    partitions = _partition_folders(catalog, tables, partition_predicate)
    folders = partitions.select("folder")
    if partition_predicate is None:
        folders = folders.union(_table_folders(catalog, tables).select("folder"))
    files = _join_files_to_folders(folders, policy.assess(store.listing(), PURGED))
    # Save the partitions in the plan because an interrupted run may have already dropped them.
    plan = run.change_store(
        files.unionByName(partitions, allowMissingColumns=True), store.remove
    )
    files = plan.where(col(KEY).isNotNull()).select(*files.columns)
    partitions = plan.where(col(KEY).isNull()).select(*partitions.columns)
    drop_flags = build_lookup_table(
        files, "folder", partition_dropped=every(col("outcome") == PURGED)
    )
    partitions = partitions.join(drop_flags, "folder")
    catalog.change(delete_partitions=partitions.where("partition_dropped"))
    run.finish()
    return files.where(col("outcome").isin(PURGED, FAILED)).join(partitions, "folder")


def transition_tables(
    store: ObjectTable,
    catalog: StoredCatalog,
    tables: Column | str,
    storage_class: str,
    policy: RetentionPolicy,
    manifests: str,
    partition_predicate: Column | str | None = None,
) -> DataFrame:
    """Move expired files in the matching tables or partitions to ``storage_class``.

    Returns ``file_count``, ``moved_count``, ``failed_count`` and ``moved_bytes`` per table, or per
    partition if a partition predicate is given. A file counts toward every table or partition
    whose folder contains it.
    """
    if partition_predicate is None:
        target_folders = _table_folders(catalog, tables)
    else:
        target_folders = _partition_folders(catalog, tables, partition_predicate)
    run = _RetentionRun(
        store,
        manifests,
        "transition tables",
        tables,
        partition_predicate,
        storage_class,
    )
    files = _join_files_to_folders(
        target_folders, policy.sparing(storage_class).assess(store.listing(), MOVED)
    )
    files = run.change_store(
        files, partial(store.set_storage_class, storage_class=storage_class)
    )
    run.finish()

    is_moved = col("outcome") == MOVED
    metrics = {
        "file_count": count("*"),
        "moved_count": count_if(is_moved),
        "failed_count": count_if(col("outcome") == FAILED),
        "moved_bytes": F.sum(when(is_moved, col("size_bytes"))),
    }
    # Aggregate per folder before joining to avoid fan-out when tables share a folder.
    totals = target_folders.join(
        build_lookup_table(files, "folder", **metrics), "folder", "left"
    )
    return totals.drop("folder").fillna(0, list(metrics))


def _table_folders(catalog: StoredCatalog, tables: Column | str) -> DataFrame:
    return (
        catalog.tables().where(tables).select(*TABLE_KEY, data_folder().alias("folder"))
    )


def _partition_folders(
    catalog: StoredCatalog, tables: Column | str, predicate: Column | str | None
) -> DataFrame:
    partitions = catalog.partitions().where(tables)
    if predicate is not None:
        partitions = partitions.where(predicate)
    return partitions.select(*PARTITION_KEY, data_folder().alias("folder"))


def _join_files_to_folders(folders: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per file and matching ancestor folder in ``folders``."""
    candidates = files.withColumn("folder", explode(ancestor_folders(col(KEY))))
    return keep_matching(candidates, folders, "folder")


def _select_files_by_outcome(plan: DataFrame, *outcomes: str) -> DataFrame:
    """Return the files with any of the given outcomes, deduplicated across folders."""
    matching_files = plan.where(col("outcome").isin(*outcomes))
    return matching_files.select(KEY, "size_bytes", "outcome").distinct()
