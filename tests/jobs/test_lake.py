"""Tests for snapshot, retention and crawler jobs, based on the final catalog and store state."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit

from tableferry.jobs import catalog_sync, retention, snapshots
from tableferry.jobs.discovery import HIDDEN_PATH_GLOBS, Crawler
from tableferry.plans.workbench import RunContext
from tableferry.sources.definitions import (
    CRAWLER_PARAM,
    PARTITION_SCHEMA,
    TABLE_SCHEMA,
    StoredCatalog,
    is_written_by_crawler,
)
from tableferry.sources.files import read_files
from tableferry.sources.filesystem import Folder
from tableferry.sources.object_store import ObjectTable
from tests.support import assert_rows, create_df, create_object_table

NOW = datetime(2024, 3, 2)
POLICY = retention.RetentionPolicy(NOW, excluded_classes=["archive"])


def table_row(name, folder=None, cols=None, crawler="c", updated=1):
    return (
        name,
        "db",
        None,
        None,
        0,
        updated,
        (folder, "json", cols),
        [],
        {CRAWLER_PARAM: crawler},
    )


def partition_row(table, name, folder=None, created=None):
    return table, "db", name, [name], created, (folder, "json", None)


@pytest.fixture
def catalog_of(spark, tmp_path):
    def create_catalog(tables=(), partitions=()):
        catalog = StoredCatalog(spark, f"{tmp_path}/catalog")
        catalog.change(put_tables=create_df(TABLE_SCHEMA, *tables))
        catalog.change(put_partitions=create_df(PARTITION_SCHEMA, *partitions))
        return catalog

    return create_catalog


@pytest.fixture
def stopping_after(monkeypatch):
    """Return a context manager that injects a failure after `steps` file or folder commits."""

    @contextmanager
    def fail_after(steps):
        call_counter = count()

        def inject_failure(method):
            return lambda *args: method(*args) if next(call_counter) < steps else 1 / 0

        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            for name in ("create", "create_folder"):
                patch.setattr(Folder, name, inject_failure(getattr(Folder, name)))
            yield

    return fail_after


def manifest(spark, base_dir, run, name):
    return read_files(
        spark, f"{base_dir}/manifests/run={run}/{name}.csv", "csv"
    ).select("object_key")


def test_restore_into_empty_catalog_preserves_all_fields(spark, data_dir, tmp_path):
    source = RunContext(spark, data_dir, "test").catalog()
    target = StoredCatalog(spark, f"{tmp_path}/new")
    snapshots.back_up(source, "telemetry", "nightly", f"{tmp_path}/backup")
    for _ in range(2):
        snapshots.restore(target, "telemetry", f"{tmp_path}/backup")

    tables = (
        source.tables()
        .where(is_written_by_crawler("nightly"))
        .where("db_name = 'telemetry'")
    )
    partitions = source.partitions().join(
        tables, ["table_name", "db_name"], "left_semi"
    )
    assert_rows(target.tables(), *tables.collect())
    assert_rows(target.partitions(), *partitions.collect())


def test_restore_from_corrupt_backup_leaves_catalog_unchanged(catalog_of, tmp_path):
    # The truncated second envelope is synthetic test data.
    envelope = (
        '{"entity_type":"tableToDelete","db_name":"db","entities":[{"table_name":"t"}]}'
    )
    (tmp_path / "backup.json").write_text(f"{envelope}\n{envelope[:50]}")
    catalog = catalog_of([table_row("t")])
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        snapshots.restore(catalog, "db", f"{tmp_path}/backup.json")
    assert_rows(catalog.tables().select("table_name"), "t")


def test_rollback_reverts_changes_and_restore_reapplies_them(catalog_of, tmp_path):
    tables = [
        table_row("old", "now", updated=11),
        table_row("new", updated=11),
        table_row("x", crawler="C"),
    ]
    partitions = [
        ("old", "at", 10),
        ("old", "after", 11),
        ("old", "unknown", None),
        ("x", "other", 11),
    ]
    catalog = catalog_of(
        tables, [partition_row(t, name, created=ts) for t, name, ts in partitions]
    )
    history = [
        table_row("old", folder, updated=10) for folder in ("tied", "tied later")
    ] + tables
    versions = create_df(
        f"version_id int, {TABLE_SCHEMA}", *((i, *row) for i, row in enumerate(history))
    )

    snapshots.roll_back(catalog, versions, "db", "c", 10, f"{tmp_path}/backup")
    locations = catalog.tables().select("table_name", "storage_descriptor.folder")
    assert_rows(locations, ("old", "tied later"), ("x", None))
    assert_rows(catalog.partitions().select("partition_name"), "at", "unknown", "other")

    snapshots.restore(catalog, "db", f"{tmp_path}/backup")
    assert_rows(catalog.tables(), *tables)
    assert catalog.partitions().count() == len(partitions)


@pytest.mark.parametrize("steps", range(5))
def test_interrupted_rollback_preserves_original_backup(
    catalog_of, tmp_path, stopping_after, steps
):
    table = table_row("t", updated=11)
    partition = partition_row("t", "p", created=11)
    catalog_of([table], [partition])

    def run_rollback():
        catalog = catalog_of()
        snapshots.roll_back(
            catalog, catalog.versions(), "db", "c", 10, f"{tmp_path}/backup"
        )
        return catalog

    with stopping_after(steps):
        run_rollback()
    catalog = run_rollback()
    assert catalog.tables().isEmpty() and catalog.partitions().isEmpty()
    snapshots.restore(catalog, "db", f"{tmp_path}/backup")
    assert_rows(catalog.tables(), table)
    assert_rows(catalog.partitions(), partition)
    with pytest.raises(FileExistsError):
        run_rollback()


def test_catalog_tracks_table_version_history(catalog_of):
    assert catalog_of().versions().isEmpty()
    catalog = catalog_of(
        [table_row("t", "first", updated=1), table_row("u", updated=1)]
    )
    catalog.change(
        put_tables=create_df(TABLE_SCHEMA, table_row("t", "second", updated=20))
    )
    versions = catalog.versions()
    assert_rows(
        versions.select("version_id", "table_name"), (1, "t"), (2, "t"), (2, "u")
    )

    snapshots.roll_back(catalog, versions, "db", "c", 10)
    assert_rows(catalog.tables().select("storage_descriptor.folder"), "first", None)


def test_empty_change_sets_write_no_files(catalog_of, tmp_path):
    catalog = catalog_of([table_row("t")])
    paths_before = sorted(tmp_path.glob("catalog/**/*"))
    snapshots.roll_back(
        catalog, create_df(f"version_id int, {TABLE_SCHEMA}"), "db", "c", 10
    )
    assert sorted(tmp_path.glob("catalog/**/*")) == paths_before


def test_purge_retains_recent_excluded_and_legal_hold_files(spark, tmp_path):
    cutoff = NOW - timedelta(hours=168)
    retained = {
        "p/boundary": {"at": cutoff},
        "p/archived": {"storage_class": "archive"},
        "p/held": {"legal_hold": True},
        "p/of unknown age": {"at": None},
        "p-2/outside": {},
    }
    expired = {'p/a/"b", c': {"at": cutoff - timedelta(microseconds=1)}, "p/empty": b""}
    store = create_object_table(tmp_path, retained | expired)
    for _ in range(2):
        retention.purge_path(store, "p", POLICY, f"{tmp_path}/manifests")

    assert_rows(store.read(lit(True)).select("object_key"), *retained)
    assert_rows(manifest(spark, tmp_path, 1, "Success"), *expired)
    assert_rows(manifest(spark, tmp_path, 2, "Success"))
    for run in (1, 2):
        assert_rows(manifest(spark, tmp_path, run, "Failed"), "p/held")


@pytest.mark.parametrize("steps", range(6))
def test_interrupted_purge_completes_on_retry(
    spark, catalog_of, tmp_path, stopping_after, steps
):
    files = {"t/gone/a": {}, "t/held/a": {"legal_hold": True}}
    path = create_object_table(tmp_path, files).address.partition(":")[2]
    catalog_of([], [partition_row("t", name, f"t/{name}") for name in ("gone", "held")])

    def run_purge():
        store = ObjectTable(spark, path)
        manifest_dir = f"{tmp_path}/manifests"
        db_filter = col("db_name") == "db"
        return retention.purge_tables(
            store, catalog_of(), db_filter, POLICY, manifest_dir
        )

    with stopping_after(steps):
        run_purge()
    result = run_purge().select("partition_name", "partition_dropped")
    assert_rows(result, ("gone", True), ("held", False))
    assert_rows(ObjectTable(spark, path).listing().select("object_key"), "t/held/a")
    assert_rows(catalog_of().partitions().select("partition_name"), "held")
    assert_rows(manifest(spark, tmp_path, "*", "Success"), "t/gone/a")
    assert_rows(manifest(spark, tmp_path, "*", "Failed"), "t/held/a")


def test_interrupted_run_must_complete_before_different_operation(
    spark, tmp_path, stopping_after
):
    store = create_object_table(tmp_path, {"p/a": {}})
    manifest_dir = f"{tmp_path}/manifests"
    with stopping_after(2):
        retention.transition_path(store, "p", "cold", POLICY, manifest_dir)
    with pytest.raises(RuntimeError, match="first complete"):
        retention.purge_path(store, "p", POLICY, manifest_dir)
    outcomes = retention.transition_path(store, "p", "cold", POLICY, manifest_dir)
    assert_rows(outcomes, ("p/a", 1, "moved"))
    assert_rows(manifest(spark, tmp_path, "*", "Success"), "p/a")


def test_purge_drops_only_fully_purged_partitions(catalog_of, tmp_path):
    files = {
        "t/gone/x/a": {},
        "t/part/a": {},
        "t/part/b": {"at": NOW},
        "t/skip/a": {},
        "t/loose": {},
    }
    store = create_object_table(tmp_path, files)
    manifest_dir = f"{tmp_path}/manifests"
    names = ["gone", "gone/x", "part", "skip", "empty"]
    catalog = catalog_of(
        [table_row("t", "t")], [partition_row("t", n, f"t/{n}") for n in names]
    )

    retention.purge_tables(
        store, catalog, "table_name = 't'", POLICY, manifest_dir, "part_values[0] < 's'"
    )
    assert_rows(store.listing().select("object_key"), "t/part/b", "t/skip/a", "t/loose")
    assert_rows(catalog.partitions().select("partition_name"), "part", "skip", "empty")

    retention.purge_tables(store, catalog, "table_name = 't'", POLICY, manifest_dir)
    assert_rows(store.listing().select("object_key"), "t/part/b")
    assert_rows(catalog.partitions().select("partition_name"), "part", "empty")


def test_shared_file_is_counted_per_table_and_transitioned_once(catalog_of, tmp_path):
    store = create_object_table(
        tmp_path, {"a/b/c": b"123", "a/held": {"legal_hold": True}, "ab/c": {}}
    )
    catalog = catalog_of(
        [table_row("a", "a"), table_row("b", "a/b/"), table_row("none")]
    )

    def run_transition():
        return retention.transition_tables(
            store, catalog, "true", "cold", POLICY, f"{tmp_path}/m"
        )

    assert_rows(
        run_transition().drop("db_name"),
        ("a", 2, 1, 1, 3),
        ("b", 1, 1, 0, 3),
        ("none", 0, 0, 0, 0),
    )
    assert_rows(run_transition().select("moved_count"), 0, 0, 0)
    assert_rows(store.read(col("storage_class") == "cold"), ("a/b/c", b"123"))


def test_transition_applies_partition_predicate(catalog_of, tmp_path):
    store = create_object_table(tmp_path, {"t/old/f": {}, "t/new/f": {}})
    catalog = catalog_of(
        [], [partition_row("t", name, f"t/{name}") for name in ("old", "new")]
    )
    totals = retention.transition_tables(
        store,
        catalog,
        "true",
        "cold",
        POLICY,
        f"{tmp_path}/m",
        "partition_name = 'old'",
    )
    assert_rows(totals.select("partition_name", "moved_count"), ("old", 1))
    storage_classes = store.listing().select("object_key", "storage_class")
    assert_rows(storage_classes, ("t/old/f", "cold"), ("t/new/f", None))


def test_crawl_is_idempotent(catalog_of, tmp_path):
    data_keys = [
        "l/db/t/y=1/x=a=b/f.json",
        "l/db/t/x=2/plain/f.json",
        "l/db/t/f.json",
        "l/db/u/f.json",
    ]
    ignored_keys = [
        "l/db/f.json",
        "l/db/v/_tmp/f.json",
        "l/db/v//f.json",
        "l/db/v/f.txt",
        "l/db/old/f.json",
    ]
    store = create_object_table(tmp_path, dict.fromkeys(data_keys + ignored_keys, b""))
    crawler = Crawler(
        "c", store, "l", "raw_", exclusions=[*HIDDEN_PATH_GLOBS, "*/old/**"]
    )
    catalog = catalog_of(
        [], [partition_row("raw_t", "stale"), partition_row("foreign", "p")]
    )

    for is_new, actions in [
        (True, ["add", "add", "delete"]),
        (False, ["keep", "keep"]),
    ]:
        assert_rows(
            catalog_sync.add_new_tables(crawler, catalog).select("is_new"),
            is_new,
            is_new,
        )
        result = catalog_sync.sync_partitions(
            crawler, catalog, scope="table_name LIKE 'raw%'"
        )
        assert_rows(result.select("crawl_action"), *actions)

    tables = (
        catalog.tables()
        .where(is_written_by_crawler("c"))
        .select("storage_descriptor.folder", "partition_keys")
    )
    assert_rows(tables, ("l/db/t/", ["x", "y"]), ("l/db/u/", []))
    assert_rows(
        catalog.partitions().select("part_values"), ["1", "a=b"], ["2", "plain"], ["p"]
    )


def test_schema_drift_is_logged_or_applied(catalog_of, tmp_path):
    json_lines = b'{"kept": null, "n": 1}\n{"n": 1.0, "N": "x"}'
    store = create_object_table(
        tmp_path,
        {"db/t/f.json": json_lines, "db/bare/f.json": b"{}", "db/junk/f.json": b"["},
    )
    cols = [
        ("n", "long"),
        ("gone", None),
        (None, "long"),
        ("kept", "string"),
        ("n", "double|long"),
    ]
    tables = [
        table_row("t", cols=cols),
        *(table_row(n, cols=cols[:1]) for n in ("bare", "junk")),
    ]
    crawler = Crawler("c", store, "")
    catalog = catalog_of(tables)

    drift = catalog_sync.sync_columns(crawler, catalog, "LOG").select(
        "table_name", "col_name", "drift"
    )
    changes = [("t", "n", "retyped"), ("t", "gone", "removed"), ("t", "N", "added")]
    assert_rows(drift, *changes, ("bare", "n", "removed"))
    assert_rows(catalog.tables(), *tables)

    other_crawler = Crawler("other", store, "")
    catalog_sync.sync_columns(
        other_crawler, catalog, "UPDATE_IN_DATABASE", only_own=True
    )
    assert_rows(catalog.tables(), *tables)

    catalog_sync.sync_columns(crawler, catalog, "UPDATE_IN_DATABASE")
    updated_cols = [("n", "double|long"), ("kept", "string"), ("N", "string")]
    assert_rows(
        catalog.tables().select("storage_descriptor.cols"), updated_cols, [], cols[:1]
    )
    assert catalog_sync.sync_columns(crawler, catalog, "LOG").isEmpty()
    with pytest.raises(ValueError):
        catalog_sync.sync_columns(crawler, catalog, "DELETE_FROM_DATABASE")


def test_tables_without_data_are_logged_deprecated_or_deleted(catalog_of, tmp_path):
    tables = [
        table_row("full", "_a"),
        table_row("gone", "b/"),
        table_row("foreign", crawler="x"),
    ]
    catalog = catalog_of(
        tables, [partition_row("full", "p"), partition_row("gone", "p")]
    )

    def sync_and_get_deprecated(behavior, *extra_keys):
        store = create_object_table(
            tmp_path, dict.fromkeys(["_a/x/f.json", "b/_x/f.json", *extra_keys], b"")
        )
        catalog_sync.handle_missing_tables(Crawler("c", store, ""), catalog, behavior)
        return catalog.tables().where(catalog_sync.is_deprecated()).select("table_name")

    assert_rows(sync_and_get_deprecated("LOG"))
    assert_rows(sync_and_get_deprecated("DEPRECATE_IN_DATABASE"), "gone")
    assert_rows(sync_and_get_deprecated("DEPRECATE_IN_DATABASE", "b/back.json"))
    original_tables = create_df(TABLE_SCHEMA, *tables).drop("update_time")
    assert_rows(catalog.tables().drop("update_time"), *original_tables.collect())
    assert_rows(
        catalog.versions().select("table_name"), "full", "foreign", *["gone"] * 3
    )
    sync_and_get_deprecated("DELETE_FROM_DATABASE")
    assert_rows(catalog.tables().select("table_name"), "full", "foreign")
    assert_rows(catalog.partitions().select("table_name"), "full")
    with pytest.raises(ValueError):
        sync_and_get_deprecated("UPDATE_IN_DATABASE")
