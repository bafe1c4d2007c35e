"""Tests for the CLI commands, run against files in each test's temporary directory."""

import shlex
from datetime import datetime

import pytest

from tableferry.cli import main
from tableferry.sources.catalog import read_table
from tableferry.sources.definitions import StoredCatalog
from tableferry.sources.object_store import ObjectTable
from tests.support import assert_rows, create_df


@pytest.fixture
def run(tmp_path, data_root):
    """Return a CLI runner that expands ``@`` to ``tmp_path`` and ``%`` to the data directory."""

    def run_command(command):
        command = command.replace("@", f"{tmp_path}/").replace(
            "%", f"{data_root}/sf0.001/"
        )
        main(shlex.split(command))

    return run_command


@pytest.fixture(autouse=True)
def keep_session_settings(monkeypatch, spark):
    monkeypatch.setattr("tableferry.cli.build_session", lambda _: spark)


@pytest.mark.parametrize(
    "line",
    [
        "",
        "upsert --source a",
        "load-full --source a --target b --start-type again",
        "plan --name x --data-dir y",
    ],
)
def test_invalid_arguments_exit_with_error(run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code


def test_sync_commands(run, table, tmp_path):
    create_df("k int, v int", (1, 0)).write.parquet(f"{tmp_path}/old")
    create_df("k int, v int", (1, 1), (2, 2)).write.parquet(f"{tmp_path}/new")
    run("adopt --source @old --target @t")
    run("insert-missing --source @new --target @t --keys k --quarantine @q")
    assert_rows(table("t").read(), (1, 0), (2, 2))
    run("upsert --source @new --target @t --keys k --quarantine @q")
    assert_rows(table("t").read(), (1, 1), (2, 2))
    run("load-full --source @old --target @t --start-type reload-target")
    for _ in range(2):
        run("load-new --job j --source @new --position v --target @t --bookmark enable")
    assert_rows(table("t").read(), (1, 0), (1, 1), (2, 2))


def test_replicate_resume_and_export(spark, run, tmp_path):
    command = "replicate --change-log %record_changes.parquet --keys record_id"
    command += " --target @r --quarantine @q --start-type"
    run(
        f"{command} start-replication --source %master_records.parquet --start-time 2024-02-10"
    )
    run(f"{command} resume-processing")
    run("export --table @r --output @files --file-format orc --replica-keys record_id")
    changed_df = spark.read.orc(f"{tmp_path}/files").where("last_seq > 0")
    assert changed_df.columns[-2:] == ["last_seq", "written_by_run"]
    assert changed_df.count() == changed_df.select("record_id").distinct().count() > 0


def test_merge_partner_feed_inserts_new_rows(run, table):
    run("adopt --source %replica_records.parquet --target @cases")
    initial_count = table("cases").read().count()
    run(
        "merge-partner-feed --source %partner_lines.parquet --target @cases --quarantine @q"
    )
    assert table("cases").read().count() > initial_count


def test_ingest_and_load_warehouse_produce_same_message_count(
    spark, run, table, database
):
    run("plan --name stream_insert_missing --data-dir % --output @inbox")
    run(
        f"load-warehouse --source @inbox --database {database} --location @w --quarantine @q1"
    )
    run(
        "ingest --source @inbox --payload payload --fields 'kind string' --target @m"
        " --quarantine @q2 --checkpoint @c --interval '1 minute' --drain"
    )
    assert table("m").read().count() == read_table(spark, database, "messages").count()


def test_copy_clips_copies_files_and_updates_urls(run, table, tmp_path):
    (tmp_path / "in/clips").mkdir(parents=True)
    (tmp_path / "in/clips/a.mp4").write_bytes(b"clip")
    schema = (
        "id int, created_date timestamp_ntz, video_file string, http_tag_url string"
    )
    table("trials", create_df(schema, (1, datetime(2024, 3, 1), "x/clips/a.mp4", None)))

    publish_args = (
        "--marker clips --url-prefix https://example.test/ --run-date 2024-03-01"
    )
    run(
        f"copy-clips --trials @trials --source-folder @in --target-folder @out {publish_args}"
    )
    assert (tmp_path / "out/clips/a.mp4").read_bytes() == b"clip"
    assert_rows(
        table("trials").read().select("http_tag_url"),
        "https://example.test/clips/a.mp4",
    )


def test_crawl_backup_rollback_and_restore(spark, run, tmp_path):
    def get_catalog_tables():
        return StoredCatalog(spark, f"{tmp_path}/catalog").tables()

    (tmp_path / "lake/db/t/dt=1").mkdir(parents=True)
    (tmp_path / "lake/db/t/dt=1/f.json").write_text('{"n": 1}')
    run("crawl --crawler c --folder @lake --catalog @catalog")
    run("back-up --catalog @catalog --database db --crawler c --backup @backup")

    run("roll-back --catalog @catalog --database db --crawler c --cutoff 0")
    assert get_catalog_tables().isEmpty()
    run("restore --catalog @catalog --database db --backup @backup")
    restored_df = get_catalog_tables().select(
        "table_name", "partition_keys", "storage_descriptor.cols"
    )
    assert_rows(restored_df, ("t", ["dt"], [("n", "long")]))
    run(
        "extract --catalog @catalog --database db --table t --predicate dt=1 --output @rows"
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/rows").select("n", "dt"), (1, "1"))


def test_compact_leaves_old_directories_unreferenced(run, table, capsys):
    original_table = table("t", create_df("n int", 1))
    original_table.append(create_df("n int", 2), {"progress": 7})
    run("compact --table @t")
    run("list-unused --table @t")
    assert capsys.readouterr().out.splitlines() == sorted(
        original_table.version.folders
    )
    assert_rows(table("t").read(), 1, 2)
    assert table("t").state == {"progress": 7}


def test_expire_transitions_and_purges_objects(spark, run, tmp_path):
    run("adopt --source %stored_objects.parquet --target @store")
    run("expire --store @store --path lake --manifests @m --move-to cold")
    run("expire --store @store --path '' --manifests @m --exclude-classes cold")
    no_hold_df = (
        ObjectTable(spark, f"{tmp_path}/store")
        .listing()
        .where("legal_hold IS NOT TRUE")
    )
    assert_rows(
        no_hold_df.selectExpr("left(object_key, 5)", "storage_class").distinct(),
        ("lake/", "cold"),
    )
