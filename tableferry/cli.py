"""Command-line interface for running jobs from a scheduler.

Each command is a function whose parameters after ``spark`` become CLI options. Sources are Parquet
paths. Targets, quarantines, stores and catalogs are stored table directories.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from enum import Enum
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs import catalog_sync, replication, retention, snapshots, sync
from tableferry.jobs.assets import ClipCopy, Publishing
from tableferry.jobs.catalog_sync import DeleteBehavior, UpdateBehavior
from tableferry.jobs.database_export import DatabaseCrawler
from tableferry.jobs.discovery import ALL_FORMATS, HIDDEN_PATH_GLOBS, Crawler
from tableferry.jobs.incremental import load_new_rows
from tableferry.jobs.partner_feed import merge_feed
from tableferry.jobs.replication import Replica, StartType
from tableferry.jobs.warehouse import load_messages
from tableferry.plans import find_plans
from tableferry.session import build_session, materialize
from tableferry.sources.bookmarks import BookmarkMode
from tableferry.sources.catalog import read_table
from tableferry.sources.definitions import StoredCatalog
from tableferry.sources.files import write_files
from tableferry.sources.jdbc import Database
from tableferry.sources.object_folder import ObjectFolder
from tableferry.sources.object_store import ObjectTable
from tableferry.sources.stored_table import StoredTable
from tableferry.streaming import jobs as streaming_jobs
from tableferry.streaming.batches import StreamOptions


def adopt(spark: SparkSession, source: str, target: str) -> None:
    """Create a stored table from existing Parquet data without copying it."""
    StoredTable.copy_of(spark, source, target)


def export(
    spark: SparkSession,
    table: str,
    output: str,
    file_format: str = "parquet",
    replica_keys: Sequence[str] = (),
) -> None:
    """Export a stored table to plain files. Replication targets require their key columns."""
    stored_table = StoredTable(spark, table)
    df = (
        Replica(stored_table, replica_keys).read()
        if replica_keys
        else stored_table.read()
    )
    write_files(df, output, file_format)


def compact(spark: SparkSession, table: str) -> None:
    """Compact a stored table into one directory, e.g. after many small streaming appends."""
    stored_table = StoredTable(spark, table)
    stored_table.replace(stored_table.read())


def list_unused(spark: SparkSession, table: str) -> None:
    """List a stored table's unused directories, safe to delete while no job is using the table."""
    for folder in StoredTable(spark, table).unused_folders():
        print(folder)


def insert_missing(
    spark: SparkSession,
    source: str,
    target: str,
    keys: Sequence[str],
    quarantine: str,
    source_connection: str | None = None,
    target_connection: str | None = None,
) -> None:
    """Insert rows missing from the target. Either is a database table if given a connection."""
    source_df = _read_source(spark, source, source_connection, keys)
    quarantine_table = StoredTable(spark, quarantine)
    if target_connection:
        database = Database(spark, target_connection)
        sync.insert_missing_database(
            source_df, database, target, keys, quarantine_table
        )
    else:
        sync.insert_missing(
            source_df, StoredTable(spark, target), keys, quarantine_table
        )


def upsert(
    spark: SparkSession,
    source: str,
    target: str,
    keys: Sequence[str],
    quarantine: str,
    source_connection: str | None = None,
    target_connection: str | None = None,
) -> None:
    """Upsert the source into the target. Either is a database table if given a connection."""
    source_df = _read_source(spark, source, source_connection, keys)
    quarantine_table = StoredTable(spark, quarantine)
    if target_connection:
        database = Database(spark, target_connection)
        sync.upsert_database(source_df, database, target, keys, quarantine_table)
    else:
        sync.upsert(source_df, StoredTable(spark, target), keys, quarantine_table)


def load_full(
    spark: SparkSession, source: str, target: str, start_type: StartType
) -> None:
    """Run a full load or reload of the target."""
    replication.run_full_load(
        spark.read.parquet(source), StoredTable(spark, target), start_type
    )


def replicate(
    spark: SparkSession,
    change_log: str,
    target: str,
    keys: Sequence[str],
    quarantine: str,
    start_type: StartType,
    source: str | None = None,
    start_time: datetime | None = None,
) -> None:
    """Start, resume or reload a replication task (full load plus change data capture)."""
    replication.run_task(
        start_type,
        Replica(StoredTable(spark, target), keys),
        spark.read.parquet(change_log),
        StoredTable(spark, quarantine),
        spark.read.parquet(source) if source else None,
        start_time,
    )


def load_new(
    spark: SparkSession,
    job: str,
    source: str,
    position: str,
    target: str,
    bookmark: BookmarkMode,
) -> None:
    """Append source rows after the job bookmark. Modes other than enable only count the rows."""
    source_df = spark.read.parquet(source)
    load_new_rows(
        job, source, source_df, position, StoredTable(spark, target), bookmark
    )


def merge_partner_feed(
    spark: SparkSession, source: str, target: str, quarantine: str
) -> None:
    """Upsert the latest valid record for each case from a table of partner feed lines."""
    lines_df = spark.read.parquet(source)
    merge_feed(lines_df, StoredTable(spark, target), StoredTable(spark, quarantine))


def load_warehouse(
    spark: SparkSession, source: str, database: str, location: str, quarantine: str
) -> None:
    """Build the message and sample catalog tables from raw device messages."""
    load_messages(
        spark.read.parquet(source), database, location, StoredTable(spark, quarantine)
    )


def ingest(
    spark: SparkSession,
    source: str,
    payload: str,
    fields: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    interval: str,
    clock: str | None = None,
    drain: bool = False,
) -> None:
    """Stream messages with a JSON payload from a directory into a table partitioned by hour."""
    stream_df = spark.readStream.schema(spark.read.parquet(source).schema).parquet(
        source
    )
    quarantine_table = StoredTable(spark, quarantine)
    options = StreamOptions(interval, checkpoint, drain)
    streaming_jobs.ingest_json(
        stream_df, payload, fields, target, quarantine_table, options, clock=clock
    )


def copy_clips(
    spark: SparkSession,
    trials: str,
    source_folder: str,
    target_folder: str,
    marker: str,
    url_prefix: str,
    key_prefix: str = "",
    run_date: date | None = None,
    connection: str | None = None,
) -> None:
    """Publish clips for pending trials. Trials come from a database if a connection is given."""
    source = ObjectFolder(spark, source_folder)
    target = ObjectFolder(spark, target_folder)
    job = ClipCopy(source, target, Publishing(marker, key_prefix, url_prefix))
    run_date = run_date or datetime.now(UTC).date()
    if connection:
        job.run_on_database(Database(spark, connection), trials, run_date)
    else:
        job.run(StoredTable(spark, trials), run_date)


def crawl(
    spark: SparkSession,
    crawler: str,
    folder: str,
    catalog: str,
    path: str = "",
    table_prefix: str = "",
    exclude: Sequence[str] = (),
    on_update: UpdateBehavior = UpdateBehavior.UPDATE_IN_DATABASE,
    on_delete: DeleteBehavior = DeleteBehavior.DEPRECATE_IN_DATABASE,
    partition_scope: str = "false",
    formats: Sequence[str] = ALL_FORMATS,
    database: str | None = None,
) -> None:
    """Crawl a directory into a catalog. Partition deletes are limited by the scope predicate."""
    object_folder = ObjectFolder(spark, folder)
    exclusions = [*HIDDEN_PATH_GLOBS, *exclude]
    file_crawler = Crawler(
        crawler, object_folder, path, table_prefix, exclusions, formats, database
    )
    catalog_sync.crawl(
        file_crawler,
        StoredCatalog(spark, catalog),
        on_update,
        on_delete,
        partition_scope,
    )


def extract(
    spark: SparkSession,
    catalog: str,
    database: str,
    table: str,
    output: str,
    predicate: str | None = None,
) -> None:
    """Export a crawled table to Parquet, optionally filtered by a partition predicate."""
    df = read_table(
        spark, database, table, predicate, catalog=StoredCatalog(spark, catalog)
    )
    write_files(df, output, "parquet")


def export_database(
    spark: SparkSession,
    crawler: str,
    connection: str,
    schema: str,
    catalog: str,
    database: str,
    output: str,
    table_prefix: str = "",
    exclude: Sequence[str] = (),
) -> None:
    """Crawl a database schema into a catalog and export each table to a stored table."""
    database_crawler = DatabaseCrawler(
        crawler, connection, schema, database, table_prefix, exclude
    )
    database_crawler.export(StoredCatalog(spark, catalog), output)


def back_up(
    spark: SparkSession, catalog: str, database: str, crawler: str, backup: str
) -> None:
    """Back up a crawler's tables and partitions."""
    snapshots.back_up(StoredCatalog(spark, catalog), database, crawler, backup)


def restore(spark: SparkSession, catalog: str, database: str, backup: str) -> None:
    """Restore a backup into a catalog database."""
    snapshots.restore(StoredCatalog(spark, catalog), database, backup)


def roll_back(
    spark: SparkSession,
    catalog: str,
    database: str,
    crawler: str,
    cutoff: int,
    backup: str | None = None,
    versions: str | None = None,
) -> None:
    """Roll back the changes a crawler made after a cutoff, given in epoch milliseconds."""
    stored_catalog = StoredCatalog(spark, catalog)
    versions_df = (
        spark.read.parquet(versions) if versions else stored_catalog.versions()
    )
    snapshots.roll_back(stored_catalog, versions_df, database, crawler, cutoff, backup)


def expire(
    spark: SparkSession,
    store: str,
    path: str,
    manifests: str,
    hours: float = retention.DEFAULT_RETENTION_HOURS,
    exclude_classes: Sequence[str] = (),
    move_to: str | None = None,
) -> None:
    """Purge expired objects under a store path, or transition them to another storage class."""
    object_table = ObjectTable(spark, store)
    policy = retention.RetentionPolicy(datetime.now(UTC), hours, exclude_classes)
    if move_to:
        retention.transition_path(object_table, path, move_to, policy, manifests)
    else:
        retention.purge_path(object_table, path, policy, manifests)


def plan(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined plan and either write the result as Parquet or show its first rows."""
    plans = find_plans()
    if name not in plans:
        raise SystemExit(f"no plan named {name}; there are: {', '.join(sorted(plans))}")
    result_df = plans[name](spark, data_dir)
    if output:
        write_files(result_df, output, "parquet")
    else:
        result_df.show()


COMMANDS = (
    adopt,
    export,
    compact,
    list_unused,
    insert_missing,
    upsert,
    load_full,
    replicate,
    load_new,
    merge_partner_feed,
    load_warehouse,
    ingest,
    copy_clips,
    crawl,
    extract,
    export_database,
    back_up,
    restore,
    roll_back,
    expire,
    plan,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command. Exceptions propagate and terminate the process."""
    parser = argparse.ArgumentParser(
        "tableferry", description=__doc__.partition("\n")[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        _add_options(
            subparsers.add_parser(name, help=help_text, description=help_text), command
        )
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tableferry").setLevel(logging.INFO)
    command = options.pop("command")
    command(build_session(f"tableferry {command.__name__}"), **options)


def _read_source(
    spark: SparkSession, source: str, connection: str | None, keys: Sequence[str]
) -> DataFrame:
    """Read Parquet data, or materialize a database read range-partitioned on the first key."""
    if not connection:
        return spark.read.parquet(source)
    database = Database(spark, connection)
    return materialize(
        database.read_key_ranges(database.select(source), keys[0]), "export"
    )


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    parser.set_defaults(command=command)
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        value_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        kwargs = {"type": getattr(value_type, "fromisoformat", value_type)}
        if value_type is bool:
            kwargs = {"action": "store_true"}
        elif get_origin(parameter.annotation) is Sequence:
            kwargs["nargs"] = "+"
        elif issubclass(value_type, Enum):
            kwargs["choices"] = [member.value for member in value_type]
        flag = "--" + parameter.name.replace("_", "-")
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag, required=required, default=parameter.default, **kwargs
        )
