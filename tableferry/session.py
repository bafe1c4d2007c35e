"""Helpers for Spark sessions, workspaces on shared storage and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.functions.types import as_schema

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

# Spark uses the JVM's default charset for variant strings and its time zone for JDBC timestamps.
JVM_OPTIONS = "-Dfile.encoding=UTF-8 -Duser.timezone=UTC"

DEFAULT_SETTINGS = {
    "spark.driver.defaultJavaOptions": JVM_OPTIONS,
    "spark.executorEnv.JDK_JAVA_OPTIONS": JVM_OPTIONS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tableferry",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession that defaults to UTC and adaptive skew join handling."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**DEFAULT_SETTINGS, **(extra_conf or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def unique_name(label: str) -> str:
    """Generate a unique name that is valid for directories, tables and databases."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def create_workspace(spark: SparkSession, label: str) -> str:
    """Return a new workspace path under the cluster's shared checkpoint directory.

    A checkpoint directory is required except in local mode, which falls back to a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableferry-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{unique_name(label)}"


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    Unlike caching, this survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = frame.sparkSession
    path = create_workspace(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def create_small_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from in-memory rows, such as a log entry."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Exceptions propagate only after all actions have finished, so nothing is left running.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
