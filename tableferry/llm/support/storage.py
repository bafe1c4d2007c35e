"""Intermediate tables on shared storage that survive executor loss, and model broadcasting."""

from __future__ import annotations

import pickle
from typing import Any, Self

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tableferry.session import create_workspace, unique_name

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace:
    """A new directory for one operator's tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self._folder = create_workspace(spark, label)

    def table(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to the directory, clean up its shuffle files, and read it back."""
        path = f"{self._folder}/{unique_name('table')}"
        conf = self.spark.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_result(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in its own directory so that it survives scratch space cleanup."""
    return ScratchSpace(df.sparkSession, label).table(df)


def broadcast_with_code(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size object with its code, so executors don't need the code installed."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
