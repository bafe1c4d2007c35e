"""Connections to external systems, defined by a Spark data source name and pass-through options.

Supports any system with a connector on the cluster's classpath, such as a data warehouse,
key-value store, message broker or document store.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SETTINGS_PREFIX = "spark.tableferry.connection"


@dataclass(frozen=True)
class Connection:
    """A data source and its options. Options may contain credentials, so ``repr`` omits them."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> Connection:
        """Load a connection from the ``spark.tableferry.connection.<name>.<option>`` config keys.

        The ``format`` option selects the data source and defaults to ``jdbc``.
        """
        prefix = f"{SETTINGS_PREFIX}.{name}."
        conf_items = spark.conf.getAll.items()
        options = {
            key.removeprefix(prefix): v
            for key, v in conf_items
            if key.startswith(prefix)
        }
        if not options:
            raise KeyError(
                f"no connection named {name!r}; define it with the settings {prefix}*"
            )
        return cls(options.pop("format", "jdbc"), options)

    def save_as(self, spark: SparkSession, name: str) -> None:
        """Register this connection in the session config under ``name``."""
        for key, value in {**self.options, "format": self.format}.items():
            spark.conf.set(f"{SETTINGS_PREFIX}.{name}.{key}", value)

    def read(
        self,
        spark: SparkSession,
        schema: StructType | str | None = None,
        **options: object,
    ) -> DataFrame:
        """Read a DataFrame, with additional options such as the table or topic."""
        return spark.read.load(
            format=self.format, schema=schema, **{**self.options, **options}
        )

    def read_stream(
        self,
        spark: SparkSession,
        schema: StructType | str | None = None,
        **options: object,
    ) -> DataFrame:
        """Read a streaming DataFrame. File sources require a schema; brokers provide their own."""
        reader = spark.readStream
        return reader.load(
            format=self.format, schema=schema, **{**self.options, **options}
        )

    def write(self, df: DataFrame, append: bool = False, **options: object) -> None:
        """Write a DataFrame. Fails if the target already exists, unless ``append`` is set."""
        mode = "append" if append else "errorifexists"
        df.write.save(format=self.format, mode=mode, **{**self.options, **options})
