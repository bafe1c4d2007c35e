"""Discover tables, partitions and columns in a lake of JSON Lines, Parquet, ORC or CSV files.

Under the crawled path, ``DB/NAME/`` is a table's folder, and any subfolders between it and a file
form that file's partition. Tables and partitions are discovered from the file listing alone.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode_outer,
    get,
    length,
    lit,
    regexp_extract,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    try_element_at,
    when,
)

from tableferry.functions import object_keys as keys
from tableferry.functions import variants
from tableferry.functions.arrays import explode_with_index
from tableferry.operators.keyed import build_lookup_table
from tableferry.operators.unbox import json_objects
from tableferry.sources.definitions import (
    CRAWLER_PARAM,
    EXCLUSIONS_PARAM,
    PATH_PARAM,
    STORE_PARAM,
    TABLE_KEY,
)
from tableferry.sources.object_store import CONTENT, KEY, ObjectStore
from tableferry.sources.text_files import explode_object_lines

ALL_FORMATS = ("json", "csv", "parquet", "orc")

# Globs for names that start with "_" or ".", such as marker and temporary files.
HIDDEN_PATH_GLOBS = ("**/_**", "**/.**")


@dataclass(frozen=True)
class Crawler:
    """A named crawler for one path in an object store.

    Attributes:
        table_prefix: Prefix added to a folder name to form the table name.
        exclusions: Globs of files to exclude, relative to the path.
        formats: Data file formats to include, identified by file extension.
        database: If set, all tables use this database and are located directly under the path.
    """

    name: str
    store: ObjectStore
    path: str
    table_prefix: str = ""
    exclusions: Sequence[str] = HIDDEN_PATH_GLOBS
    formats: Sequence[str] = ("json",)
    database: str | None = None

    def find_tables(self) -> DataFrame:
        """Return each table's ``folder``, file totals, ``partition_count`` and ``partition_keys``.

        ``file_format`` is taken from the table's most recently modified file.
        """
        segment = col("level")
        partition_key = when(
            segment.contains("="), substring_index(segment, "=", 1)
        ).alias("key")
        agg_funcs = {
            "file_count": F.sum,
            "total_bytes": F.sum,
            "newest": F.max,
            "partition_count": F.sum,
        }
        # Folders explode to one row per level. Keep stats on the first to avoid double counting.
        first_row_stats = {
            name: when(col("depth") == 0, col(name)) for name in agg_funcs
        }
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        stat_columns = (
            "file_count",
            "total_bytes",
            "newest.last_modified",
            "partition_count",
        )
        keys_with_depth = collect_list(
            when(col("key").isNotNull(), struct("depth", "key"))
        )
        return (
            self._data_folders()
            .withColumn("partition_count", (col("partition_name") != "").cast("int"))
            .select(
                "*", explode_with_index(split("partition_name", "/"), "depth", "level")
            )
            .withColumns(first_row_stats)
            .groupBy(*TABLE_KEY, "folder", partition_key)
            .agg(*agg_exprs, F.min("depth").alias("depth"))
            .groupBy(*TABLE_KEY, "folder")
            .agg(*agg_exprs, sort_array(keys_with_depth)["key"].alias("partition_keys"))
            .select(
                *TABLE_KEY,
                "folder",
                *stat_columns,
                "partition_keys",
                "newest.file_format",
            )
        )

    def find_partitions(self) -> DataFrame:
        """Return each partition that has data, with its table's ``folder`` and its file totals."""
        return self._data_folders().where(col("partition_name") != "")

    def find_columns(self, keep_keyless: bool = False) -> DataFrame:
        """Infer each table's top-level columns from all its JSON records, with counts and types.

        ``col_type`` lists the non-null types, such as ``double|long``, or is ``null``. With
        ``keep_keyless``, records with no keys produce a row with a null ``col_name``.
        """
        is_json = self._is_data_file() & col(KEY).endswith(".json")
        files = self.store.read_text(is_json).withColumns(self._place())
        records = json_objects(
            explode_object_lines(files.select(*TABLE_KEY, CONTENT)), "line_text"
        )
        explode = explode_outer if keep_keyless else F.explode
        members = explode(variants.members(col("line_text"))).alias("col_name", "value")
        value_type = col("kind")
        observed_types = concat_ws(
            "|", *(when(bool_or(value_type == t), t) for t in variants.VALUE_TYPES)
        )
        return (
            records.select(*TABLE_KEY, members)
            .withColumn("kind", variants.json_type(col("value")))
            .groupBy(*TABLE_KEY, "col_name")
            .agg(
                count("*").alias("record_count"),
                count_if(value_type == "null").alias("null_count"),
                when(observed_types == "", "null")
                .otherwise(observed_types)
                .alias("col_type"),
            )
        )

    def folders_with_data(self) -> DataFrame:
        """Return each ``folder`` in the entire store with a data file at a non-hidden subpath."""
        key, parent = col(KEY), col("parent")
        is_data = self._has_format() & keys.is_visible(keys.file_name(key))
        files = (
            self.store.listing()
            .where(is_data)
            .select(keys.parent_folder(key).alias("parent"))
        )
        folders = files.withColumn("folder", F.explode(keys.ancestor_folders(parent)))
        relative_path = substr(parent, length("folder") + 1)
        return build_lookup_table(
            folders.where(keys.is_visible(relative_path)), "folder"
        )

    def table_params(self) -> dict[str, str]:
        """Return the parameters stored with a discovered table so it can be read by name alone."""
        return {
            CRAWLER_PARAM: self.name,
            STORE_PARAM: self.store.address,
            PATH_PARAM: keys.folder_prefix(self.path),
            EXCLUSIONS_PARAM: json.dumps(list(self.exclusions)),
        }

    def _relative_key(self) -> Column:
        return substr(col(KEY), lit(len(keys.folder_prefix(self.path)) + 1))

    def _is_data_file(self) -> Column:
        key = col(KEY)
        relative_key = self._relative_key()
        is_in_table = relative_key.rlike(
            self._table_pattern()
        ) & ~relative_key.contains("//")
        is_excluded = keys.matches_glob(relative_key, self.exclusions)
        return (
            keys.is_under(key, self.path)
            & self._has_format()
            & is_in_table
            & ~is_excluded
        )

    def _place(self) -> dict[str, Column]:
        """Parse the database, table, table folder and partition from a data file's object key."""
        relative_key = self._relative_key()
        folder = regexp_extract(relative_key, self._table_pattern(), 0)
        segments = split(folder, "/")
        return {
            "db_name": lit(self.database) if self.database else get(segments, 0),
            "table_name": concat(
                lit(self.table_prefix), try_element_at(segments, lit(-2))
            ),
            "folder": concat(lit(keys.folder_prefix(self.path)), folder),
            "partition_name": regexp_extract(
                relative_key, f"(?s){self._table_pattern()}(.*)/", 1
            ),
        }

    def _table_pattern(self) -> str:
        return r"\A[^/]++/" if self.database else r"\A[^/]++/[^/]++/"

    def _has_format(self) -> Column:
        return reduce(
            operator.or_, (col(KEY).endswith(f".{name}") for name in self.formats)
        )

    def _data_folders(self) -> DataFrame:
        """Aggregate file statistics for each folder that directly contains data files."""
        location_columns = self._place()
        extension = substring_index(KEY, ".", -1).alias("file_format")
        files = (
            self.store.listing()
            .where(self._is_data_file())
            .withColumns(location_columns)
        )
        return files.groupBy(*location_columns).agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max(struct(col("modified_at").alias("last_modified"), extension)).alias(
                "newest"
            ),
        )
