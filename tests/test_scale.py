"""Scalability tests: skewed keys are split across tasks, and scans avoid unnecessary work.

Spark's size thresholds are lowered so that small DataFrames get the same plans as large datasets.
"""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64
from tableferry.operators import envelopes, keyed
from tableferry.plans import choices, files, find_plans, nested, unbox
from tableferry.sources.files import write_files
from tests.support import assert_matches_sql, get_physical_plan, settings
from tests.test_plans_match_sql import PLANS_WITH_SQL

ROWS = 240_000

LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("k")
    df = spark.range(ROWS, numPartitions=16)
    return df.select(key, xxhash64("id").alias("v"), lit(1).alias("t"))


@pytest.fixture
def cool(spark):
    """Return an unskewed DataFrame with one row per even key."""
    return spark.range(0, ROWS, 2).selectExpr("id AS k", "id AS t")


@pytest.fixture(scope="module")
def tables_of_many_files(spark, data_root, tmp_path_factory):
    """Write tables with one file per core to mimic large tables, and return their directory."""
    data_dir = tmp_path_factory.mktemp("many_files")
    num_cores = spark.sparkContext.defaultParallelism
    for name in ("device_messages", "partner_lines", "stored_objects", "trial_reports"):
        df = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        df.repartition(num_cores).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def get_max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            lambda df, _: keyed.split_by_key_uniqueness(df, "k")[1], id="repeated keys"
        ),
        pytest.param(
            lambda df, _: keyed.versions_as_of(df, "k", "t", 5), id="tied versions"
        ),
    ],
)
def test_skewed_key_is_split_across_tasks(hot, cool, operator):
    result = operator(hot, cool).withColumn("task", spark_partition_id()).toArrow()
    assert result.num_rows >= ROWS / 3
    assert max(result["task"].value_counts().field("counts").to_pylist()) < ROWS / 10


def test_skewed_key_is_partially_aggregated_before_shuffle(hot):
    for result_df in (
        keyed.latest_per_key(hot, "k", "v"),
        keyed.split_by_key_uniqueness(hot, "k")[0],
    ):
        plan = get_physical_plan(result_df)
        assert (
            "partial_" in plan and "Window" not in plan and plan.count("Exchange") == 1
        )


def test_envelopes_for_skewed_parent_are_built_in_parallel(hot):
    for nest_fn in (envelopes.nest_bounded, envelopes.nest_ordered):
        nested_df = nest_fn(hot, "k", "v", col("v"), "m").withColumn(
            "task", spark_partition_id()
        )
        assert (
            nested_df.where("size(entities) > 1").select("task").distinct().count() > 16
        )


def test_skewed_partition_is_written_in_parallel(hot, tmp_path):
    write_files(
        hot.withColumn("day", col("k") % 50),
        f"{tmp_path}/out",
        "parquet",
        partition_by=["day"],
    )
    assert len(list(tmp_path.glob("out/day=0/*.parquet"))) > 4


@pytest.mark.parametrize(
    "name",
    [
        "partner_feed_merge",
        "retention_transition_table",
        "stream_insert_missing",
        "stream_replicate_changes",
    ],
)
def test_plans_match_sql_with_large_data_settings(spark, data_root, name):
    plan = find_plans()[name]
    data_dir = f"{data_root}/sf0.001"
    assert_matches_sql(plan(spark, data_dir), PLANS_WITH_SQL[plan], data_dir)


@pytest.mark.parametrize(
    "plan",
    [
        unbox.unbox_json,
        unbox.unbox_csv,
        files.scan_json,
        choices.resolve_cast,
        nested.drop_fields,
    ],
)
def test_row_level_transforms_avoid_python_udfs_and_shuffles(
    spark, tables_of_many_files, plan
):
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(plan(spark, tables_of_many_files))
    )
