"""Tests for JDBC sources, using a Derby database embedded in the Spark session's process."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id
from tableferry.session import unique_name
from tableferry.sources.sql_dialects import dialect_for


@pytest.fixture
def name():
    return unique_name('it\'s a "table"')


def get_partition_sizes(df):
    return sorted(row[1] for row in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize(
    ("url", "upsert", "update"),
    [
        (
            "jdbc:postgresql://host/db",
            'INSERT INTO "a"."t" ("k", "v") SELECT "k", "v" FROM "s" s'
            ' ON CONFLICT ("k") DO UPDATE SET "v" = EXCLUDED."v"',
            'UPDATE "a"."t" t SET "v" = s."v" FROM "s" s WHERE t."k" = s."k"',
        ),
        (
            "jdbc:mysql://host/db",
            "INSERT INTO `a`.`t` (`k`, `v`) SELECT `k`, `v` FROM `s` s"
            " ON DUPLICATE KEY UPDATE `v` = s.`v`",
            "UPDATE `a`.`t` t JOIN `s` s ON t.`k` = s.`k` SET t.`v` = s.`v`",
        ),
    ],
)
def test_generates_dialect_specific_upsert_and_update_sql(url, upsert, update):
    assert dialect_for(url).upsert("a.t", "s", ["k"], ["v"]) == upsert
    assert dialect_for(url).update("a.t", "s", ["k"], ["v"]) == update
