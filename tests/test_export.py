"""Tests for JDBC export, using an embedded database in the Spark session's process."""

import uuid

import pytest
from pyspark.sql import functions as F
from scanhouse.runtime import session_settings
from scanhouse.schemas import FACT_TABLE
from scanhouse.sources.database import JDBC_CONF_PREFIX, Database
from tests.support import make_fact, make_fact_df, values


@pytest.fixture
def database(spark):
    return Database.embedded(spark, f"test_{uuid.uuid4().hex}")


def test_timestamps_round_trip_across_dst_transitions(spark, database):
    timestamps = [
        "2025-11-02T01:30",
        "2025-11-02T05:30",
        "2025-11-02T06:30:00.000001",
        "2026-03-08T02:30:59.999999",
    ]
    facts_df = make_fact_df(
        spark, *(make_fact(1, timestamp) for timestamp in timestamps)
    )
    database.create_table(FACT_TABLE)

    database.append(FACT_TABLE, facts_df)

    assert values(database.facts) == values(facts_df)
    hours_df = spark.read.jdbc(
        database.url,
        f'(SELECT HOUR(TIMESTAMP("event_time")) AS h FROM {FACT_TABLE}) hours',
    )
    assert values(hours_df, "h") == [1, 2, 5, 6]


def test_reads_jdbc_settings_from_session_config(spark, database):
    assert Database.from_settings(spark) is None
    with session_settings(
        spark,
        {JDBC_CONF_PREFIX + "url": database.url, JDBC_CONF_PREFIX + "connections": "2"},
    ):
        configured_db = Database.from_settings(spark)
    assert (configured_db.url, configured_db.connections) == (database.url, 2)


def test_facts_are_committed_in_batches_and_read_in_balanced_partitions(
    spark, database
):
    facts_df = make_fact_df(
        spark, *(make_fact(i, "2027-01-01T10:00", event_id=i**6) for i in range(1200))
    )
    database.rows_per_commit = 100
    database.create_table(FACT_TABLE)
    database.execute(f'ALTER TABLE {FACT_TABLE} ADD CHECK ("event_id" < {1199**6})')

    with pytest.raises(Exception, match="check constraint"):
        database.append(FACT_TABLE, facts_df)

    partition_sizes = values(
        database.facts.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert (
        750 < sum(partition_sizes) < 1200
        and len(partition_sizes) == 4
        and partition_sizes[-1] < 1.5 * partition_sizes[0]
    )
