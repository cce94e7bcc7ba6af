"""A copy of the star schema in a relational database, accessed over JDBC."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanhouse.runtime import is_local_mode
from scanhouse.schemas import FACT_TABLE, FACTS, STAR_SCHEMA, UTC_TIMESTAMP
from scanhouse.sources.database_schema import (
    PRIMARY_KEYS_ONLY,
    Constraints,
    create_statements,
)
from scanhouse.sources.files import staged
from scanhouse.sources.star_schema import StarSchema

JDBC_CONF_PREFIX = "spark.scanhouse.jdbc."

_ROWS_PER_ROUND_TRIP = "10000"
_SAMPLED_IDS_PER_RANGE = 200

# JDBC converts timestamps through the JVM's default time zone, which shifts them and is ambiguous around
# DST transitions. Timestamps are therefore read and written as strings.
_EVENT_TIME_AS_VARCHAR = 'CAST("event_time" AS VARCHAR(26)) AS "event_time"'


class IdSummary(NamedTuple):
    """Count, maximum and checksum used to compare two sets of event ids without fetching them."""

    count: int
    highest: int
    checksum: int

    @classmethod
    def of(cls, facts_df: DataFrame) -> "IdSummary":
        return cls(
            *(
                int(value or 0)
                for value in facts_df.selectExpr(
                    *_build_checksum_aggregates("event_id")
                ).first()
            )
        )


def _build_hash_sql(column: str) -> str:
    """Build a portable SQL hash of an id: mix it modulo one prime, then square it modulo another."""
    mixed = f"MOD(MOD({column}, 2147483647) * 1103515245 + MOD({column}, 2147483629), 2147483647)"
    return f"MOD({mixed} * {mixed}, 2147483587)"


def _build_checksum_aggregates(column: str) -> list[str]:
    return [
        "COUNT(*)",
        f"MAX({column})",
        f"SUM(CAST({_build_hash_sql(column)} AS DECIMAL(28, 0)))",
    ]


def _build_range_predicates(column: str, boundaries: list[int]) -> list[str]:
    """Build non-overlapping range predicates that cover all ids, split at the ascending ``boundaries``."""
    lower_bounds, upper_bounds = (
        [f"{column} {op} {boundary}" for boundary in boundaries] for op in (">", "<=")
    )
    return [
        f"{lower} AND {upper}"
        for lower, upper in zip(["1 = 1", *lower_bounds], [*upper_bounds, "1 = 1"])
    ]


class Database(StarSchema):
    """A star schema in a database that supports standard SQL, such as PostgreSQL 15 or Derby.

    The JDBC jar must be on the driver and executor classpaths. At most ``connections`` tasks
    connect concurrently, and each commits after about ``rows_per_commit`` rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        credentials: Mapping[str, str] | None = None,
        connections: int = 8,
        rows_per_commit: int = 1_000_000,
    ):
        self.spark = spark
        self.url = url
        self.connections = connections
        self.rows_per_commit = rows_per_commit
        self._login = dict(credentials or {})

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured in the Spark session, or None if no URL is set.

        Reads ``spark.scanhouse.jdbc.url``, ``.user``, ``.password`` and ``.connections``.
        """
        url = spark.conf.get(JDBC_CONF_PREFIX + "url", None)
        if not url:
            return None
        credentials = {
            key: value
            for key in ("user", "password")
            if (value := spark.conf.get(JDBC_CONF_PREFIX + key, None))
        }
        return cls(
            spark,
            url,
            credentials,
            int(spark.conf.get(JDBC_CONF_PREFIX + "connections", "8")),
        )

    @classmethod
    def embedded(
        cls, spark: SparkSession, name: str, connections: int = 4
    ) -> "Database":
        """Create an in-memory Derby database in a local session's JVM, for trial runs. No port is opened."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {JDBC_CONF_PREFIX}url"
            )
        system = spark._jvm.java.lang.System
        system.setProperty("derby.stream.error.method", "java.io.Writer.nullWriter")
        system.setProperty("derby.locks.waitTimeout", "-1")
        return cls(
            spark, f"jdbc:derby:memory:{name};create=true", connections=connections
        )

    def create_table(
        self,
        name: str,
        like: str | None = None,
        constraints: Constraints = PRIMARY_KEYS_ONLY,
    ) -> None:
        """Create a table and its indexes in one transaction, if the table does not exist.

        The definition comes from the star schema table ``like``, which defaults to ``name``.
        """
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            exists = metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()
        if not exists:
            self.execute(
                *create_statements(
                    name, like or name, constraints, self.url.startswith("jdbc:derby:")
                )
            )

    def table(self, name: str) -> DataFrame:
        """Read a table. The fact table is read in parallel, with one primary key range per connection.

        Ids have large gaps, so the partition boundaries are quantiles of a sample of the ids.
        """
        options = self._login | {"fetchsize": _ROWS_PER_ROUND_TRIP}
        if name != FACT_TABLE:
            return self.spark.read.jdbc(self.url, name, properties=options).to(
                STAR_SCHEMA[name]
            )
        columns = ", ".join(
            _EVENT_TIME_AS_VARCHAR if column == "event_time" else f'"{column}"'
            for column in FACTS.names
        )
        primary_key = '"event_id"'
        sample_modulus = (
            self.count(name) // (self.connections * _SAMPLED_IDS_PER_RANGE) + 1
        )
        sample = sorted(
            self._fetch(
                f"SELECT {primary_key} FROM {name} WHERE MOD({_build_hash_sql(primary_key)}, {sample_modulus}) = 0"
            )
        )
        boundaries = {
            sample[len(sample) * i // self.connections][0]
            for i in range(1, self.connections)
            if sample
        }
        query = f"(SELECT {columns} FROM {name}) facts"
        facts_df = self.spark.read.jdbc(
            self.url,
            query,
            predicates=_build_range_predicates(primary_key, sorted(boundaries)),
            properties=options,
        )
        return facts_df.withColumn(
            "event_time", F.col("event_time").cast(UTC_TIMESTAMP)
        ).to(FACTS)

    def count(self, name: str) -> int:
        """Return the table's row count, computed in the database."""
        return self._fetch(f"SELECT COUNT(*) FROM {name}")[0][0]

    def event_ids(self) -> IdSummary:
        """Return a summary of the fact table's event ids, computed in the database in a single scan."""
        return IdSummary(
            *self._fetch(
                "SELECT {}, {}, {} FROM {}".format(
                    *_build_checksum_aggregates('"event_id"'), FACT_TABLE
                )
            )[0]
        )

    def append(self, name: str, df: DataFrame) -> int:
        """Insert ``df``, whose first column is the primary key, and return the row count.

        Facts are written in batches in ascending id order, with one id range and one transaction per
        connection, so a failure loses at most one batch.
        """
        primary_key = df.columns[0]
        if name == FACT_TABLE:
            df = df.withColumn("event_time", F.col("event_time").cast("string"))
        # Without `stringtype`, PostgreSQL rejects strings for a timestamp column.
        options = self._login | {
            "batchsize": _ROWS_PER_ROUND_TRIP,
            "stringtype": "unspecified",
        }
        # Sort the staged files so each batch can skip Parquet pages outside its id range.
        with staged(df.sortWithinPartitions(primary_key), "outgoing") as staged_df:
            row_count = staged_df.count()
            num_batches = (
                math.ceil(row_count / (self.connections * self.rows_per_commit))
                if name == FACT_TABLE
                else 1
            )
            boundaries = (
                staged_df.approxQuantile(
                    primary_key,
                    [i / num_batches for i in range(1, num_batches)],
                    0.1 / num_batches,
                )
                if num_batches > 1
                else []
            )
            for predicate in (
                _build_range_predicates(primary_key, sorted(set(map(int, boundaries))))
                if row_count
                else ()
            ):
                batch_df = staged_df.filter(predicate).repartitionByRange(
                    self.connections if name == FACT_TABLE else 1, primary_key
                )
                batch_df.sortWithinPartitions(primary_key).write.jdbc(
                    self.url, name, "append", options
                )
        return row_count

    def update(self, name: str, updates_df: DataFrame) -> None:
        """Update existing rows by primary key, merging from the staging table ``<name>_changes``."""
        staging_table = f"{name}_changes"
        primary_key, *value_columns = (
            f'"{column}"' for column in STAR_SCHEMA[name].names
        )
        assignments = ", ".join(f"{column} = c.{column}" for column in value_columns)
        self.create_table(staging_table, like=name)
        self.execute(f"TRUNCATE TABLE {staging_table}")
        self.append(staging_table, updates_df)
        self.execute(
            f"MERGE INTO {name} t USING {staging_table} c ON t.{primary_key} = c.{primary_key} WHEN MATCHED THEN UPDATE SET {assignments}"
        )

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _fetch(self, query: str) -> list[tuple[int, ...]]:
        """Fetch a small, integer-only query result to the driver, converting nulls to 0."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            rows = []
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append(
                    tuple(
                        int(result_set.getString(index) or 0)
                        for index in column_indexes
                    )
                )
            return rows

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._login.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()
