"""The common interface for storage backends of the four warehouse tables."""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from scanhouse.schemas import (
    DATE_TABLE,
    FACT_TABLE,
    HUB_TABLE,
    PARTNER_TABLE,
    STAR_SCHEMA,
)

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT_PATTERN = re.compile(
    rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)


class StarSchema(ABC):
    """Storage-independent access to the fact table and its three dimensions."""

    spark: SparkSession

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return the current contents of the named table."""

    @property
    def facts(self) -> DataFrame:
        return self.table(FACT_TABLE)

    @property
    def hubs(self) -> DataFrame:
        return self.table(HUB_TABLE)

    @property
    def partners(self) -> DataFrame:
        return self.table(PARTNER_TABLE)

    @property
    def dates(self) -> DataFrame:
        return self.table(DATE_TABLE)

    def register_views(self) -> None:
        """Register the current contents of each table as a temporary view with the same name."""
        for name in STAR_SCHEMA:
            self.table(name).createOrReplaceTempView(name)

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a single SQL query against the four tables. ``:name`` markers are bound from ``parameters``."""
        self.register_views()
        return run_read_only_sql(self.spark, query, parameters)


def split_statements(script: str) -> list[str]:
    """Split a SQL script into semicolon-separated statements, skipping empty and comment-only ones."""
    statements = _STATEMENT_PATTERN.findall(script)
    return [
        statement.strip()
        for statement in statements
        if re.sub(_COMMENT_PATTERN, "", statement, flags=re.DOTALL).strip()
    ]


def run_read_only_sql(
    spark: SparkSession, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a query with ``spark.sql``. Statements with side effects, such as DROP or INSERT, raise a syntax error."""
    # Spark's grammar allows only a query between parentheses.
    return spark.sql(
        "({}\n)".format("\n;".join(split_statements(query))),
        args=dict(parameters or {}),
    )
