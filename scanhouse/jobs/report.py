"""Run a SQL script against the star schema and save the query results."""

import re
from collections.abc import Mapping
from functools import partial
from importlib import resources
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanhouse.operators.skew import get_max_broadcast_rows
from scanhouse.runtime import eager_checkpoint, run_concurrently
from scanhouse.sources.files import Folder
from scanhouse.sources.frames import read_parquet, union_all
from scanhouse.sources.star_schema import (
    StarSchema,
    run_read_only_sql,
    split_statements,
)
from scanhouse.sources.versions import VersionedOutput

_RESULTS_MANIFEST_FILE = "_answers.json"
_STATEMENT_NAME_PATTERN = re.compile(
    r"^\s*--\s*(?:name|lookup):\s*([A-Za-z]\w*)\s*$", re.MULTILINE
)
_LOOKUP_PATTERN = re.compile(r"^\s*--\s*lookup:", re.MULTILINE)


def parse_named_statements(script: str) -> dict[str, str]:
    """Return statements keyed by their ``-- name:`` or ``-- lookup:`` header, defaulting to ``statement_<n>``."""
    statements = {}
    for number, statement in enumerate(split_statements(script), start=1):
        header_match = _STATEMENT_NAME_PATTERN.search(statement)
        name = header_match[1] if header_match else f"statement_{number}"
        if name in statements:
            raise ValueError(f"two statements are named {name}")
        statements[name] = statement
    if not statements:
        raise ValueError("the script holds no statement")
    return statements


def run_report(
    tables: StarSchema,
    output: str,
    sql_file: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> dict[str, DataFrame]:
    """Write each query result, even if empty, to ``output/<name>`` and return the saved results.

    Runs the eight standard queries if ``sql_file`` is omitted. All queries are analysed before any result is
    written, then run concurrently. Each overwrites its previous result, so the report is safe to rerun.
    If a target directory exists but was not written by a report, an error is raised and it is left untouched.

    A statement with a ``-- lookup: <name>`` header is not saved. It is materialized, counted and registered as a
    temp view for later statements to join. It is broadcast if its row count is small, so keep its columns narrow.
    """
    return _save(_answers(tables, sql_file, parameters), output)


def restate_report(
    tables: StarSchema,
    output: str,
    version: int,
    sql_file: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Like :func:`run_report`, but return a diff summary of each ``report`` against its previous result.

    The summary has ``rows_before``, ``rows_after``, ``withdrawn_rows`` and ``new_rows``. An updated row counts as
    both withdrawn and new. Previous results are snapshotted under ``version``, so a retry uses the same baseline.
    """
    results = _answers(tables, sql_file, parameters)
    root = Folder(tables.spark, output)

    def snapshot_previous_result(name: str) -> DataFrame:
        snapshots = VersionedOutput(
            root / f"_replaced/{name}", results[name].schema.toNullable()
        )
        if snapshots.latest(before=version + 1)[0] != version:
            snapshots.write(
                version,
                read_parquet(tables.spark, snapshots.schema, root.existing([name])),
            )
        return snapshots.latest(before=version + 1)[1]

    previous_results = run_concurrently(
        tables.spark, *(partial(snapshot_previous_result, name) for name in results)
    )
    return eager_checkpoint(
        union_all(
            map(
                _diff_results,
                results,
                previous_results,
                _save(results, output).values(),
            )
        )
    )


def _answers(
    tables: StarSchema, sql_file: str | None, parameters: Mapping[str, Any] | None
) -> dict[str, DataFrame]:
    script_path = (
        Path(sql_file)
        if sql_file
        else resources.files(__package__) / "standard_report.sql"
    )
    results = {}
    tables.register_views()
    for name, statement in parse_named_statements(
        script_path.read_text(encoding="utf-8")
    ).items():
        df = run_read_only_sql(tables.spark, statement, parameters)
        if _LOOKUP_PATTERN.search(statement):
            df = eager_checkpoint(df)
            should_broadcast = df.count() <= get_max_broadcast_rows(tables.spark)
            (F.broadcast(df) if should_broadcast else df).createOrReplaceTempView(name)
        else:
            results[name] = df
    if not results:
        raise ValueError("the script holds only lookups")
    return results


def _save(results: Mapping[str, DataFrame], output: str) -> dict[str, DataFrame]:
    spark = next(iter(results.values())).sparkSession
    root = Folder(spark, output)
    managed_names = root.read_note(_RESULTS_MANIFEST_FILE).get("names", [])
    if unmanaged_paths := root.existing(results.keys() - managed_names):
        raise ValueError(
            f"{unmanaged_paths[0]} exists and is no answer of an earlier report"
        )
    root.write_note(
        _RESULTS_MANIFEST_FILE, {"names": sorted({*managed_names, *results})}
    )

    def write_result(name: str) -> DataFrame:
        results[name].write.mode("overwrite").parquet(f"{output}/{name}")
        return read_parquet(spark, results[name].schema, [f"{output}/{name}"])

    return dict(
        zip(
            results,
            run_concurrently(spark, *(partial(write_result, name) for name in results)),
        )
    )


def _diff_results(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    row = F.struct("*").alias("row")
    is_after = F.col("is_after")
    combined = before.select(row, F.lit(False).alias("is_after")).union(
        after.select(row, F.lit(True))
    )
    occurrences = combined.groupBy("row").agg(
        F.count_if(~is_after).alias("was"), F.count_if(is_after).alias("is")
    )
    delta = F.col("is") - F.col("was")
    counts = {
        "rows_before": "was",
        "rows_after": "is",
        "withdrawn_rows": -delta,
        "new_rows": delta,
    }
    totals = (
        F.zeroifnull(F.sum(F.greatest(count, F.lit(0)))).alias(label)
        for label, count in counts.items()
    )
    return occurrences.agg(F.lit(name).alias("report"), *totals)


def row_counts(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``report`` name and ``row_count`` of each query result."""
    counts = (
        df.agg(F.lit(name).alias("report"), F.count("*").alias("row_count"))
        for name, df in results.items()
    )
    return union_all(counts)
