"""Shared test data builders and assertion helpers."""

import io
import json
import math
import random
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from scanhouse import schemas
from scanhouse.operators.cleaning import enrich

ALL_TABLES = schemas.STAR_SCHEMA | schemas.INPUT_TABLES
DAY_1 = date(2027, 1, 1)
DAY_2 = date(2027, 1, 2)
DAY_3 = date(2027, 1, 3)


def shipment(number):
    return f"{number:08x}-0000-4000-a000-00000000000a"


def scan(number=1, **changes):
    """Build a valid raw event for shipment ``number``, overriding fields with ``changes``."""
    return {
        "batch_date": DAY_1,
        "shipment_id": shipment(number),
        "event_time": "2027-01-01T10:00:00",
        "hub_code": "HUB_A",
        "hub_city": "Alpha",
        "delivery_partner": "North",
        "status": "IN_TRANSIT",
        "weight_kg": 5.0,
        "destination_pincode": "001234",
    } | changes


def make_json_line(number=1, **changes):
    return json.dumps(
        {
            name: value
            for name, value in scan(number, **changes).items()
            if name != "batch_date"
        }
    )


def fuzz_text(text, alphabet, count):
    """Yield ``count`` copies of ``text``, each with up to two random insertions, substitutions or deletions."""
    rng = random.Random(text)
    for _ in range(count):
        mutated = text
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(mutated))
            mutated = (
                mutated[:position]
                + rng.choice(["", *alphabet])
                + mutated[position + rng.randint(0, 1) :]
            )
        yield mutated


def make_fact(number, event_time, status="IN_TRANSIT", **changes):
    """Build a fact row for shipment ``number``, with no ``event_id`` by default."""
    event_time = (
        datetime.fromisoformat(event_time)
        if isinstance(event_time, str)
        else event_time
    )
    return {
        "shipment_id": shipment(number),
        "hub_id": 1,
        "partner_id": 1,
        "date_key": event_time.date(),
        "event_time": event_time,
        "status": status,
        "weight_kg": Decimal("5.00"),
        "destination_pincode": "001234",
        "is_delayed": status == "DELAYED",
    } | changes


def add_row_numbers(rows, column):
    return [{column: number} | row for number, row in enumerate(rows, start=1)]


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts. Missing keys become nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_raw_df(spark, *scans):
    return make_df(spark, add_row_numbers(scans, "ingest_seq"), schemas.RAW_EVENTS)


def make_processed_df(spark, *scans):
    return enrich(make_raw_df(spark, *scans)).drop("landed_at")


def make_fact_df(spark, *facts):
    return make_df(spark, add_row_numbers(facts, "event_id"), schemas.FACTS)


def write_tables(data_dir, **rows_by_table):
    """Write every table to ``data_dir`` as Parquet and return the path. Unspecified tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in ALL_TABLES.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def write_raw_file(raw_zone, day, filename, *lines):
    """Write a file directly to the raw zone, simulating an external producer."""
    partition_dir = Path(raw_zone.folder(day).path)
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / filename).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return partition_dir / filename


def list_data_files(folder):
    """Map each data file under ``folder`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder.path.removeprefix("file:")).rglob("part-*")
    }


def values(df, *columns):
    """Collect ``columns`` (default: all) as sorted tuples, or as sorted scalars if exactly one is given."""
    rows = sort_rows(tuple(row) for row in df.select(*columns or df.columns).collect())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def assert_matches_sql(df, data_dir, sql, ordered=False):
    """Assert that ``df`` has the same columns and rows as the DuckDB query, within floating-point tolerance."""
    cursor = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    actual = [tuple(row) for row in df.collect()]
    expected = cursor.fetchall()
    if not ordered:
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected and type(found) is type(expected)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(owner, method, after=False):
    """Simulate and expect a crash when ``method`` is called, or just after it completes if ``after`` is set."""
    original = getattr(owner, method)

    def crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(owner, method, crash)
        yield


def collect_tables(tables):
    """Collect the rows of every star schema table, keyed by table name."""
    return {name: values(tables.table(name)) for name in schemas.STAR_SCHEMA}


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
