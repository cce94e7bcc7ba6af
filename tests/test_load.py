"""Tests for warehouse creation, loading and the daily pipeline."""

import shutil
from datetime import date

import pytest
from scanhouse.jobs.daily import run_days
from scanhouse.schemas import STAR_SCHEMA
from scanhouse.sources.tables import Tables
from scanhouse.sources.warehouse import Warehouse
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    collect_tables,
    make_raw_df,
    scan,
    shipment,
    values,
)

DAYS = [DAY_1, DAY_2, DAY_3]


def test_new_warehouse_has_empty_tables_queryable_by_sql(spark, warehouse, tmp_path):
    for name, schema in STAR_SCHEMA.items():
        df = warehouse.sql(f"SELECT * FROM {name}")
        assert df.schema.simpleString() == schema.simpleString() and df.isEmpty()
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "elsewhere"))


def test_create_and_copy_from_are_idempotent(spark, warehouse, awkward_dir):
    source = Tables(spark, awkward_dir)
    warehouse.copy_from(source)
    Warehouse.create(spark, warehouse.root.path).copy_from(source)

    assert collect_tables(warehouse) == collect_tables(source)


def test_daily_run_reports_failed_stage_per_day(spark, lake, warehouse):
    day_without_data = date(2027, 1, 4)
    incoming_df = make_raw_df(
        spark,
        scan(1, event_time="no clock"),
        scan(2, batch_date=DAY_2, hub_city=None),
        scan(3, batch_date=DAY_3),
    )

    report = run_days(lake, warehouse, [*DAYS, day_without_data], incoming_df)

    assert report.loaded_days == [DAY_3]
    assert report.failures == {
        DAY_1: ("transform", "unreadable event times: 1"),
        DAY_2: ("load", "hub_city:missing"),
        day_without_data: ("land", "no raw files"),
    }
    assert values(warehouse.facts, "shipment_id") == [shipment(3)]
