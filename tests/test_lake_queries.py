"""Tests that lake queries are consistent with job output. The malformed line is synthetic test data."""

import os
from datetime import UTC, datetime

import pytest
from scanhouse.jobs.transform import transform_days
from scanhouse.sources.warehouse import Warehouse
from scanhouse.sources.zones import Lake
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    list_data_files,
    write_raw_file,
    make_json_line,
    values,
)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Build a lake with a small then a larger file on day 1, a malformed line on day 2 and a late file on day 3."""
    root = str(tmp_path_factory.mktemp("lake"))
    raw = Lake(spark, root).raw
    _ = Warehouse.create(spark, root)
    arrival_day_by_file = {
        write_raw_file(raw, DAY_1, "a.json", make_json_line(1, weight_kg=1)): 2,
        write_raw_file(
            raw,
            DAY_1,
            "b.json",
            make_json_line(2),
            make_json_line(1, weight_kg=9),
            make_json_line(3, weight_kg=0),
        ): 2,
        write_raw_file(raw, DAY_2, "a.json", make_json_line(4), '{"cut off'): 3,
        write_raw_file(raw, DAY_3, "a.json", make_json_line(5)): 4,
        write_raw_file(raw, DAY_3, "late.json", make_json_line(6)): 9,
    }
    for file, day in arrival_day_by_file.items():
        os.utime(file, (0, datetime(2027, 1, day, 2, tzinfo=UTC).timestamp()))
    transform_days(Lake(spark, root), [DAY_1, DAY_2, DAY_3])
    return root


def test_new_fields_are_captured_without_rewriting_earlier_partitions(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), extra_fields=True)
    write_raw_file(lake.raw, DAY_1, "a.json", make_json_line(1))
    write_raw_file(
        lake.raw,
        DAY_2,
        "a.json",
        make_json_line(2, device="x"),
        make_json_line(3, weight_kg=0, tries=2),
    )
    transform_days(lake, DAY_1)
    files_before = list_data_files(lake.processed.folder(DAY_1))

    transform_days(lake, DAY_2)

    assert values(lake.processed.read(), "extra_fields") == [
        [],
        [("device", "string", "x")],
    ]
    assert values(lake.quarantine.read(), "extra_fields") == [
        [("tries", "number", "2")]
    ]
    assert list_data_files(lake.processed.folder(DAY_1)) == files_before
