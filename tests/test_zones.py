"""Test landing and reading raw files, and overwriting Parquet zone partitions. Malformed lines are synthetic."""

import json
import math
import sys
from pathlib import Path

import pytest

from scanhouse.operators.json_lines import decode_lines
from scanhouse.runtime import session_settings
from scanhouse.schemas import ARRIVAL_ORDER, EVENT_FIELDS, RAW_LINES
from scanhouse.sources.zones import Lake, MissingPartitionError
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    list_data_files,
    write_raw_file,
    make_df,
    make_json_line,
    add_row_numbers,
    make_processed_df,
    make_raw_df,
    scan,
    shipment,
    values,
)


def test_events_land_in_zero_padded_date_partitions_with_explicit_nulls(spark, lake):
    lake.raw.land(
        make_raw_df(
            spark, scan(batch_date=DAY_2, hub_code=None, weight_kg=float("nan"))
        ),
        "first",
    )

    (file,) = Path(lake.raw.root.path).glob("year=2027/month=01/day=02/*/*.json")
    record = json.loads(file.read_text())
    assert tuple(record) == EVENT_FIELDS
    assert record["hub_code"] is None and record["weight_kg"] is None


def test_new_delivery_appends_and_repeated_delivery_overwrites_itself(spark, lake):
    write_raw_file(lake.raw, DAY_1, "partner.json", make_json_line(1))
    lake.raw.land(make_raw_df(spark, scan(2)), "first")
    lake.raw.land(make_raw_df(spark, scan(3)), "second")
    lake.raw.land(make_raw_df(spark, scan(4)), "first")

    assert values(lake.raw.read_events([DAY_1]), "shipment_id") == [
        shipment(1),
        shipment(3),
        shipment(4),
    ]


def test_rejects_path_traversal_in_delivery_name(spark, lake):
    with pytest.raises(ValueError, match="a delivery is named"):
        lake.raw.land(make_raw_df(spark, scan()), "../other")


def test_strings_round_trip_under_root_path_with_special_characters(spark, tmp_path):
    raw_zone = Lake(spark, str(tmp_path / "year=1 lake é")).raw
    cities = ["", " padded ", 'say "hi"\\', "two\nlines\r", " \U0001f4e6", None]
    raw_zone.land(
        make_raw_df(spark, *(scan(hub_city=city) for city in cities)), "first"
    )

    assert set(values(raw_zone.read_events(), "batch_date", "hub_city")) == {
        (DAY_1, city) for city in cities
    }


def test_landing_lines_preserves_malformed_status(spark, lake):
    texts = ["\ufeff{}", '{"status":\n"AT_HUB"}', "{}\n{}", "{}\r{}"]
    lines_df = make_df(
        spark,
        add_row_numbers(
            ({"batch_date": DAY_1, "line_text": text} for text in texts), "line_seq"
        ),
        RAW_LINES,
    )
    lake.raw.land_lines(lines_df, "first")

    for df in (lines_df, lake.raw.read_lines()):
        assert [line.is_malformed for line in decode_lines(df).collect()] == [
            True,
            False,
            True,
            True,
        ]


def test_reads_only_json_files_in_requested_partitions(lake):
    write_raw_file(
        lake.raw, DAY_1, "scans.json", make_json_line(1), "", make_json_line(2)
    )
    write_raw_file(lake.raw, DAY_1, "scans.json.tmp", "still being written")
    write_raw_file(lake.raw, DAY_2, "scans.json", "not JSON")

    assert values(lake.raw.read_events([DAY_1]), "shipment_id") == [
        shipment(1),
        shipment(2),
    ]
    with pytest.raises(
        Exception, match="a line in scans.json of 2027-01-02 is malformed"
    ):
        lake.raw.read_events([DAY_2]).collect()
    with pytest.raises(MissingPartitionError, match="2027-01-03"):
        lake.raw.read_events([DAY_1, DAY_3])


def test_arrival_order_is_preserved_across_files_and_splits(spark, lake):
    numbers = range(1500)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_split_conf):
        lake.raw.land(make_raw_df(spark, *map(scan, numbers)).repartition(5), "first")
        lines = lake.raw.read_lines().orderBy(*ARRIVAL_ORDER).collect()

    assert (
        len({line.source_file for line in lines}) > 1
        and len({line.source_offset for line in lines}) > 1
    )
    assert [json.loads(line.line_text)["shipment_id"] for line in lines] == list(
        map(shipment, numbers)
    )


@pytest.mark.parametrize("regroup", [True, False])
def test_replace_clears_target_partitions_without_rows_and_preserves_others(
    spark, lake, regroup
):
    zone = lake.processed
    zone.replace(
        make_processed_df(
            spark, scan(1), scan(2, batch_date=DAY_2), scan(3, batch_date=DAY_3)
        )
    )
    untouched_files = list_data_files(zone.folder(DAY_3))

    zone.replace(make_processed_df(spark, scan(4)), [DAY_1, DAY_2], regroup)

    assert values(zone.read(), "batch_date", "shipment_id") == [
        (DAY_1, shipment(4)),
        (DAY_3, shipment(3)),
    ]
    assert list_data_files(zone.folder(DAY_3)) == untouched_files


def test_two_records_on_one_line_raise_instead_of_dropping_one(lake):
    write_raw_file(lake.raw, DAY_1, "scans.json", make_json_line(1) + make_json_line(2))

    with pytest.raises(Exception, match="is malformed"):
        lake.raw.read_events().count()


def test_max_float_and_infinite_weights_round_trip(spark, lake):
    weights = [-math.inf, -sys.float_info.max, sys.float_info.max, math.inf]
    city = '"weight_kg":"Infinity"'
    scans = [scan(weight_kg=weight, hub_city=city) for weight in weights]
    scans.append(scan(batch_date=DAY_2, weight_kg=weights[2]))

    lake.raw.land(make_raw_df(spark, *scans), "first")

    assert values(lake.raw.read_events([DAY_1]), "weight_kg", "hub_city") == [
        (weight, city) for weight in weights
    ]
    assert values(lake.raw.read_events([DAY_2]), "weight_kg") == [weights[2]]
