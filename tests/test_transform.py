"""Test the transform stage and the recovery of failed batches and quarantined rows. Malformed lines are synthetic."""

import os
from datetime import datetime

import pytest

from scanhouse.days import today
from scanhouse.jobs.recovery import repair_weights, transform_salvaged
from scanhouse.jobs.transform import (
    is_late_arrival,
    transform_days,
    transform_events,
    transform_late_days,
    transform_late_files,
)
from scanhouse.sources.zones import MissingPartitionError
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    list_data_files,
    write_raw_file,
    make_json_line,
    make_raw_df,
    scan,
    shipment,
    values,
)


def test_validates_before_deduplicating_and_keeps_first_valid_record(lake):
    invalid_line = make_json_line(1, weight_kg=-1, event_time="no clock")
    write_raw_file(
        lake.raw,
        DAY_1,
        "b.json",
        make_json_line(1, weight_kg=3),
        make_json_line(1, status="DELAYED", weight_kg=None),
    )
    write_raw_file(
        lake.raw,
        DAY_1,
        "a.json",
        make_json_line(1, weight_kg=0),
        make_json_line(1, weight_kg=9),
        make_json_line(1),
        invalid_line,
        invalid_line,
    )

    (report,) = transform_days(lake, DAY_1)

    assert (
        str(report)
        == "2027-01-01: 7 raw, 4 clean, 3 quarantined, 2 duplicate, 2 written"
    )
    assert values(
        lake.processed.read(), "status", "weight_kg", "is_delayed", "event_hour"
    ) == [
        ("DELAYED", None, True, 10),
        ("IN_TRANSIT", 9.0, False, 10),
    ]
    assert values(lake.quarantine.read(), "event_time", "quarantine_reason") == [
        (time, "invalid_weight")
        for time in ("2027-01-01T10:00:00", "no clock", "no clock")
    ]


def test_batch_date_defaults_to_today_and_missing_partition_raises(lake):
    with pytest.raises(MissingPartitionError):
        transform_days(lake)
    write_raw_file(lake.raw, today(), "a.json")

    assert [
        (report.batch_date, report.raw_rows) for report in transform_days(lake)
    ] == [(today(), 0)]
    assert lake.processed.read([today()]).isEmpty()


def test_failed_batch_leaves_output_unchanged_and_does_not_block_others(lake):
    write_raw_file(lake.raw, DAY_1, "a.json", make_json_line(1))
    transform_days(lake, DAY_1)
    write_raw_file(
        lake.raw,
        DAY_1,
        "b.json",
        make_json_line(2),
        make_json_line(2, hub_code=None),
        '{"cut off',
    )
    write_raw_file(
        lake.raw,
        DAY_2,
        "a.json",
        make_json_line(3),
        make_json_line(4, event_time="yesterday"),
    )
    write_raw_file(lake.raw, DAY_3, "a.json", make_json_line(5))

    reports = transform_days(lake, [DAY_1, DAY_2, DAY_3])

    assert [report.failure for report in reports] == [
        "malformed lines: 1",
        "unreadable event times: 1",
        None,
    ]
    assert values(lake.processed.read(), "shipment_id") == [shipment(1), shipment(5)]
    assert lake.quarantine.read().isEmpty()


def test_rerun_without_invalid_rows_clears_quarantine_partition(lake):
    for day in (DAY_1, DAY_2):
        write_raw_file(lake.raw, day, "a.json", make_json_line(hub_code=None))
    transform_days(lake, [DAY_1, DAY_2])
    write_raw_file(lake.raw, DAY_1, "a.json", make_json_line())

    transform_days(lake, DAY_1)

    assert values(lake.quarantine.read(), "batch_date") == [DAY_2]
    assert values(lake.processed.read(), "batch_date") == [DAY_1]


def test_only_partitions_with_late_arrivals_are_reprocessed(spark, lake):
    events_df = make_raw_df(
        spark,
        scan(1, landed_at=datetime(2027, 1, 2, 23, 59)),
        scan(2, landed_at=datetime(2027, 1, 3)),
        scan(3, landed_at=datetime(2027, 1, 3), batch_date=DAY_2),
    )
    transform_events(lake, events_df.filter(~is_late_arrival()))
    on_time_files = list_data_files(lake.processed.folder(DAY_2))

    assert [report.batch_date for report in transform_late_days(lake, events_df)] == [
        DAY_1
    ]
    assert lake.processed.read().count() == 3
    assert list_data_files(lake.processed.folder(DAY_2)) == on_time_files


def test_late_raw_files_are_detected_by_modification_time(lake):
    for day, modified_at in (
        (DAY_1, "2027-01-03T00:30Z"),
        (DAY_2, "2027-01-03T23:30Z"),
    ):
        file = write_raw_file(lake.raw, day, "a.json", make_json_line())
        os.utime(file, (0, datetime.fromisoformat(modified_at).timestamp()))

    assert transform_late_files(lake, DAY_2) == []
    assert [
        report.batch_date for report in transform_late_files(lake, [DAY_1, DAY_2])
    ] == [DAY_1]


def test_salvage_processes_valid_lines_and_stores_malformed_lines(lake):
    write_raw_file(
        lake.raw, DAY_1, "a.json", make_json_line(1), '{"cut off', make_json_line(2)
    )

    (report,) = transform_salvaged(lake, DAY_1)

    assert report.written_rows == lake.processed.read().count() == 2
    assert values(lake.malformed.read(), "file_name", "ingest_seq", "line_text") == [
        ("a.json", 1, '{"cut off')
    ]


def test_only_unrepaired_events_remain_in_quarantine(spark, lake):
    events_df = make_raw_df(
        spark,
        scan(1, weight_kg=-1.0),
        scan(1, weight_kg=2.125),
        scan(1, weight_kg=3.0),
        scan(1, weight_kg=0.0),
        scan(1, weight_kg=-1.0, hub_code=None),
        scan(2, weight_kg=-1.0),
        scan(2, weight_kg=float("nan")),
    )

    repair_weights(lake, events_df)

    assert values(lake.repaired.read(), "ingest_seq", "donor_seq", "weight_kg") == [
        (1, 2, 2.125),
        (4, 3, 3.0),
    ]
    assert values(lake.quarantine.read(), "ingest_seq") == [5, 6]
