"""Tests for hub peak load and outage detection at time window boundaries."""

from datetime import datetime

import pytest

from scanhouse.analytics.hubs import hub_peak_load, hub_silent_gaps
from tests.support import make_fact, make_fact_df, values


def at(time):
    return datetime.fromisoformat(f"2027-01-01T{time}")


def make_scans_at(spark, *times):
    return make_fact_df(
        spark, *(make_fact(i, at(time)) for i, time in enumerate(times))
    )


@pytest.mark.parametrize(
    ("clocks", "start", "events"),
    [
        (["10:00:30"], "10:00:30", 1),
        (["10:00:30", "11:00:30"], "10:00:30", 1),
        (["10:00:30", "11:00:29.999999", "15:00", "15:00"], "10:00:30", 2),
        (["10:00:10", "10:00:50", "11:00:20", "11:00:40"], "10:00:50", 3),
    ],
)
def test_peak_load_is_earliest_half_open_hour_with_most_events(
    spark, clocks, start, events
):
    assert values(hub_peak_load(make_scans_at(spark, *clocks))) == [
        (1, at(start), events)
    ]


def test_reports_only_gaps_exceeding_threshold(spark):
    scans_df = make_scans_at(spark, "00:30", "06:30", "12:30:00.000001")
    assert values(hub_silent_gaps(scans_df, hours=6), "gap_start", "gap_end") == [
        (at("06:30"), at("12:30:00.000001"))
    ]
