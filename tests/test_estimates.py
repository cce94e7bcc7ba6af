"""Tests that approximate aggregates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from scanhouse.plans import network
from tests.support import connect_duckdb, values


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_shipments_are_within_five_percent(spark, folder):
    cursor = connect_duckdb(folder).execute("""
        SELECT hub_id, day, count(*) FILTER (date_key = day), count(DISTINCT shipment_id) FILTER (date_key = day),
               count(DISTINCT shipment_id)
        FROM (SELECT *, date_key + unnest(range(7))::INT AS day FROM fact_shipment_events WHERE hub_id IS NOT NULL)
        GROUP BY ALL HAVING bool_or(date_key = day) ORDER BY ALL
    """)

    for actual, expected in zip(
        values(network.approx_distinct_shipments(spark, folder)),
        cursor.fetchall(),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_weight_quantiles_are_observed_values_within_rank_tolerance(
    spark, folder
):
    query = "SELECT hub_id, list_sort(list(weight_kg)) FROM fact_shipment_events WHERE weight_kg NOTNULL GROUP BY ALL"
    weights_by_hub = dict(connect_duckdb(folder).execute(query).fetchall())
    results = network.approx_weight_quantiles(spark, folder).collect()

    assert {row[:2] for row in results} == {
        (hub, percentile) for hub in weights_by_hub for percentile in (50, 90, 99)
    }
    for hub, percentile, count, weight in results:
        weights = weights_by_hub[hub]
        rank = count * percentile / 100
        tolerance = count / 1000 + 1
        assert count == len(weights) and weight in weights
        assert (
            bisect_left(weights, weight) <= rank + tolerance
            and bisect_right(weights, weight) >= rank - tolerance
        )
