"""Test the standard reports against hand-computed results, and the handling of user-supplied SQL."""

from datetime import date
from decimal import Decimal

import pytest

from scanhouse.jobs import report
from scanhouse.jobs.report import parse_named_statements, restate_report, run_report
from scanhouse.plans import load_reference_sql, reports
from scanhouse.sources.tables import Tables
from tests.support import (
    DAY_1,
    DAY_2,
    assert_matches_sql,
    make_fact,
    add_row_numbers,
    shipment,
    stopping_at,
    values,
    write_tables,
)

DAY_4 = date(2027, 1, 4)


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    events = [
        (1, 1, "2027-01-01T09:00", "DELIVERED", "10.00"),
        (1, 1, "2027-01-01T09:30", "DELAYED", "10.00"),
        (1, 1, "2027-01-01T23:59", "AT_HUB", "7.50"),
        (1, 1, "2027-01-04T00:00", "DELAYED", "10.00"),
        (1, 1, "2027-01-04T09:00", "DELAYED", None),
        (1, 2, "2027-01-04T12:00", "IN_TRANSIT", "2.00"),
        (2, 2, "2027-01-01T12:00", "DELIVERED", "3.00"),
        (3, 2, "2027-01-02T12:00", "DELIVERED", "1.00"),
    ]
    facts = [
        make_fact(
            number,
            time,
            status,
            hub_id=hub,
            partner_id=partner,
            weight_kg=weight and Decimal(weight),
        )
        for number, (hub, partner, time, status, weight) in enumerate(events, start=1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("small"),
        fact_shipment_events=add_row_numbers(facts, "event_id"),
        dim_hub=add_row_numbers(
            ({"hub_city": city} for city in ("Alpha", "Alpha", "Beta")), "hub_id"
        ),
        dim_partner=add_row_numbers(
            ({"partner_name": name} for name in ("North", "South")), "partner_id"
        ),
        dim_date=[{"date_key": day} for day in (DAY_1, DAY_2, DAY_4)],
    )


EXPECTED_SORTED_RESULTS = {
    "daily_city_volume": [("Alpha", DAY_1, 4), ("Beta", DAY_2, 1), ("Alpha", DAY_4, 3)],
    "top_delay_cities": [("Alpha", 3, 7, Decimal("42.86")), ("Beta", 0, 1, 0)],
    "running_delivered": [
        (1, DAY_1, 1, 1),
        (1, DAY_4, 0, 1),
        (2, DAY_1, 1, 1),
        (3, DAY_2, 1, 1),
    ],
    "delay_rate_change": [
        (1, DAY_1, Decimal("33.33"), None),
        (1, DAY_4, Decimal("66.67"), Decimal("33.34")),
        (2, DAY_1, 0, None),
        (3, DAY_2, 0, None),
    ],
    "partner_heaviest": [
        *(
            ("North", shipment(number), weight)
            for number, weight in ((5, None), (1, 10), (2, 10))
        ),
        *(
            ("South", shipment(number), weight)
            for number, weight in ((7, 3), (6, 2), (8, 1))
        ),
    ],
    "hourly_volume": [(0, 1), (9, 3), (12, 3), (23, 1)],
}


@pytest.mark.parametrize("name", EXPECTED_SORTED_RESULTS)
def test_report_returns_expected_rows_in_order(spark, small_dir, name):
    assert (
        getattr(reports, name)(spark, small_dir).collect()
        == EXPECTED_SORTED_RESULTS[name]
    )


def test_null_weights_rank_first_and_ties_leave_gaps(spark, small_dir):
    ranks = values(
        reports.hub_weight_rank(spark, small_dir), "shipment_id", "weight_rank"
    )
    assert [rank for _, rank in ranks] == [2, 2, 5, 2, 1, 6, 1, 1]


def test_run_report_saves_all_eight_results(spark, awkward_dir, tmp_path):
    results = run_report(Tables(spark, awkward_dir), str(tmp_path))

    assert (
        sorted(results) == sorted(folder.name for folder in tmp_path.glob("*/"))
        and len(results) == 8
    )
    assert results.pop("duplicate_events").isEmpty()
    for name, saved_df in results.items():
        assert_matches_sql(saved_df, awkward_dir, load_reference_sql(name))


def test_script_splits_only_on_semicolons_outside_quotes_and_comments():
    script = "-- name: first\nSELECT ';' /* ; */ AS `a;b`; -- it's over;\nSELECT 2;\n-- the end\n"

    assert parse_named_statements(script) == {
        "first": "-- name: first\nSELECT ';' /* ; */ AS `a;b`",
        "statement_2": "-- it's over;\nSELECT 2",
    }
    with pytest.raises(ValueError, match="two statements are named first"):
        parse_named_statements(script + script)


def test_user_sql_supports_standard_syntax_and_parameters(spark, small_dir):
    query = """
        WITH hours AS (
            SELECT EXTRACT(HOUR FROM event_time) AS hour, COUNT(*) FILTER (WHERE status = :status) AS scans
            FROM fact_shipment_events JOIN dim_hub USING (hub_id)
            GROUP BY hour
        )
        SELECT hour, ROUND(100.0 * scans / SUM(scans) OVER (), 2) FROM hours WHERE scans > 0 ORDER BY scans DESC;
    """
    result_df = Tables(spark, small_dir).sql(query, {"status": "DELAYED"})
    assert result_df.collect() == [(9, Decimal("66.67")), (0, Decimal("33.33"))]


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW dim_hub",
        "INSERT INTO dim_partner VALUES (9, 'x')",
        "SET a=1",
        "SELECT 1; SELECT 2",
    ],
)
def test_user_sql_must_be_single_read_only_query(spark, small_dir, statement):
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        Tables(spark, small_dir).sql(statement)


def test_user_sql_allows_comment_after_trailing_semicolon(spark, small_dir):
    assert values(
        Tables(spark, small_dir).sql("SELECT count(*) FROM dim_hub; -- how many?")
    ) == [(3,)]


def test_restate_report_overwrites_results_and_is_idempotent_on_retry(
    spark, small_dir, tmp_path
):
    script = tmp_path / "hubs.sql"
    tables = Tables(spark, small_dir)
    output = str(tmp_path / "report")
    script.write_text(
        "-- name: hubs\nSELECT hub_id FROM fact_shipment_events WHERE event_id BETWEEN :first AND :first + 3"
    )
    run_report(tables, output, script, {"first": 1})

    with stopping_at(report, "_save", after=True):
        restate_report(tables, output, 7, script, {"first": 6})

    assert values(restate_report(tables, output, 7, script, {"first": 6})) == [
        ("hubs", 4, 3, 3, 2)
    ]
    assert values(spark.read.parquet(f"{output}/hubs"), "hub_id") == [1, 2, 3]


def test_run_report_refuses_to_overwrite_directory_it_did_not_create(
    spark, small_dir, tmp_path
):
    (tmp_path / "hourly_volume").mkdir()

    with pytest.raises(ValueError, match="hourly_volume exists"):
        run_report(Tables(spark, small_dir), str(tmp_path))
