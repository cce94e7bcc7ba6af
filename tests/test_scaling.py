"""Test the physical plans and shared storage usage that keep jobs fast and safe on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from scanhouse.jobs import report
from scanhouse.plans import lake, network, reports, shipments
from scanhouse.runtime import (
    CHECKPOINT_DIR_CONF_KEY,
    materialize,
    session_settings,
    get_checkpoint_dir,
)
from scanhouse.schemas import FACT_TABLE
from scanhouse.sources.files import staged
from scanhouse.sources.tables import Tables
from tests.support import make_fact, make_fact_df, get_physical_plan


def get_plan_operators(df):
    """Return the physical plan's operator names, ordered from the first scan to the root."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (reports.hourly_volume, "event_time:timestamp_ntz"),
        (reports.top_delay_cities, "hub_id:bigint,is_delayed:boolean"),
        (reports.daily_city_volume, "hub_id:bigint,date_key:date"),
    ],
)
def test_report_prunes_unused_columns(spark, sample_dir, query, columns):
    assert f"ReadSchema: struct<{columns}>" in get_physical_plan(
        query(spark, sample_dir)
    )


@pytest.mark.parametrize("query", [reports.star_wide_events, reports.hub_weight_rank])
def test_fact_grain_queries_do_not_shuffle_facts(spark, sample_dir, query):
    assert not {"Exchange", "Window"} & set(
        get_plan_operators(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    ("query", "reducer"),
    [
        (reports.partner_heaviest, "WindowGroupLimit"),
        (reports.running_delivered, "HashAggregate"),
        (lake.clean_events, "SortAggregate"),
    ],
)
def test_rows_are_reduced_before_the_first_shuffle(spark, sample_dir, query, reducer):
    plan = get_plan_operators(query(spark, sample_dir))
    assert plan.index(reducer) < plan.index("Exchange")


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [(shipments.shipment_milestones, 1), (shipments.delivery_funnel, 2)],
)
def test_shipment_queries_use_single_scan_and_expected_shuffles(
    spark, sample_dir, query, shuffles
):
    plan = get_plan_operators(query(spark, sample_dir))
    assert (plan.count("Scan"), plan.count("Exchange")) == (1, shuffles)


def test_subtotals_aggregate_facts_before_expand(spark, sample_dir):
    plan = get_plan_operators(network.region_month_subtotals(spark, sample_dir))
    assert plan.index("HashAggregate") < plan.index("Expand")


def test_weight_rank_report_joins_precomputed_ranks_without_shuffle(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(report, "_save", lambda results, output: results)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_plan_operators(
            report.run_report(Tables(spark, sample_dir), "")["hub_weight_rank"]
        )


def test_fact_scan_uses_partition_pruning_and_predicate_pushdown(spark, warehouse):
    warehouse.bulk_insert(
        FACT_TABLE, make_fact_df(spark, make_fact(1, "2027-01-01T10:00"))
    )
    query = f"SELECT * FROM {FACT_TABLE} WHERE date_key = DATE '2027-01-01' AND hub_id = 1 AND status = 'DELAYED'"

    plan = get_physical_plan(warehouse.sql(query))

    assert re.search(r"PartitionFilters: .*date_key#\d+ = 2027-01-01", plan)
    assert "EqualTo(hub_id,1)" in plan and "EqualTo(status,DELAYED)" in plan


def test_intermediate_data_is_written_to_configured_checkpoint_dir(spark):
    def get_input_files(df):
        return [Path(file.removeprefix("file://")) for file in df.inputFiles()]

    materialized_files = get_input_files(materialize(spark.range(3), "lasting"))
    with staged(spark.range(3), "passing") as staged_df:
        staged_files = get_input_files(staged_df)

    assert all(
        file.is_relative_to(spark.conf.get(CHECKPOINT_DIR_CONF_KEY))
        for file in materialized_files + staged_files
    )
    assert (
        {file.exists() for file in materialized_files},
        {file.exists() for file in staged_files},
    ) == ({True}, {False})


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
