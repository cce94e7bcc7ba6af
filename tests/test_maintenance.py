"""Tests for compaction, archiving, the materialized summary and region history."""

import pyarrow.parquet as pq
import pytest
from scanhouse.jobs.compaction import compact_facts
from scanhouse.jobs.region_history import RegionHistory
from scanhouse.schemas import FACT_TABLE, HUBS, REGION_CHANGES
from scanhouse.sources.files import Folder
from scanhouse.sources.partitioned import PartitionedTable, UnfinishedRewriteError
from scanhouse.sources.tables import Tables
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    list_data_files,
    make_fact,
    make_fact_df,
    make_df,
    stopping_at,
    values,
    write_tables,
)


def write_fragmented_facts(warehouse):
    """Write three files for day 1, in descending ``hub_id`` order, and one for day 2. Return the partitions."""
    for i, event_time in enumerate(["2027-01-01T10:00"] * 3 + ["2027-01-02T10:00"]):
        row = make_fact(i, event_time, event_id=i, hub_id=9 - i)
        warehouse.bulk_insert(FACT_TABLE, make_fact_df(warehouse.spark, row))
    return warehouse.fact_partitions()


def test_compaction_merges_and_sorts_only_fragmented_partitions(warehouse):
    fragmented_partition, compact_partition = write_fragmented_facts(warehouse)
    rows_before = values(warehouse.facts)
    files_before = list_data_files(compact_partition)

    assert compact_facts(warehouse) == (1, 3, 1)

    (file,) = list_data_files(fragmented_partition)
    assert pq.ParquetFile(file).read()["hub_id"].to_pylist() == [7, 8, 9]
    assert (values(warehouse.facts), list_data_files(compact_partition)) == (
        rows_before,
        files_before,
    )
    assert compact_facts(warehouse).folders == 0


@pytest.mark.parametrize("by_copy", [False, True])
def test_compaction_retry_preserves_facts_added_after_crash(
    spark, warehouse, tmp_path, by_copy
):
    write_fragmented_facts(warehouse)
    with stopping_at(PartitionedTable, "arranged"):
        compact_facts(warehouse)
    with pytest.raises(UnfinishedRewriteError):
        warehouse.sql("SELECT 1")

    late_facts = [make_fact(i, "2027-01-01T10:00", event_id=i) for i in (2, 9)]
    if by_copy:
        warehouse.copy_from(
            Tables(
                spark,
                write_tables(tmp_path / "source", fact_shipment_events=late_facts),
            )
        )
    else:
        warehouse.bulk_insert(FACT_TABLE, make_fact_df(spark, late_facts[1]))
    compact_facts(warehouse)

    assert values(warehouse.facts, "event_id") == [0, 1, 2, 3, 9]


@pytest.mark.parametrize("stops", [False, True])
def test_compaction_does_not_rewrite_large_files(spark, warehouse, stops):
    large_batch = (
        make_fact(i, "2027-01-01T10:00", event_id=i) for i in range(10, 9000)
    )
    warehouse.bulk_insert(FACT_TABLE, make_fact_df(spark, *large_batch).coalesce(1))
    large_files = list_data_files(warehouse.fact_partitions()[0])
    partition, _ = write_fragmented_facts(warehouse)
    rows_before = values(warehouse.facts)
    if stops:
        with stopping_at(Folder, "move", after=True):
            compact_facts(warehouse, small_file_bytes=10_000)

    assert compact_facts(warehouse, small_file_bytes=10_000) == (
        (0, 0, 0) if stops else (1, 3, 1)
    )
    assert (
        len(list_data_files(partition)) == 2
        and large_files.items() < list_data_files(partition).items()
    )
    assert values(warehouse.facts) == rows_before


def test_late_arriving_change_splits_region_history_version(spark, tmp_path):
    hubs_df = make_df(spark, [{"hub_id": 1, "hub_code": "HUB_A"}], HUBS)
    changes = [
        {"hub_code": "HUB_A", "region": "East", "effective_date": day}
        for day in (DAY_1, DAY_3)
    ]
    late_change = {"hub_code": "HUB_A", "region": None, "effective_date": DAY_2}
    history = RegionHistory(spark, str(tmp_path))

    history.rebuild(hubs_df, make_df(spark, changes, REGION_CHANGES))
    assert values(history.read(), "valid_from", "valid_to", "region") == [
        (DAY_1, None, "East")
    ]

    history.rebuild(hubs_df, make_df(spark, [*changes, late_change], REGION_CHANGES))
    expected_versions = [
        (DAY_1, DAY_2, "East"),
        (DAY_2, DAY_3, None),
        (DAY_3, None, "East"),
    ]
    assert (
        values(history.read(), "valid_from", "valid_to", "region") == expected_versions
    )
