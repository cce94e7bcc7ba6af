"""Test the skew-handling and pruning operators against pure Python reference implementations."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanhouse.operators.dedupe import first_per_key, last_per_key
from scanhouse.operators.sequences import collapse_runs, with_adjacent_values
from scanhouse.operators.skew import (
    MAX_BROADCAST_ROWS_CONF_KEY,
    MIN_SPLIT_ROWS_CONF_KEY,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from scanhouse.runtime import session_settings
from scanhouse.schemas import BIGINT, STRING, build_schema
from tests.support import make_df, sort_rows, get_physical_plan, values

SCHEMA = build_schema(key=STRING, at=BIGINT, id=BIGINT, value=BIGINT)
ORDER_COLUMNS = ("at", "id")


def generate_skewed_rows():
    """Generate rows where one hot key has half the data, with many ties on ``at``. Null keys rarely have a value."""
    rng, records = random.Random(3), []
    for row_id in rng.sample(range(10**6), 2400):
        key = rng.choice(
            [
                "hot",
                "hot",
                "hot",
                None,
                *(f"key {rng.randrange(150)}" for _ in range(2)),
            ]
        )
        value = (
            rng.choice([1, 1, 1, 1, 2, None]) if key or rng.random() < 0.01 else None
        )
        records.append(
            {
                "key": key,
                "at": rng.choice([0, rng.randint(-900, 900)]),
                "id": row_id,
                "value": value,
            }
        )
    return records


ROWS = generate_skewed_rows()


def get_sorted_rows_by_key():
    """Return one list of rows per key, sorted by ``at`` and ``id``."""
    sorted_rows = sorted(ROWS, key=lambda row: (str(row["key"]), row["at"], row["id"]))
    return [
        list(group) for _, group in groupby(sorted_rows, key=lambda row: row["key"])
    ]


@pytest.fixture(params=[True, False], ids=["split", "whole"])
def rows(request, spark):
    with session_settings(
        spark, {MIN_SPLIT_ROWS_CONF_KEY: "1" if request.param else "1000000"}
    ):
        skewed_df = make_df(spark, ROWS, SCHEMA)
        assert bool(find_hot_keys(skewed_df, ["key"])) == request.param
        yield skewed_df


def test_deduplication_keeps_first_or_last_row_per_key(spark):
    df = make_df(spark, ROWS, SCHEMA)
    for deduplicate, index in ((first_per_key, 0), (last_per_key, -1)):
        expected = [
            (*group[index].values(), len(group)) for group in get_sorted_rows_by_key()
        ]
        assert values(
            deduplicate(df, ["key"], ORDER_COLUMNS, size=F.count("*"))
        ) == sort_rows(expected)


def test_adjacent_values_are_nearest_non_null_values_on_each_side(rows):
    expected = []
    for group in get_sorted_rows_by_key():
        candidate_ids = [row["value"] and row["id"] for row in group]
        for index, row in enumerate(group):
            sides = reversed(candidate_ids[:index]), candidate_ids[index + 1 :]
            expected.append(
                (row["id"], *(next(filter(None, side), None) for side in sides))
            )

    result_df = with_adjacent_values(
        rows, ["key"], ORDER_COLUMNS, F.when(F.col("value").isNotNull(), F.col("id"))
    )
    assert values(result_df, "id", "previous", "following") == sort_rows(expected)


@pytest.mark.parametrize(
    ("same", "max_gap"), [(["value"], None), ([], 4), (["value"], 4), ([], None)]
)
def test_collapse_runs_merges_across_slice_boundaries(rows, same, max_gap):
    expected = []
    for group in get_sorted_rows_by_key():
        runs = [group[:1]]
        for row in group[1:]:
            previous = runs[-1][-1]
            if any(row[name] != previous[name] for name in same) or (
                max_gap and row["at"] - previous["at"] > max_gap
            ):
                runs.append([])
            runs[-1].append(row)
        expected += [
            (*(run[0][name] for name in ["key", *same, "at"]), run[-1]["at"], len(run))
            for run in runs
        ]

    assert values(
        collapse_runs(rows, ["key"], ORDER_COLUMNS, same, max_gap)
    ) == sort_rows(expected)


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_lookup_join_broadcasts_only_within_row_limit(spark, rows, broadcast_rows):
    counts = Counter(row["key"] for row in ROWS)
    settings = {
        MAX_BROADCAST_ROWS_CONF_KEY: broadcast_rows,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        joined_df = lookup_join(
            rows, rows.groupBy("key").count(), ["key"], spread_by="id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (
            broadcast_rows != "0"
        )
        assert values(joined_df, "id", "count") == sorted(
            (row["id"], counts[row["key"]]) for row in ROWS if row["key"]
        )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    settings = {
        MIN_SPLIT_ROWS_CONF_KEY: "1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        df = make_df(spark, ROWS, SCHEMA)
        joined_df = salted_join(
            df, df.groupBy("key").count(), find_hot_keys(df, ["key"]), spread_by="id"
        )
        rows_per_partition = Counter(
            pid
            for key, pid in joined_df.select("key", F.spark_partition_id()).collect()
            if key == "hot"
        )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2
