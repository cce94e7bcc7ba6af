from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scanhouse.llm import packed
from scanhouse.llm.components import connected_components
from scanhouse.llm.relational import LookupTable, with_cumulative_offset
from scanhouse.llm.tasks import rebatch_by_bytes
from scanhouse.llm.words import split_words
from tests.llm.corpus import disable_broadcasts, tokenize_words
from tests.support import get_physical_plan, values

hypothesis_settings = settings(deadline=None, database=None)
key_rows = st.lists(
    st.tuples(*[st.integers(0, 3) | st.integers(0, 2**packed.KEY_BITS - 1)] * 3),
    min_size=1,
)


@hypothesis_settings
@given(st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x0c\r\x1c\x85\xa0\x00")))
def test_split_words_splits_on_ascii_whitespace_only(texts):
    words = split_words(pa.array([None, *texts], pa.string())[1:])
    expected = [tokenize_words(text) for text in texts]

    assert words.lengths.tolist() == list(map(len, expected))
    hash_word_pairs = set(
        zip(words.hashes[words.tokens].tolist(), sum(expected, []), strict=True)
    )
    assert (
        len(hash_word_pairs)
        == len(dict(hash_word_pairs))
        == len(set(sum(expected, [])))
    )


@hypothesis_settings
@given(
    st.lists(st.lists(st.none() | st.text(max_size=300), min_size=1)),
    st.integers(1, 1000),
)
def test_rebatch_by_bytes_preserves_rows_and_flushes_at_target_size(
    chunks, target_bytes
):
    batches = list(
        rebatch_by_bytes(
            [
                pa.record_batch({"text": pa.array(chunk, pa.string())})
                for chunk in chunks
            ],
            "text",
            target_bytes,
        )
    )

    assert [text for batch in batches for text in batch["text"].to_pylist()] == sum(
        chunks, []
    )
    assert all(
        sum(len((text or "").encode()) for text in batch["text"].to_pylist()[:-1])
        < target_bytes
        for batch in batches
    )


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 2**63 - 1)), min_size=1), st.booleans())
def test_pack_unpack_round_trip(columns, ascending):
    columns[0].sort()
    data = pa.scalar(
        packed.pack([np.array(column, np.int64) for column in columns], ascending)
    )

    assert [column.tolist() for column in packed.unpack(data)] == columns


@hypothesis_settings
@given(key_rows, key_rows)
def test_sum_and_lookup_use_full_composite_key(stored_keys, query_keys):
    *key_columns, counts = packed.sum_by_key(
        list(np.array(stored_keys).T), [np.ones(len(stored_keys), np.int64)]
    )
    (actual,) = packed.lookup_values(
        key_columns, [counts], list(np.array(query_keys + stored_keys).T)
    )

    assert list(zip(*key_columns)) == sorted(set(stored_keys))
    assert actual.tolist() == [
        Counter(stored_keys)[key] for key in query_keys + stored_keys
    ]


def test_cumulative_offset_continues_across_ties_and_range_partitions(spark):
    df = spark.range(3000).select(
        F.greatest("id", F.lit(2000)).alias("_part"), (F.col("id") % 7).alias("_tie")
    )

    actual = values(
        with_cumulative_offset(df, ["_part", "_tie"], F.col("_tie"), "before")
    )

    assert [row[:2] for row in actual] == values(df)
    assert [row[2] for row in actual] == list(
        accumulate((row[1] for row in actual[:-1]), initial=0)
    )


def test_lookup_table_is_broadcast_only_within_threshold(spark):
    df = spark.range(300).withColumn("key", F.least("id", F.lit(100)))
    lookup_df = spark.range(99, 101).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("name")
    )
    broadcast_join_df = LookupTable(lookup_df, "key").join(df, "id")

    with disable_broadcasts(spark):
        salted_join_df = LookupTable(lookup_df, "key").join(df, "id")
        assert "Broadcast" not in get_physical_plan(
            salted_join_df
        ) and "_salt" in get_physical_plan(salted_join_df)
        assert values(salted_join_df) == values(broadcast_join_df)
    assert (
        "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
        and broadcast_join_df.count() == 201
    )


@pytest.mark.parametrize("task_links", [20, 1000])
def test_connected_components_of_chain_star_and_pair(spark, task_links):
    chain = np.random.default_rng(1).permutation(80).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 440)),
        (901, 900),
        (900, 901),
        (7, 7),
    ]

    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), task_links
    )

    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys([500, *range(400, 440)], 400)
        | {900: 900, 901: 900}
    )
    assert values(components_df) == sorted(expected.items())
