import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scanhouse.llm import packing, queries
from scanhouse.llm.tokenizing import TOKEN_ID_DTYPE
from tests.llm.corpus import make_edge_case_documents, read_rows, table
from tests.support import sort_rows, values


def reference_pack(lengths, capacity):
    """In-memory reference bin packing: pair up large pieces, then place the rest by best-fit decreasing."""
    remaining = sorted(lengths, reverse=True)
    bins = []
    while remaining and 3 * remaining[0] > capacity:
        bins.append([remaining.pop(0)])
        if partner := next(
            (
                length
                for length in remaining
                if capacity / 3 < length <= capacity - bins[-1][0]
            ),
            None,
        ):
            remaining.remove(partner)
            bins[-1].append(partner)
    for length in remaining:
        if (
            best_fit := max(
                (bin_ for bin_ in bins if sum(bin_) + length <= capacity),
                key=sum,
                default=None,
            )
        ) is None:
            bins.append(best_fit := [])
        best_fit.append(length)
    return bins


def pieces_of(rows, capacity):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    for row, encoding in zip(
        rows,
        tokenizer.encode_batch(
            [row["text"] or "" for row in rows], add_special_tokens=False
        ),
    ):
        ids = np.array([*encoding.ids, 0], TOKEN_ID_DTYPE)
        for index, start in enumerate(range(0, len(ids), capacity)):
            yield row["doc_id"], index, start, len(
                piece := ids[start : start + capacity]
            ), piece.tobytes()


def get_contiguous_fill_sizes(packed_df, capacity):
    fill_sizes = Counter()
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == fill_sizes[sequence_id] <= capacity - length
        fill_sizes[sequence_id] += length
    assert sorted(fill_sizes) == list(range(len(fill_sizes)))
    return sorted(fill_sizes.values())


def test_plan_bins_pairs_large_pieces_before_placing_small_ones():
    assert packing.plan_bins({7: 1, 6: 3, 5: 1, 4: 1, 2: 1}, 12) == [
        (7, 0, 1, 1, 0),
        (5, 0, 1, 1, 7),
        (6, 1, 1, 1, 0),
        (6, 1, 1, 1, 6),
        (6, 2, 1, 1, 0),
        (4, 2, 1, 1, 6),
        (2, 2, 1, 1, 10),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.dictionaries(st.integers(1, size), st.integers(1, 25))
        )
    )
)
def test_histogram_plan_matches_reference_packing(case):
    capacity, counts = case
    bins = defaultdict(list)
    for length, first_bin, num_bins, per_bin, offset in packing.plan_bins(
        counts, capacity
    ):
        for bin_id in range(first_bin, first_bin + num_bins):
            assert sum(bins[bin_id]) == offset
            bins[bin_id] += [length] * per_bin

    assert Counter(sum(bins.values(), [])) == counts
    assert sorted(map(sum, bins.values())) == sorted(
        map(sum, reference_pack(Counter(counts).elements(), capacity))
    )


def test_plan_stays_small_for_a_trillion_pieces():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**9, 2048).tolist(), start=1)
    )

    assert len(packing.plan_bins(counts, 2048)) < 20_000


def test_chunks_packs_and_assembles_edge_case_documents(spark):
    rows = make_edge_case_documents()
    pieces_df = packing.tokenize_and_chunk(
        table(spark, "documents", rows),
        queries.tokenizer_file("word_bpe_49k.json"),
        0,
        256,
    )

    packed_df = packing.pack(
        pieces_df.withColumns({"offset": pieces_df.ids, "_rank": pieces_df.piece}), 256
    )

    assert values(packed_df, "doc_id", "_rank", "start", "length", "ids") == sort_rows(
        pieces_of(rows, 256)
    )
    assert get_contiguous_fill_sizes(packed_df, 256) == sorted(
        map(sum, reference_pack(values(packed_df, "length"), 256))
    )
    sequences = dict(
        values(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 10"):
        packing.pack(
            spark.createDataFrame(
                [(1, 0, 5), (2, 0, length)], "doc_id long, piece int, length long"
            ),
            10,
        )


def test_sample_packing_is_within_one_percent_of_optimal(spark, sample_dir):
    packed_df = queries.packed_sequences(spark, sample_dir)

    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in pieces_of(read_rows(sample_dir, "documents"), 2048)
    ]
    assert values(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    fill_sizes = get_contiguous_fill_sizes(packed_df, 2048)
    assert len(fill_sizes) <= 1.01 * sum(fill_sizes) / 2048
