"""Tests for the corpus pipeline. The insults are synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from scanhouse.llm import queries
from scanhouse.runtime import materialize
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    table,
    tokenize_words,
    write_corpus_tables,
)
from tests.support import values


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write_corpus_tables(tmp_path_factory.mktemp("no-corpus"))


def test_each_stage_processes_previous_stage_output(spark, empty_folder):
    injected_docs = [
        make_document(200, f"{generate_text('rude', 80)} you stup1d m0ron"),
        make_document(201, "это совсем другой язык " * 5, lang=None),
        make_document(202, generate_text(39, 510)),
    ]
    stage_dfs = [table(spark, "documents", make_edge_case_documents() + injected_docs)]
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], empty_folder), name))

    input_ids, non_toxic_ids, readable_ids, deduped_ids, mixed_ids = (
        Counter(values(df, "doc_id")) for df in stage_dfs[:5]
    )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:5])
    assert input_ids - non_toxic_ids == {200: 1}
    assert non_toxic_ids - readable_ids == dict.fromkeys(
        [None, 100, 101, 102, 104, 201], 1
    )
    assert readable_ids - deduped_ids == {107: 2, 108: 1, 202: 1}
    words_before, words_after = (
        sum(len(tokenize_words(text)) for text in values(df, "text"))
        for df in stage_dfs[3:5]
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=3)
    assert Counter(values(stage_dfs[5].filter("piece = 0"), "doc_id")) == mixed_ids


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.language_model_scores,
        queries.identified_languages,
        queries.packed_sequences,
        queries.near_duplicate_groups,
        queries.nearest_vectors,
        queries.nearest_codes,
        queries.url_verdicts,
        queries.token_file_index,
        queries.source_mix,
        queries.toxicity_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
