"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic test data."""

import zlib

import pytest

from scanhouse.llm import queries
from scanhouse.llm.toxicity import Lexicon, learn_lexicon, toxicity_score
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    read_rows,
    number_to_word,
    table,
    write_corpus_tables,
)
from tests.support import sort_rows, get_physical_plan, values

LEXICON = Lexicon(
    {"idiot": 2, "worthless": 2, "trash": 1, "moron*": 1, "moronic": 3, "shut up": 0.5},
    ["trash can"],
)


def evidence(text):
    return LEXICON.evidence(text)[0]


@pytest.mark.parametrize(
    "text",
    [
        "idiot",
        "You IDIOT!!",
        "1d10t",
        "іdіоt",
        "ＩＤＩＯＴ",
        "𝐢𝐝𝐢𝐨𝐭",
        "ídïöt",
        "id\u200biot",
        "@idiot",
        "idiot$$$",
        "w0rth1e$$",
    ],
)
def test_detects_obfuscated_terms(text):
    assert evidence(text) == 2


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        " ",
        "idiotic",
        "nonidiot",
        "1010",
        "moron",
        "the Trash\n can",
        "shut upstairs",
    ],
)
def test_non_toxic_text_scores_zero(text):
    assert LEXICON.score(text) == 0


def test_phrases_stems_and_exceptions_count_once_each():
    assert evidence("Shut   up, morons") == 1.5
    assert evidence("moronic") == 3
    assert evidence("trash trash can trash") == 2
    assert evidence("you idiot, utter idiot, you idiot") == 4


def test_score_is_length_normalized_without_truncating_text():
    lexicon = Lexicon({"idiot": 2}, length_power=0.5, midpoint=1, steepness=1)

    assert lexicon.score("word " * 3 + "idiot") == pytest.approx(1 / 2)
    assert lexicon.score("word " * 39_999 + "idiot") == pytest.approx(1 / 101)
    assert Lexicon({}, []).score("idiot") == 0


def test_scores_edge_case_documents_without_shuffle(spark, tmp_path):
    rows = make_edge_case_documents() + [make_document(200, "idiot")] * 2
    documents_df = queries.table(
        spark, write_corpus_tables(tmp_path, documents=rows), "documents"
    )

    scored_df = documents_df.select("doc_id", toxicity_score(spark, LEXICON))

    assert values(scored_df) == sort_rows(
        (row["doc_id"], LEXICON.score(row["text"])) for row in rows
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_learns_words_and_stems_without_overfitting_to_duplicate_text(spark):
    def make_document_with_word(doc_id, word):
        return make_document(
            doc_id, f"{generate_text(doc_id, 30)} {word} {generate_text(-doc_id, 30)}"
        )

    clean_docs = [
        make_document_with_word(i, "loser" if i % 4 == 0 else "")
        for i in range(1000, 1300)
    ]
    toxic_docs = [
        make_document_with_word(i, "zorp" if i % 2 else f"quux{number_to_word(i)}")
        for i in range(2000, 2030)
    ]
    toxic_docs += [
        make_document(i, "the zorp likes marmalade today") for i in range(3000, 3030)
    ]
    labels = [
        {"doc_id": row["doc_id"], "toxic": int(row in toxic_docs)}
        for row in clean_docs + toxic_docs
    ]
    labels += [
        {"doc_id": None, "toxic": 1},
        {"doc_id": 1, "toxic": None},
        {"doc_id": 2001, "toxic": 0},
        {"doc_id": 100, "toxic": 1},
    ]

    lexicon = learn_lexicon(
        table(spark, "documents", make_edge_case_documents() + clean_docs + toxic_docs),
        table(spark, "labels", labels),
    )

    assert min(map(lexicon.score, ["z0rp", "quuxing", "imbecile"])) > 0.6
    assert (
        max(map(lexicon.score, ["marmalade", "loser", generate_text("fresh", 300)]))
        < 0.1
    )


def test_precision_and_recall_on_held_out_sample_documents(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_sample_dir, "labels")
    }

    results = values(queries.toxicity_scores(spark, large_sample_dir))

    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in results
    )
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in results
        if held_out and doc_id in labels
    ]
    true_pos, false_pos, false_neg = (
        pairs.count(pair) for pair in [(1, 1), (0, 1), (1, 0)]
    )
    # Recall is limited because 5% of the documents labelled toxic are junk text with no toxic terms left.
    assert (
        true_pos / (true_pos + false_pos) >= 0.98
        and true_pos / (true_pos + false_neg) >= 0.93
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    labels = read_rows(sample_dir, "labels")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)}
        for row in labels
    ]
    flipped_dir = write_corpus_tables(
        tmp_path, documents=read_rows(sample_dir, "documents"), labels=flipped_labels
    )

    assert values(queries.toxicity_scores(spark, flipped_dir)) == values(
        queries.toxicity_scores(spark, sample_dir)
    )
