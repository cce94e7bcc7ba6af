"""Tests for language identification. The pages and hosts defined here are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scanhouse.llm import language, queries
from tests.llm.corpus import make_document, read_rows, table, disable_broadcasts
from tests.support import values

ENGLISH = "the quick brown fox jumps over the lazy dog while they watch"
GERMAN = "zwölf boxkämpfer jagen viktor quer über den großen deich"
AMBIGUOUS = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        make_document(1, f"{ENGLISH} {AMBIGUOUS}"),
        make_document(2, f"{GERMAN} {AMBIGUOUS}", "de"),
        make_document(3, None),
        make_document(4, "x", None),
    ]
    return language.fit_text_model(table(spark, "documents", rows))


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        *[("english", ENGLISH, "en", "www.news.com")] * 20,
        *[("german", GERMAN, "de", "www.blatt.com")] * 20,
        *[("english corner", ENGLISH, None, "en.blatt.com")] * 8,
        ("by markup", AMBIGUOUS, "de", "one.org"),
        ("by suffix", AMBIGUOUS, None, "one.de"),
        ("by compound suffix", AMBIGUOUS, None, "one.co.uk"),
        ("by host", AMBIGUOUS, None, "www.blatt.com"),
        ("by domain", AMBIGUOUS, None, "new.blatt.com"),
        ("by host against domain", AMBIGUOUS, "xx", "en.blatt.com"),
        ("by text against all", f"{ENGLISH} " * 5000, "de", "www.blatt.com"),
        ("unknown script", "это совсем другой язык", None, "two.org"),
        ("empty", "", "de", "www.blatt.com"),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "key string, text string, declared string, host string"
    )
    return df.withColumns(dict.fromkeys(("vote", "suffix", "language"), F.lit(1)))


@pytest.fixture(scope="module")
def found(pages, model):
    return language.identify_languages(pages, model).collect()


@pytest.mark.parametrize(
    ("key", "expected"),
    [
        ("english", "en"),
        ("german", "de"),
        ("by markup", "de"),
        ("by suffix", "de"),
        ("by compound suffix", "en"),
        ("by host", "de"),
        ("by domain", "de"),
        ("by host against domain", "en"),
        ("by text against all", "en"),
        ("unknown script", "und"),
        ("empty", "de"),
    ],
)
def test_each_signal_can_determine_language(found, key, expected):
    assert {row.language for row in found if row.key == key} == {expected}


def test_classifies_every_row_and_confidence_increases_with_evidence(pages, found):
    rows_by_key = {row.key: row for row in found}

    assert len(found) == pages.count()
    assert [
        rows_by_key[key].text_language for key in ("empty", None, "unknown script")
    ] == [None, None, "und"]
    baseline_score, domain_score, host_score, text_score = (
        rows_by_key[key].confidence for key in (None, "by domain", "by host", "german")
    )
    assert baseline_score < domain_score < host_score < text_score <= 1


def test_shuffle_joins_match_broadcast_joins(spark, pages, model, found):
    with disable_broadcasts(spark):
        shuffle_join_rows = language.identify_languages(pages, model).collect()

    assert {
        (row.key, row.language, round(row.confidence, 9)) for row in shuffle_join_rows
    } == {(row.key, row.language, round(row.confidence, 9)) for row in found}


def test_language_is_undetermined_without_training_data(spark, pages):
    predictions_df = language.identify_languages(
        pages, language.fit_text_model(table(spark, "documents", []))
    )

    assert set(values(predictions_df, "language")) == {"und"}


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        language.fit_text_model(
            table(
                spark, "documents", [make_document(1, "a"), make_document(2, "b", "de")]
            ),
            max_languages=1,
        )


def test_extracts_declared_language_and_visible_text_from_html(spark):
    cases = {
        '<HTML class=x LANG="de-AT"><script>var a="</p>"</script><nav>menu</nav><p>Guten&nbsp;Tag<!-- ad -->': (
            "de",
            "Guten Tag",
        ),
        "<html><meta content='fr' http-equiv='Content-Language'><p lang=es>1 < 2<style>p{": (
            "fr",
            "1 < 2",
        ),
        '<html data-lang="it" lang="">': (None, ""),
    }
    df = spark.createDataFrame([(html,) for html in [*cases, None]], "html string")

    actual = df.select(
        "html",
        language.declared_language("html"),
        language.extract_visible_text("html"),
    ).collect()

    assert {
        html: (lang, text and " ".join(text.split())) for html, lang, text in actual
    } == cases | {None: (None, None)}


def test_text_model_accuracy_on_held_out_sample_documents(spark, sample_dir):
    model = language.fit_text_model(
        queries.table(spark, sample_dir, "documents").filter("doc_id % 2 = 0")
    )
    held_out = [row for row in read_rows(sample_dir, "documents") if row["doc_id"] % 2]

    predicted_indices = model.log_likelihoods(
        pa.array([row["text"] for row in held_out])
    ).argmax(axis=1)

    n_correct = sum(
        index == model.languages.index(row["lang"])
        for index, row in zip(predicted_indices, held_out)
    )
    assert n_correct >= 0.98 * len(held_out)


def test_identifies_languages_of_sample_pages_and_documents(spark, sample_dir):
    lang_by_doc_id = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    page_ids = sorted(row["page_id"] for row in read_rows(sample_dir, "pages"))

    actual = values(
        queries.identified_languages(spark, sample_dir), "page_id", "doc_id", "language"
    )

    assert [row[0] for row in actual] == [None] * len(lang_by_doc_id) + page_ids
    for rows in (actual[: len(lang_by_doc_id)], actual[len(lang_by_doc_id) :]):
        assert sum(
            lang == lang_by_doc_id[doc_id] for _, doc_id, lang in rows
        ) >= 0.98 * len(rows)
