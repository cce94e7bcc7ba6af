"""Helpers for building small test corpora. All texts, addresses and labels are synthetic."""

import random
import re
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from scanhouse.operators.skew import (
    MAX_BROADCAST_ROWS_CONF_KEY,
    MIN_SPLIT_ROWS_CONF_KEY,
)
from scanhouse.runtime import session_settings
from tests.support import make_arrow_table, make_df

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "score",
    "key",
    "row",
    "size",
    "part",
    "length",
    "piece",
    "count",
    "node",
    "host",
    "rank",
    "id",
    "_salt",
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


def generate_text(seed, n_words, vocab_size=3000):
    """Generate a text of `n_words` words sampled from a Zipf distribution."""
    cum_weights = list(accumulate(1 / rank for rank in range(1, vocab_size + 1)))
    return " ".join(
        number_to_word(word_id)
        for word_id in random.Random(seed).choices(
            range(vocab_size), cum_weights=cum_weights, k=n_words
        )
    )


def number_to_word(number):
    return "".join(
        ("ba", "ce", "di", "fo", "gu", "ha", "ke", "mi", "no", "pu")[int(digit)]
        for digit in str(number)
    )


def make_document(doc_id, text, lang="en", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_edge_case_documents():
    """Return typical documents plus nulls, blanks, unusual characters, a very long text, and duplicate rows and IDs."""
    return [
        *(
            make_document(i, generate_text(i, 5 + 13 * i), source=f"s{i % 3}")
            for i in range(40)
        ),
        make_document(100, None),
        make_document(101, ""),
        make_document(102, " \t\r\n\x0b\x0c"),
        make_document(103, "ONE"),
        make_document(
            104,
            "  Éa ÉA\u00a0éa\u2003x 中文 😀\n\n\nb\x00c <|endoftext|> it's \u0301e\r\n",
            lang=None,
            source=None,
        ),
        make_document(105, generate_text("long", 30_000)),
        make_document(106, "x" * 5000),
        *[make_document(107, generate_text("twice", 30))] * 3,
        make_document(108, generate_text("first", 30)),
        make_document(108, generate_text("second", 40)),
        make_document(None, generate_text("nameless", 30)),
        make_document(-(2**62), generate_text("far", 30)),
        dict.fromkeys(("doc_id", "text", "lang", "source", "n_chars")),
    ]


def table(spark, table_name, rows, partitions=3):
    """Build a repartitioned DataFrame for the named table, with extra columns to expose name collisions."""
    schema = StructType.fromDDL(
        ", ".join(
            [
                SCHEMAS[table_name],
                *(f"{column} string" for column in COLLIDING_COLUMN_NAMES),
            ]
        )
    )
    return make_df(
        spark,
        [dict.fromkeys(COLLIDING_COLUMN_NAMES, "extra") | row for row in rows],
        schema,
    ).repartition(partitions)


def write_corpus_tables(data_dir, **rows_by_table):
    """Write the corpus tables as Parquet, leaving unspecified tables empty. Requires an active SparkSession."""
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(
                rows_by_table.get(table_name, []), StructType.fromDDL(schema)
            ),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def tokenize_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def disable_broadcasts(spark):
    """Return a context manager that forces lookups to use the large-table path: a shuffle join with salted hot keys."""
    settings = {
        MAX_BROADCAST_ROWS_CONF_KEY: "0",
        MIN_SPLIT_ROWS_CONF_KEY: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return session_settings(spark, settings)
