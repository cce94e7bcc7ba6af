"""Queries that run each operator against a data directory containing one ``<table>.parquet`` per table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanhouse.llm import (
    language,
    mixing,
    near_duplicates,
    packing,
    token_files,
    toxicity,
    url_filter,
)
from scanhouse.llm.addresses import extract_host, extract_path
from scanhouse.llm.curve_search import search_curves
from scanhouse.llm.hamming_search import search_codes, sign_codes
from scanhouse.llm.katz import KatzModel
from scanhouse.llm.relational import LookupTable
from scanhouse.llm.url_filter import Rule
from scanhouse.runtime import new_scratch_path

SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3
NUM_NEIGHBOURS = 20
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assign_fold(num_folds: int) -> Column:
    """Assign each row to a fold using the CRC-32 of its ``doc_id`` as a string. Null IDs map to fold 0."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % num_folds


def sequence_layout(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token ID checksum."""
    chunks = packing.tokenize_and_chunk(
        documents, tokenizer_file("word_bpe_49k.json"), 0, SEQUENCE_TOKENS
    )
    checksums_df = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(checksums_df, SEQUENCE_TOKENS, ("doc_id", "piece", "ids_crc32"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the :func:`sequence_layout` of all documents."""
    return sequence_layout(table(spark, sf_dir, "documents"))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return each document's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        table(spark, sf_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), 2
    )
    return (
        token_files.read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def standard_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix sized at 150% of the corpus, with source weights cycling 3, 1, 2 and at most two epochs per source."""
    return mixing.plan_mix(documents, (3, 1, 2), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document word usage under the :func:`standard_mix`."""
    return standard_mix(table(spark, sf_dir, "documents")).usage()


def learned_toxicity_score(
    spark: SparkSession, documents: DataFrame, sf_dir: str
) -> Column:
    """Score ``text`` with a toxicity lexicon trained on the ``labels`` table, holding out fold 2 of 4."""
    train_labels = table(spark, sf_dir, "labels").filter(assign_fold(4) != 2)
    return toxicity.toxicity_score(
        spark, toxicity.learn_lexicon(documents, train_labels)
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    documents = table(spark, sf_dir, "documents")
    score = learned_toxicity_score(spark, documents, sf_dir)
    scored_df = documents.select(
        "doc_id", (assign_fold(4) == 2).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def identified_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each page (from text, markup and URL) and each document (from text and source).

    Page rows carry a ``page_id`` and the ``doc_id`` of the document they display; document rows have a null
    ``page_id``. The documents' ``lang`` column is used only to train the text model.
    """
    documents = table(spark, sf_dir, "documents")
    page_texts = table(spark, sf_dir, "pages").select(
        F.struct(_doc_id_from_url(), "page_id").alias("key"),
        language.extract_visible_text("html").alias("text"),
        language.declared_language("html").alias("declared"),
        extract_host("url").alias("host"),
    )
    doc_texts = documents.select(
        F.struct("doc_id").alias("key"), "text", F.col("source").alias("host")
    )
    texts = page_texts.unionByName(doc_texts, allowMissingColumns=True)
    return (
        language.identify_languages(texts, language.fit_text_model(documents))
        .select("key.*", "*")
        .drop("key")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on two-word shingles."""
    return near_duplicates.find_near_duplicates(
        table(spark, sf_dir, "documents"), shingle_words=2
    ).drop("key")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page using :data:`URL_RULES` and its host's reputation.

    A page counts as bad if the document it displays is labelled toxic or low quality.
    """
    pages = table(spark, sf_dir, "pages")
    is_bad = F.bool_or(F.greatest(F.col("toxic") == 1, F.col("quality") == 0)).alias(
        "bad"
    )
    labels = LookupTable(
        table(spark, sf_dir, "labels").groupBy("doc_id").agg(is_bad), "doc_id"
    )
    page_labels = labels.join(
        pages.select("page_id", "url", _doc_id_from_url()), "page_id"
    )
    return url_filter.classify_urls(pages, page_labels, URL_RULES)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz trigram model trained with fold 0 of 10 held out."""
    documents = table(spark, sf_dir, "documents")
    model = KatzModel.fit(
        documents.filter(assign_fold(10) != 0), new_scratch_path(spark, "katz")
    )
    return model.score(documents).select(
        "doc_id",
        (assign_fold(10) == 0).alias("held_out"),
        *("n_tokens", "n_known"),
        F.lit(model.summary.tokens).cast("long").alias("train_tokens"),
        *("base_score", "score"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each embedding whose ID is divisible by 20."""
    embeddings = table(spark, sf_dir, "embeddings")
    return search_curves(embeddings, _query_set(embeddings), NUM_NEIGHBOURS).neighbours


def nearest_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 exact nearest neighbours by sign-bit Hamming distance for each ``vec_id`` divisible by 20."""
    embeddings = table(spark, sf_dir, "embeddings")
    return search_codes(
        sign_codes(embeddings), sign_codes(_query_set(embeddings)), NUM_NEIGHBOURS
    )


def _query_set(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(F.col("vec_id") % 20 == 0)


def _doc_id_from_url() -> Column:
    """Extract the ``doc_id`` of the document a page displays from the number in its URL path."""
    return (
        F.regexp_extract(extract_path("url"), "/([0-9]+)", 1)
        .try_cast("long")
        .alias("doc_id")
    )
