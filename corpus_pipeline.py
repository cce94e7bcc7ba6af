"""Five-stage pipeline from raw documents to packed training sequences. Each stage's output is saved as Parquet.

A stage takes the Spark session, the previous stage's output and the data directory. All stages but the last
return their input columns, unchanged unless stated, so extra columns of any name pass through.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanhouse.llm import language, queries
from scanhouse.llm.near_duplicates import drop_near_duplicates
from scanhouse.llm.relational import row_key, anti_join_by_key
from scanhouse.runtime import materialize

MIN_LANGUAGE_CONFIDENCE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.3. Null and empty texts are kept; duplicate rows get the same result."""
    return docs.filter(
        queries.learned_toxicity_score(spark, docs, sf_dir) < queries.TOXICITY_THRESHOLD
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no corpus language, or match only with low confidence.

    ``lang`` is used as the declared language and ``source`` as the host; both are nullable. Null texts and
    texts without letters are dropped, and duplicate rows get the same result. If no document declares a
    language, there are no labels to train on and all documents are kept.
    """
    model = language.fit_text_model(docs)
    key = row_key("text", "lang", "source")
    if not model.languages:
        return docs
    pages = docs.select(
        key.alias("key"),
        "text",
        F.col("lang").alias("declared"),
        F.col("source").alias("host"),
    )
    is_unidentified = (F.col("language") == language.UNDETERMINED) | F.isnull(
        "text_language"
    )
    is_low_confidence = F.col("confidence") < MIN_LANGUAGE_CONFIDENCE
    return anti_join_by_key(
        docs,
        key,
        language.identify_languages(pages, model).filter(
            is_unidentified | is_low_confidence
        ),
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with five-word shingle similarity >= 0.8, keeping one row per group.

    Rows with the same id form one group. Null and empty texts never match on similarity, and rows with a
    null id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, including each document twice, once, partially or not at all.

    Repeated and partial documents keep their ``doc_id``. A null source is treated as a separate source, and
    texts without words are dropped.
    """
    return queries.standard_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences. A null or empty text takes one token."""
    return queries.sequence_layout(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_dedup", drop_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
