"""A distributed n-gram language model with Good-Turing discounting and Katz backoff (Katz, 1987).

    P(w | h) = c*(h w) / c(h)      if h w occurs in the training data
             = α(h) · P(w | h')    otherwise, where h' is h without its first word

    α(h) = (freed(h) / c(h)) / (1 - covered(h) / c(h'))

Here freed(h) is the total discount on the counts of the words seen after h, and covered(h) is the sum of
those words' discounted counts after h'. Discounts are integer multiples of 1/256, so both sums are stored as exact
integers and every context's probabilities sum to one.

No n-grams are pruned. Each order has its own table, partitioned by a hash of the full n-gram (see
:mod:`scanhouse.llm.packed`). The model is never broadcast, so it can be any size, and scoring does not shuffle it.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanhouse.llm import packed
from scanhouse.llm.arrays import lengths_to_offsets, list_column, segment_sums
from scanhouse.llm.packed import FAN_OUT, Columns, Shards, pack, unpack_all
from scanhouse.llm.storage import (
    large_row_writer,
    read_bucketed,
    shuffle_cleanup,
    write_bucketed,
)
from scanhouse.llm.tasks import map_texts
from scanhouse.llm.words import split_words
from scanhouse.runtime import materialize, get_shuffle_partitions
from scanhouse.sources.files import Folder, working_folder
from scanhouse.sources.frames import union_all

COUNT_UNIT = 256
BLOCK_BYTES = 10 << 20

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_MODEL_METADATA_FILE = "_model.json"
_BASE_SMOOTHING = 0.1
_TOKEN_BATCH_SIZE = 1 << 14
_START_HASH, _END_HASH = 0, 1
# Id 0 is reserved: dictionary lookups return it for out-of-vocabulary words.
_START_ID = 1


def good_turing_discounts(spectrum: Sequence[int]) -> list[int]:
    """Compute the discounts for counts 0, 1, ..., k and for any larger count, in units of 1/256.

    ``spectrum[r]`` is the number of n-grams seen r times, up to k + 1. If the spectrum is too sparse or irregular to
    give a discount strictly between zero and the count, the discount falls back to 0.5. Counts above k are considered
    reliable and discounted by just one unit, so unseen words have nonzero probability in every context.
    """
    cutoff, discounts = len(spectrum) - 1, [0]
    for count in range(1, cutoff):
        try:
            cutoff_ratio = cutoff * spectrum[cutoff] / spectrum[1]
            adjusted_count = (count + 1) * spectrum[count + 1] / spectrum[count]
            discount = (
                round(COUNT_UNIT * (count - adjusted_count) / (1 - cutoff_ratio))
                if cutoff_ratio < 1
                else 0
            )
        except ZeroDivisionError:
            discount = 0
        discounts.append(
            discount if 0 < discount < COUNT_UNIT * count else COUNT_UNIT // 2
        )
    return [*discounts, 1]


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata stored alongside the n-gram tables."""

    tokens: int
    """The number of training tokens: all words, plus one end token per document."""
    spectra: list[list[int]]
    """For each order, the number of n-grams seen 0, 1, ..., k + 1 and more than k + 1 times."""
    shards: int
    shard_tokens: int
    buckets: int

    @property
    def order(self) -> int:
        return len(self.spectra)

    @property
    def vocabulary(self) -> int:
        """The number of distinct training tokens."""
        return sum(self.spectra[0])

    def deducted(self, size: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount for each count of n-grams of order ``size``, in units of 1/256."""
        return np.array(good_turing_discounts(self.spectra[size - 1][:-1])).take(
            counts, mode="clip"
        )

    def discounted(self, size: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts, in units of 1/256."""
        return np.int64(COUNT_UNIT) * counts - self.deducted(size, counts)

    def unknown_word_probability(self) -> float:
        """Return the probability mass freed by unigram discounting, divided by the vocabulary size plus one."""
        freed = self.deducted(1, np.arange(len(self.spectra[0]))) @ self.spectra[0]
        return (
            freed / (COUNT_UNIT * self.tokens) / (self.vocabulary + 1)
            if self.tokens
            else 1.0
        )


class KatzModel:
    """A model stored in a directory, with a dictionary from word hashes to ids and one table per n-gram order."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.summary = ModelSummary(**self._folder.read_note(_MODEL_METADATA_FILE))

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        path: str,
        *,
        order: int = 3,
        discounted_counts: int = 5,
        block_bytes: int = BLOCK_BYTES,
        shard_tokens: int = 1_500_000,
        fan_out: int = FAN_OUT,
    ) -> "KatzModel":
        """Count all n-grams up to ``order`` in each document's full ``text``, and write the model to a new directory.

        Counts up to ``discounted_counts`` are discounted. Each task holds one block of about ``block_bytes`` of text
        or one shard with the n-grams of about ``shard_tokens`` tokens, and writes to at most about ``fan_out`` tasks;
        these three settings do not affect the model. Null text is treated as empty, duplicate rows are counted
        each time, and other columns are ignored.
        """
        spark = documents.sparkSession
        model_dir = Folder(documents.sparkSession, path)
        num_buckets = get_shuffle_partitions(spark)
        texts = documents.select(F.lit(None).alias("doc_id"), "text")

        def write_table(df: DataFrame, output_dir: Folder) -> DataFrame:
            return write_bucketed(df, output_dir.path, "part", num_buckets)

        with shuffle_cleanup(spark), working_folder(spark, "counts") as counts_dir:
            with working_folder(spark, "ids") as ids_dir:
                with working_folder(spark, "words") as words_dir:
                    blocks = write_table(
                        _build_word_blocks(texts, block_bytes), words_dir
                    )
                    num_tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
                    num_shards = max(
                        math.ceil(num_tokens / shard_tokens),
                        spark.sparkContext.defaultParallelism,
                    )
                    shards = Shards(num_shards, fan_out)
                    dictionary = write_table(
                        _build_vocabulary(blocks, shards), model_dir / "dictionary"
                    )
                    blocks = write_table(
                        _encode_blocks(blocks, dictionary, shards), ids_dir
                    )
                count_tables = []
                for size in range(1, order + 1):
                    # The highest order is never used as a context, so its table needs no backoff statistics.
                    output_dir = (
                        model_dir if size == order else counts_dir
                    ) / f"{size}-grams"
                    count_tables.append(
                        write_table(
                            _count_ngrams(blocks, size, shards, discounted_counts),
                            output_dir,
                        )
                    )
            spectra = [
                _frequency_spectrum(table, discounted_counts) for table in count_tables
            ]
            summary = ModelSummary(
                num_tokens, spectra, shards.count, shard_tokens, num_buckets
            )
            for size in range(1, order):
                write_table(
                    _with_backoff(
                        count_tables[size - 1],
                        count_tables[size],
                        size,
                        summary,
                        shards,
                    ),
                    model_dir / f"{size}-grams",
                )
        model_dir.write_note(_MODEL_METADATA_FILE, vars(summary))
        return cls(spark, path)

    def score(
        self,
        documents: DataFrame,
        *,
        block_bytes: int = BLOCK_BYTES,
        fan_out: int = FAN_OUT,
    ) -> DataFrame:
        """Score the full text of each row in ``documents`` (``doc_id``, ``text``).

        Text is tokenized into ASCII-lowercased words plus an end token. Returns ``doc_id``, ``n_tokens``, ``n_known``
        (in-vocabulary tokens), ``score`` (log10 probability) and ``base_score`` (a unigram baseline with add-0.1
        smoothing). Null or empty text has only the end token. Every row is scored, including duplicates and rows
        with a null id; other columns are ignored. A model trained on an empty corpus scores every row 0.
        """
        spark = documents.sparkSession
        summary = self.summary
        write_table = partial(
            write_bucketed, key="part", buckets=get_shuffle_partitions(spark)
        )

        def lookup_ngrams(size: int) -> DataFrame:
            table = self._table(f"{size}-grams")
            num_values = 3 if size < summary.order else 1
            order_replies = shards.ask(
                blocks, partial(_ngrams, size=size), table, num_values
            )
            return order_replies.withColumn("size", F.lit(size))

        with shuffle_cleanup(spark), working_folder(spark, "scoring") as scoring_dir:
            with working_folder(spark, "words") as words_dir:
                blocks = write_table(
                    _build_word_blocks(documents, block_bytes), words_dir.path
                )
                num_tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
                num_replicas = max(
                    round(num_tokens / (summary.shards * summary.shard_tokens)), 1
                )
                shards = Shards(summary.shards, fan_out, num_replicas)
                blocks = write_table(
                    _encode_blocks(blocks, self._table("dictionary"), shards),
                    (scoring_dir / "ids").path,
                )
            *lower_orders, highest_order = map(
                lookup_ngrams, range(1, summary.order + 1)
            )
            # Run the highest-order lookup first and on its own: it has the largest requests and the smallest replies.
            large_row_writer(highest_order).save((scoring_dir / "answers").path)
            replies = union_all(
                [
                    *lower_orders,
                    spark.read.schema(highest_order.schema).parquet(
                        (scoring_dir / "answers").path
                    ),
                ]
            )
            scores = _apply_with_messages(
                blocks, replies, partial(_score_block, summary, shards), _SCORE_SCHEMA
            )
            return materialize(scores, "scores")

    def _table(self, name: str) -> DataFrame:
        return read_bucketed(
            self._folder.spark,
            (self._folder / name).path,
            packed.PART_SCHEMA,
            "part",
            self.summary.buckets,
        )


def _apply_with_messages(
    parts: DataFrame,
    messages: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    grouped = parts.groupBy("part").cogroup(messages.groupBy("part"))
    return grouped.applyInArrow(
        lambda part, part_messages: func(part, part_messages), schema
    )


def _build_word_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize documents into blocks of document lengths, distinct word hashes, and tokens with start/end markers."""

    def build_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch["text"])
        hashes = np.concatenate(
            [
                [_START_HASH, _END_HASH],
                np.maximum(words.hashes >> 1, 2).astype(np.int64),
            ]
        )
        marker_positions = np.repeat(lengths_to_offsets(words.lengths), 2)[1:-1]
        tokens = np.insert(
            words.tokens + 2,
            marker_positions,
            np.tile([_START_HASH, _END_HASH], len(batch)),
        )
        return pa.record_batch(
            {
                "doc_ids": list_column(batch["doc_id"], [len(batch)]),
                "tokens": [len(tokens) - len(batch)],
                "data": [pack([words.lengths + 2, hashes, tokens])],
            }
        )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    blocks = map_texts(
        texts, build_block, "doc_ids array<long>, tokens long, data binary", block_bytes
    )
    return blocks.withColumn("part", F.monotonically_increasing_id())


def _build_vocabulary(blocks: DataFrame, shards: Shards) -> DataFrame:
    """Build a table mapping word hashes to ids. Frequent words get small ids, which compress well."""

    def assign_ids(messages: pa.Table) -> pa.Table:
        hashes, counts = unpack_all(messages)
        hashes, counts = packed.sum_by_key([hashes], [counts])
        ids = np.empty_like(counts)
        ids[np.argsort(-counts, kind="stable")] = (
            np.arange(2, len(ids) + 2) * shards.count + messages["part"][0].as_py()
        )
        ids[hashes == _START_HASH] = _START_ID
        return pa.table(
            {
                "part": messages["part"][:1],
                "data": [pack([hashes, ids], ascending=True)],
            }
        )

    word_counts = shards.send(
        blocks, lambda block: ([block[1]], [np.bincount(block[2])]), 1
    )
    return word_counts.groupBy("part").applyInArrow(assign_ids, packed.PART_SCHEMA)


def _encode_blocks(
    blocks: DataFrame, dictionary: DataFrame, shards: Shards
) -> DataFrame:
    """Encode each block as document lengths and token ids."""

    def encode(block: pa.Table, replies: pa.Table) -> pa.Table:
        lengths, hashes, tokens = unpack_all(block)
        (ids,) = shards.replies([hashes], replies)
        return pa.table(
            {
                "part": block["part"],
                "doc_ids": block["doc_ids"],
                "data": [pack([lengths, ids[tokens]])],
            }
        )

    replies = shards.ask(blocks, lambda block: [block[1]], dictionary, 1)
    return _apply_with_messages(
        blocks, replies, encode, "part long, doc_ids array<long>, data binary"
    )


def _ngrams(block: Columns, size: int) -> Columns:
    """Return the n-gram ending at each position of a block, in text order and left-padded with the start token.

    N-grams ending in a start token are included, so each context's count equals the total count of its continuations.
    """
    _, ids = block
    columns = [ids]
    while len(columns) < size:
        columns.insert(0, np.where(ids == _START_ID, ids, np.roll(columns[0], 1)))
    return columns


def _count_ngrams(
    blocks: DataFrame, size: int, shards: Shards, discounted_counts: int
) -> DataFrame:
    """Count the n-grams of order ``size``. Each output shard also includes its frequency ``spectrum``."""

    def aggregate_counts(messages: pa.Table) -> pa.Table:
        *keys, counts = unpack_all(messages)
        *keys, counts = packed.sum_by_key(keys, [counts])
        capped = np.minimum(counts[keys[-1] != _START_ID], discounted_counts + 2)
        spectrum = np.bincount(capped, minlength=discounted_counts + 3)
        return pa.table(
            {
                "part": messages["part"][:1],
                "data": [pack([*keys, counts], True)],
                "spectrum": [spectrum],
            }
        )

    partial_counts = shards.send(
        blocks,
        lambda block: (_ngrams(block, size), [np.ones_like(block[1], np.int8)]),
        1,
    )
    return partial_counts.groupBy("part").applyInArrow(
        aggregate_counts, f"{packed.PART_SCHEMA}, spectrum array<long>"
    )


def _frequency_spectrum(table: DataFrame, discounted_counts: int) -> list[int]:
    totals = table.agg(
        *(F.sum(F.col("spectrum")[count]) for count in range(discounted_counts + 3))
    ).first()
    return [total or 0 for total in totals]


def _with_backoff(
    contexts: DataFrame,
    higher_order: DataFrame,
    size: int,
    summary: ModelSummary,
    shards: Shards,
) -> DataFrame:
    """Add the backoff statistics freed(h) and covered(h) to ``contexts``, using the n-grams of order ``size + 1``."""

    def compute_contributions(shard: pa.Table, replies: pa.Table) -> pa.Table:
        *keys, counts = unpack_all(shard)
        (lower_order_counts,) = shards.replies(keys[1:], replies)
        is_token = keys[-1] != _START_ID
        sums = [
            summary.deducted(size + 1, counts) * is_token,
            summary.discounted(size, lower_order_counts) * is_token,
        ]
        return shards.messages(shard["part"][0].as_py(), keys[:-1], sums)

    def add_backoff_stats(shard: pa.Table, messages: pa.Table) -> pa.Table:
        *keys, counts = unpack_all(shard)
        sums = [np.zeros_like(counts)] * 2
        if columns := unpack_all(messages):
            totals = packed.sum_by_key(columns[:size], columns[size:])
            sums = packed.lookup_values(totals[:size], totals[size:], keys)
        return pa.table(
            {
                "part": shard["part"],
                "data": [pack([*keys, counts, *sums], ascending=True)],
            }
        )

    replies = shards.ask(higher_order, lambda shard: shard[1 : size + 1], contexts, 1)
    contributions = shards.deliver(
        _apply_with_messages(
            higher_order, replies, compute_contributions, packed.MESSAGE_SCHEMA
        ),
        2,
    )
    return _apply_with_messages(
        contexts, contributions, add_backoff_stats, packed.PART_SCHEMA
    )


def _score_block(
    summary: ModelSummary, shards: Shards, block: pa.Table, replies: pa.Table
) -> pa.Table:
    lengths, ids = columns = unpack_all(block)
    # For each order, the model statistics of the n-gram ending at each position.
    stats = {0: [np.broadcast_to(summary.tokens, len(ids))]} | {
        size: shards.replies(
            _ngrams(columns, size), replies.filter(pc.field("size") == size)
        )
        for size in range(1, summary.order + 1)
    }

    def compute_probabilities(positions: np.ndarray, size: int) -> np.ndarray:
        counts = stats[size][0][positions]
        totals = stats[size - 1][0][positions - 1]
        probs = summary.discounted(size, counts) / COUNT_UNIT / np.maximum(totals, 1)
        unseen = positions[counts == 0]
        if size == 1:
            probs[counts == 0] = summary.unknown_word_probability()
        else:
            probs[counts == 0] = compute_backoff_weights(
                unseen - 1, size - 1
            ) * compute_probabilities(unseen, size - 1)
        return probs

    def compute_backoff_weights(positions: np.ndarray, size: int) -> np.ndarray:
        weights = np.ones(len(positions))
        is_seen = stats[size][0][positions] > 0
        totals, freed, covered = (values[positions[is_seen]] for values in stats[size])
        lower_order_totals = (
            np.int64(COUNT_UNIT) * stats[size - 1][0][positions[is_seen]]
        )
        weights[is_seen] = (
            freed
            / COUNT_UNIT
            / totals
            * lower_order_totals
            / (lower_order_totals - covered)
        )
        return weights

    token_positions = np.delete(np.arange(len(ids)), lengths_to_offsets(lengths)[:-1])
    doc_lengths = lengths.astype(np.int64) - 1
    counts = stats[1][0][token_positions]
    base_probs = (counts + _BASE_SMOOTHING) / (
        summary.tokens + _BASE_SMOOTHING * (summary.vocabulary + 1)
    )
    batches = np.split(
        token_positions,
        range(_TOKEN_BATCH_SIZE, len(token_positions), _TOKEN_BATCH_SIZE),
    )
    log_probs = np.concatenate(
        [
            np.log10(compute_probabilities(positions, summary.order))
            for positions in batches
        ]
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": doc_lengths,
            "n_known": segment_sums(counts > 0, doc_lengths, np.int64),
            "base_score": segment_sums(
                np.log10(base_probs, out=base_probs), doc_lengths
            ),
            "score": segment_sums(log_probs, doc_lengths),
        }
    )
