"""Mix the sources of a corpus to target weights, using only DataFrame functions.

1. Each source's documents are concatenated in pseudorandom order and split into fixed-length blocks.
2. Each output shard samples how many of its slots go to each source. The counts are multinomial, conditioned
   on the per-source totals, so individual shards vary randomly while the overall mix meets its targets.
3. A source's slots are numbered consecutively across shards. A per-epoch pseudorandom permutation maps that
   number to a block index, so blocks are sampled without replacement within each epoch.
4. Slots are joined to blocks on that index.

Only word counts and positions are shuffled. All randomness is hash-based, so reruns and task retries are
deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanhouse.llm.relational import (
    LookupTable,
    to_keyed_rows,
    row_key,
    with_cumulative_offset,
)
from scanhouse.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, word_count
from scanhouse.runtime import eager_checkpoint, get_shuffle_partitions
from scanhouse.sources.files import staged

Weights = Mapping[str | None, float] | Sequence[float]

_SHUFFLE_ROUNDS = 24
_TICKETS_PER_ROW = 256


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a corpus mix. All sizes are in words."""

    sources: DataFrame
    """One row per source: ``source``, ``source_size``, ``weight`` and ``target``."""
    documents: DataFrame
    """One row per input row: a unique ``row_id``, a ``key`` shared only by duplicates, ``doc_id``, ``source``,
    ``size``, and the source's size and target."""
    spans: DataFrame
    """The sampled spans. Each places ``n_words`` words of document ``row_id`` (with its ``doc_id`` and ``source``),
    starting at ``first_word``, at ``offset`` in block ``slot`` of ``shard``, for the given ``epoch``."""

    def usage(self) -> DataFrame:
        """Return each document with its number of sampled words (``taken``), including repeats."""
        words_taken = self.spans.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
        document_usage = self.documents.join(words_taken, "row_id", "left").fillna(
            {"taken": 0}
        )
        return document_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Build the mixed corpus from the ``documents`` this plan was created for, preserving their columns.

        Returns one row per contiguous segment sampled from a document in an epoch. Fully sampled documents are
        unchanged. For partial ones, ``text`` holds the sampled words and ``n_chars``, if present, their length.
        """
        span_window = Window.partitionBy("row_id", "epoch").orderBy("first_word")
        words_skipped = (
            F.col("first_word") + F.col("n_words") - F.sum("n_words").over(span_window)
        )
        segments = (
            self.spans.withColumn("skipped", words_skipped)
            .groupBy("row_id", "epoch", "skipped", "key", "size")
            .agg(
                F.min("first_word").alias("first_word"),
                F.sum("n_words").alias("n_words"),
            )
            .groupBy("key", "size", "first_word", "n_words")
            .count()
        )
        words = F.regexp_extract_all(
            "row.text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        excerpt = F.array_join(
            F.slice(
                words, F.col("first_word").cast("int") + 1, F.col("n_words").cast("int")
            ),
            "",
        )
        excerpt_row = F.col("row").withField("text", F.col("part"))
        if "n_chars" in documents.columns:
            excerpt_row = excerpt_row.withField(
                "n_chars", F.length("part").cast(documents.schema["n_chars"].dataType)
            )
        keyed_rows = to_keyed_rows(documents, _document_key())
        # Deduplication sorts every text, so check the narrow table for duplicates first.
        if not self.documents.groupBy("key").count().filter("count > 1").isEmpty():
            keyed_rows = keyed_rows.dropDuplicates(["key"])
        return (
            LookupTable(segments, "key")
            .join(keyed_rows)
            .withColumn("part", F.when(F.col("n_words") < F.col("size"), excerpt))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
            .select(
                F.when(F.isnull("part"), F.col("row"))
                .otherwise(excerpt_row)
                .alias("row")
            )
            .select("row.*")
        )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 256,
    seed: int = 0,
    max_sources: int = 100_000,
) -> MixPlan:
    """Plan a mix of ``documents`` (``doc_id``, ``source``, ``text``) sized at ``budget`` times their word count.

    ``weights`` maps sources to weights, defaulting to 0. A sequence is assigned round-robin to the sources in
    code point order, nulls last. The budget is allocated by weight, with each source capped at ``max_epochs``
    times its size and the excess redistributed. Each source contributes its target, rounded to a whole word.

    A null source is treated like any other. Null and empty texts have size 0 and are never sampled. Long
    texts span several blocks. Every row counts, including duplicates and rows with a null id. Other columns are
    ignored, and empty input gives an empty mix. Raises ``ValueError`` for more than ``max_sources`` sources.
    """
    sizes = documents.select(
        F.monotonically_increasing_id().alias("row_id"),
        _document_key().alias("key"),
        "doc_id",
        "source",
        word_count("text").alias("size"),
    )
    with staged(sizes, "sizes") as sizes:
        totals = eager_checkpoint(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        if totals.count() > max_sources:
            raise ValueError(f"the documents have more than {max_sources} sources")
        sources = eager_checkpoint(
            _with_draws(_with_targets(totals, weights, budget, max_epochs), block_words)
        )
        source_lookup = F.broadcast(sources.withColumnRenamed("source", "name"))
        enriched_docs = sizes.join(
            source_lookup, F.col("source").eqNullSafe(F.col("name"))
        ).select(
            *sizes.columns, "source_number", "source_size", "source_start", "target"
        )
        sort_keys = ["source_number", F.xxhash64("key", F.lit(seed)), "key"]
        positioned_docs = with_cumulative_offset(
            enriched_docs, sort_keys, F.col("size"), "position"
        )
    positioned_docs = positioned_docs.withColumn(
        "position", F.col("position") - F.col("source_start")
    )
    slots = _choose_blocks(
        _draw_counts(sources, shard_blocks, seed), sources, block_words, seed
    )
    return MixPlan(
        sources.select("source", "source_size", "weight", "target"),
        positioned_docs.select(
            "row_id", "key", "doc_id", "source", "size", "source_size", "target"
        ),
        _join_slots_to_blocks(slots, positioned_docs, block_words),
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size`` - 1, seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and works for any size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _document_key() -> Column:
    return row_key("source", "text")


def _with_targets(
    totals: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Assign each source a number, a weight and a target share of the budget.

    Uses water-filling: sources reach their caps in order of cap per weight. Each source gives a candidate level
    of words per weight, assuming only the preceding sources are capped; the actual level is the maximum of these.
    """
    if isinstance(weights, Mapping):
        weight = F.coalesce(
            *(
                F.when(F.col("source").eqNullSafe(name), value)
                for name, value in weights.items()
            ),
            F.lit(0),
        )
    else:
        weight = F.lit([float(value) for value in weights])[
            F.col("source_number") % len(weights)
        ]
    cap = F.when(F.col("weight") > 0, F.col("source_size") * max_epochs).otherwise(0)
    cap_window = Window.orderBy(F.try_divide(cap, "weight"), "source_number")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(full_window) * float(budget) - (
        F.sum(cap).over(cap_window) - cap
    )
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(cap_window)
        + F.col("weight")
    )
    return (
        totals.withColumn(
            "source_number",
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
        )
        .withColumn("weight", weight.cast("double"))
        .withColumn("level", F.try_divide(remaining_words, remaining_weight))
        .withColumn(
            "target",
            F.least(
                cap,
                F.coalesce(F.max("level").over(full_window), F.lit(0.0))
                * F.col("weight"),
            ),
        )
        .drop("level")
    )


def _with_draws(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word quota, the number of block draws needed to fill it, and its cumulative offsets."""
    running_window = Window.orderBy("source_number")
    draws_sql = f"quota div source_size * blocks + (quota % source_size + {block_words - 1}) div {block_words}"
    return (
        sources.withColumn("quota", F.round("target").cast("long"))
        .withColumn(
            "blocks", F.expr(f"(source_size + {block_words - 1}) div {block_words}")
        )
        .withColumn("draws", F.when(F.col("quota") > 0, F.expr(draws_sql)).otherwise(0))
        .withColumn(
            "first_ticket", F.sum("draws").over(running_window) - F.col("draws")
        )
        .withColumn(
            "source_start",
            F.sum("source_size").over(running_window) - F.col("source_size"),
        )
    )


def _draw_counts(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Count slots per source and shard by sampling without replacement, with one ``ticket`` per block draw."""
    total_draws = sources.agg(F.sum("draws")).first()[0] or 1
    last_draw = F.col("first_ticket") + F.col("draws") - 1
    draws = (
        sources.filter("draws > 0")
        .withColumn(
            "bundle",
            F.explode(F.sequence("first_ticket", last_draw, F.lit(_TICKETS_PER_ROW))),
        )
        .repartition(sources.sparkSession.sparkContext.defaultParallelism, "bundle")
        .withColumn(
            "ticket",
            F.explode(
                F.sequence(
                    "bundle", F.least(F.col("bundle") + _TICKETS_PER_ROW - 1, last_draw)
                )
            ),
        )
        .withColumn(
            "turn", permute_index(F.col("ticket"), F.lit(total_draws), F.lit(seed))
        )
    )
    return draws.groupBy(
        "source_number", F.expr(f"turn div {shard_blocks}").alias("shard")
    ).count()


def _choose_blocks(
    slot_counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign each slot a block and the number of words to take from it.

    A source's trailing partial block comes last in each epoch, and its final draw is truncated at the target.
    """
    full_blocks = F.expr(f"source_size div {block_words}")
    permuted_index = permute_index(
        F.col("index"), full_blocks, F.xxhash64("source_number", "epoch", F.lit(seed))
    )
    epoch_words = F.least(
        "source_size", F.col("quota") - F.col("epoch") * F.col("source_size")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("ticket", F.lit(seed)), "ticket"
    )
    return (
        with_cumulative_offset(
            slot_counts, ["source_number", "shard"], F.col("count"), "before"
        )
        .join(F.broadcast(sources), "source_number")
        .repartition(get_shuffle_partitions(slot_counts.sparkSession), "shard")
        .withColumn(
            "ticket",
            F.explode(F.sequence("before", F.col("before") + F.col("count") - 1)),
        )
        .withColumn("epoch", F.expr("(ticket - first_ticket) div blocks"))
        .withColumn("index", F.expr("(ticket - first_ticket) % blocks"))
        .select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            "source_number",
            "epoch",
            F.when(F.col("index") < full_blocks, permuted_index)
            .otherwise(F.col("index"))
            .alias("block"),
            F.least(
                F.lit(block_words), epoch_words - F.col("index") * block_words
            ).alias("wanted"),
        )
    )


def _join_slots_to_blocks(
    slots: DataFrame, positioned_docs: DataFrame, block_words: int
) -> DataFrame:
    """Join slots to the document spans in their blocks. A block has few spans and at most one slot per epoch."""
    blocks = F.expr(
        f"sequence(position div {block_words}, (position + size - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    start = F.greatest("position", block_start)
    end = F.least(F.col("position") + F.col("size"), block_start + F.col("wanted"))
    return (
        positioned_docs.filter("size > 0")
        .withColumn("block", F.explode(blocks))
        .join(slots.hint("merge"), ["source_number", "block"])
        .filter(start < end)
        .select(
            "shard",
            "slot",
            (start - block_start).alias("offset"),
            *("row_id", "key", "doc_id", "source", "size", "epoch"),
            (start - F.col("position")).alias("first_word"),
            (end - start).alias("n_words"),
        )
    )
