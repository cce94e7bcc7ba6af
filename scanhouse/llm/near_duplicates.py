"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are deduplicated to one representative, however many there are.
2. An LSH forest over MinHash signatures generates candidate edges, which form candidate clusters.
3. The candidates' full shingle sets are grouped by cluster, where edges are verified by exact similarity.
4. The connected components of the verified edges are the duplicate groups.

Each step emits at most a few edges per document, and each task holds a bounded number of sets
and shingles.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanhouse.llm.arrays import list_column, whole
from scanhouse.llm.components import MAX_EDGES_PER_TASK, connected_components
from scanhouse.llm.lsh_forest import LSHForest
from scanhouse.llm.relational import LookupTable, to_keyed_rows, row_key
from scanhouse.llm.shingles import ShingleSets, shingle_sets, similar_components
from scanhouse.llm.storage import shuffle_cleanup
from scanhouse.llm.tasks import map_texts
from scanhouse.runtime import eager_checkpoint, materialize

_SET_HASH_COLUMNS = ("set_low", "set_high")
_SIGNATURE_SCHEMA = "key struct<doc_id: long, content: long>, size long, set_low long, set_high long, paths array<long>, sketch binary"
_MEMBER_SCHEMA = "node long, cluster long, size long, shingles array<long>"
_BRIDGE_SAMPLING_INTERVAL = 16
# In the worst case, each set is compared with every shingle in its tile. This cap bounds that cost for short texts.
_SETS_PER_TILE = 1000


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: LSHForest = LSHForest(),
    tile_shingles: int = 1_000_000,
    task_links: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Group ``documents`` (``doc_id``, ``text``) connected by a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id), ``kept`` (whether the row has
    that id) and the row's ``key``. Full texts are compared, with only ASCII letters lowercased.
    Null and empty texts have no shingles or edges. Every input row appears in the output. Rows with the same id
    share their edges and group. Rows with a null id have no edges or group, and are kept. Other columns
    are ignored.

    ``tile_shingles`` and ``task_links`` bound per-task memory and do not affect the result.
    """

    def compute_signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"], shingle_words)
        id_columns = {
            "key": batch["key"],
            "size": sets.sizes,
            **dict(zip(_SET_HASH_COLUMNS, sets.fingerprints())),
        }
        return pa.record_batch(id_columns | forest.describe(sets))

    texts = documents.select(row_key("text").alias("key"), "text")
    signatures = materialize(
        map_texts(texts, compute_signatures, _SIGNATURE_SCHEMA), "signatures"
    ).select("*", "key.doc_id")
    is_matchable = (F.col("size") > 0) & F.isnotnull("doc_id")
    signature_aggs = [F.first(name).alias(name) for name in ("size", "paths", "sketch")]
    id_aggs = [F.min("doc_id").alias("node"), F.max("doc_id").alias("last")]
    with shuffle_cleanup(documents.sparkSession):
        distinct_sets = materialize(
            signatures.filter(is_matchable)
            .groupBy(*_SET_HASH_COLUMNS)
            .agg(*id_aggs, *signature_aggs),
            "sets",
        )
        candidates = forest.candidates(distinct_sets, threshold)

    clusters = connected_components(candidates, task_links)
    members = _with_shingle_sets(documents, clusters, shingle_words)
    verified_edges = _verify_candidates(
        members,
        Fraction(threshold).limit_denominator(10_000),
        tile_shingles,
        task_links,
    )
    duplicate_sets = LookupTable(
        distinct_sets.filter("last > node").select(
            *_SET_HASH_COLUMNS, F.col("node").alias("a")
        ),
        *_SET_HASH_COLUMNS,
    )
    exact_match_edges = duplicate_sets.join(
        signatures.filter(is_matchable).select(
            *_SET_HASH_COLUMNS, F.col("doc_id").alias("b")
        ),
        "b",
    ).select("a", "b")

    groups = connected_components(
        verified_edges.unionByName(exact_match_edges), task_links
    ).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return (
        LookupTable(groups, "doc_id")
        .join(signatures.select("doc_id", "size", "key"), "key", "left")
        .select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("doc_id")).alias("kept"),
            "key",
        )
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Deduplicate ``documents`` to one row per :func:`find_near_duplicates` group, preserving all columns.

    Keeps the row with the smallest id, breaking ties by a hash of the text.
    Rows with a null id are always kept.
    """
    by_id = (
        find_near_duplicates(documents, **options)
        .filter(F.isnotnull("doc_id"))
        .groupBy("doc_id", "kept")
    )
    decisions = by_id.agg(
        F.count("*").alias("rows"), F.min("key.content").alias("content")
    )
    decisions = LookupTable(
        decisions.filter("NOT kept OR rows > 1").drop("rows"), "doc_id"
    )
    keyed_rows = to_keyed_rows(documents, row_key("text")).withColumn(
        "doc_id", F.col("key.doc_id")
    )
    passthrough_rows = decisions.join(keyed_rows, "key", "left_anti").select("row.*")
    if decisions.rows.filter("kept").isEmpty():
        return passthrough_rows
    deduped_rows = (
        decisions.join(keyed_rows, "key")
        .filter("kept AND key.content = content")
        .dropDuplicates(["doc_id"])
    )
    return passthrough_rows.union(deduped_rows.select("row.*"))


def _with_shingle_sets(
    documents: DataFrame, clusters: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute each candidate's shingles from its text. Returns ``node``, ``cluster``, ``size`` and ``shingles``."""

    def compute_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"], shingle_words)
        hashes = list_column(sets.hashes.view(np.int64), sets.sizes)
        return (
            batch.drop_columns("text")
            .append_column("size", pa.array(sets.sizes))
            .append_column("shingles", hashes)
        )

    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text")
    candidates = (
        LookupTable(clusters, "node")
        .join(texts, "text")
        .select("node", F.col("component").alias("cluster"), "text")
    )
    return materialize(
        map_texts(candidates.distinct(), compute_shingles, _MEMBER_SCHEMA), "shingles"
    )


def _verify_candidates(
    members: DataFrame, threshold: Fraction, tile_shingles: int, task_links: int
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the connected components of each cluster's exact similarity graph.

    A cluster too large for one task is hash-partitioned into tiles. Its first document is replicated to every
    tile and a sample of the others to two, so a large duplicate group is connected in one pass. Only documents
    still outside the cluster's largest group that could have a match are then compared with the rest across tiles.
    """
    padded_size = F.sum(F.greatest("size", F.lit(tile_shingles // _SETS_PER_TILE)))
    tile_count = F.ceil(padded_size / tile_shingles)
    large_clusters = LookupTable(
        members.groupBy("cluster").agg(tile_count.alias("tiles")).filter("tiles > 1"),
        "cluster",
    )
    if not large_clusters.count:
        return _spanning_edges_per_tile(members, ["cluster"], threshold)
    members = large_clusters.join(members, "node", "left").fillna({"tiles": 1})
    tile = _assign_tile("tiles")
    target_tiles = (
        F.when(F.col("node") == F.col("cluster"), _all_tiles("tiles"))
        .when(
            F.hash("node") % _BRIDGE_SAMPLING_INTERVAL == 0,
            F.array_distinct(F.array(tile, (tile + 1) % F.col("tiles"))),
        )
        .otherwise(F.array(tile))
    )
    edges = eager_checkpoint(
        _spanning_edges_per_tile(
            members.withColumn("tile", F.explode(target_tiles)),
            ["cluster", "tile"],
            threshold,
        )
    )

    groups = LookupTable(connected_components(edges, task_links), "node")
    members = groups.join(
        _prune_unmatchable_sets(members.filter("tiles > 1"), threshold), "node", "left"
    )
    members = materialize(
        members.withColumn("group", F.coalesce("component", "node")), "crowds"
    )
    group_sizes = members.groupBy("cluster", "group").agg(padded_size.alias("size"))
    layouts = group_sizes.groupBy("cluster").agg(
        F.max(F.struct("size", "group"))["group"].alias("main"),
        F.ceil(F.max("size") / tile_shingles).alias("main_tiles"),
        F.ceil((F.sum("size") - F.max("size")) / tile_shingles).alias("other_tiles"),
    )
    members = LookupTable(layouts.filter("other_tiles > 0"), "cluster").join(
        members, "node"
    )
    in_main_group = F.col("group") == F.col("main")
    tile = F.when(
        in_main_group, F.col("other_tiles") + _assign_tile("main_tiles")
    ).otherwise(_assign_tile("other_tiles"))
    partner_tiles = _all_tiles(
        F.col("other_tiles") + F.when(in_main_group, 0).otherwise(F.col("main_tiles"))
    )
    paired_members = members.withColumn("partner", F.explode(partner_tiles))
    paired_members = paired_members.withColumns(
        {"low": F.least(tile, "partner"), "high": F.greatest(tile, "partner")}
    )
    return edges.unionByName(
        _spanning_edges_per_tile(paired_members, ["cluster", "low", "high"], threshold)
    )


def _prune_unmatchable_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop sets that cannot reach the threshold because too many of their shingles appear in no other set.

    This removes most of a large cluster whose texts only share a passage, and needs just one shingle frequency count.
    """
    members = members.withColumn(
        "member", F.struct("node", "size", F.xxhash64("shingles").alias("content"))
    )
    by_shingle = members.select(
        "member", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.count("*").alias("uses"), F.min("member").alias("member")
    ).filter("uses = 1")
    size = F.col("member.size")
    n_shared = F.col("member.size") - F.col("count")
    unmatchable = (
        unique_shingles.groupBy("member")
        .count()
        .filter(n_shared * threshold.denominator < size * threshold.numerator)
    )
    return (
        LookupTable(unmatchable.select("member"), "member")
        .join(members, "node", "left_anti")
        .drop("member")
    )


def _assign_tile(count: str) -> Column:
    return F.pmod(F.xxhash64("node", "shingles"), F.col(count))


def _all_tiles(count: Column | str) -> Column:
    return F.sequence(
        F.lit(0).cast("long"), (F.col(count) if isinstance(count, str) else count) - 1
    )


def _spanning_edges_per_tile(
    members: DataFrame, tile_keys: list[str], threshold: Fraction
) -> DataFrame:
    """Return edges spanning the connected components of each tile's exact similarity graph."""

    def find_edges(rows: pa.Table) -> pa.Table:
        nodes = rows["node"].to_numpy()
        sets = ShingleSets(
            whole(rows["shingles"]).flatten().to_numpy().view(np.uint64),
            rows["size"].to_numpy(),
        )
        labels = nodes[similar_components(sets, threshold)]
        return pa.table({"a": labels[labels != nodes], "b": nodes[labels != nodes]})

    return (
        members.select(*tile_keys, "node", "size", "shingles")
        .groupBy(*tile_keys)
        .applyInArrow(find_edges, "a long, b long")
    )
