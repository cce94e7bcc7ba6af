"""Status, hub and lane reports derived from each shipment's consecutive scans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanhouse.functions.times import HOUR, SECOND, epoch_micros, from_epoch_micros
from scanhouse.functions.values import total_weight
from scanhouse.operators.graph import shortest_paths, page_rank
from scanhouse.operators.sequences import collapse_runs, with_adjacent_values
from scanhouse.runtime import eager_checkpoint

_SCAN_ORDER = ("at", "event_id")


def _select_scans(facts: DataFrame, *extra_cols: str) -> DataFrame:
    return facts.select(
        "shipment_id",
        epoch_micros(F.col("event_time")).alias("at"),
        "event_id",
        *extra_cols,
    )


def _with_transitions(facts: DataFrame, state_col: str, *extra_cols: str) -> DataFrame:
    """Pair each fact with the shipment's next one as ``from_<state_col>``, ``to_<state_col>`` and elapsed ``hours``."""
    scans = with_adjacent_values(
        _select_scans(facts, state_col, *extra_cols),
        ["shipment_id"],
        _SCAN_ORDER,
        F.struct("at", state_col),
    )
    return scans.select(
        F.col(state_col).alias(f"from_{state_col}"),
        F.col(f"following.{state_col}").alias(f"to_{state_col}"),
        ((F.col("following.at") - F.col("at")) / HOUR).alias("hours"),
        *extra_cols,
    )


def status_transitions(facts: DataFrame) -> DataFrame:
    """Compute the count, share and mean duration in hours of each status transition within a shipment."""
    transitions = (
        _with_transitions(facts, "status")
        .filter(F.col("hours").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(F.count("*").alias("transition_count"), F.avg("hours").alias("mean_hours"))
    )
    share = F.col("transition_count") / F.sum("transition_count").over(
        Window.partitionBy("from_status")
    )
    return transitions.select(
        "from_status",
        "to_status",
        "transition_count",
        share.alias("share"),
        "mean_hours",
    )


def hub_dwell_times(facts: DataFrame, long_visit_hours: float = 24) -> DataFrame:
    """Compute dwell time statistics per hub. A visit is a run of a shipment's consecutive scans at one hub."""
    visits = collapse_runs(
        _select_scans(facts.dropna(subset="hub_id"), "hub_id"),
        ["shipment_id"],
        _SCAN_ORDER,
        ["hub_id"],
    )
    dwell_hours = (F.col("run_end") - F.col("run_start")) / HOUR
    return visits.groupBy("hub_id").agg(
        F.count("*").alias("visit_count"),
        F.avg(dwell_hours).alias("mean_hours"),
        F.max(dwell_hours).alias("max_hours"),
        F.count_if(dwell_hours > long_visit_hours).alias("long_visits"),
    )


def double_scan_bursts(facts: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Find runs of two or more scans with the same shipment, status and hub, with gaps up to ``max_gap_seconds``."""
    keys = ["shipment_id", "status", "hub_id"]
    runs = collapse_runs(
        _select_scans(facts, "status", "hub_id"),
        keys,
        _SCAN_ORDER,
        max_gap=max_gap_seconds * SECOND,
    )
    return runs.filter("run_rows > 1").select(
        *keys,
        from_epoch_micros(F.col("run_start")).alias("first_time"),
        from_epoch_micros(F.col("run_end")).alias("last_time"),
        F.col("run_rows").alias("scan_count"),
    )


def hub_lane_flows(facts: DataFrame) -> DataFrame:
    """Compute move count, total departure weight and mean transit hours for each directed hub-to-hub lane."""
    return (
        _with_transitions(facts.dropna(subset="hub_id"), "hub_id", "weight_kg")
        .filter(F.col("from_hub_id") != F.col("to_hub_id"))
        .groupBy("from_hub_id", "to_hub_id")
        .agg(
            F.count("*").alias("move_count"),
            total_weight(F.col("weight_kg")).alias("total_kg"),
            F.avg("hours").alias("mean_hours"),
        )
    )


def hub_importance(facts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each hub's PageRank on the lane graph, weighting edges by move count."""
    hubs = facts.select(F.col("hub_id").alias("node")).dropna().distinct()
    lanes = (
        hub_lane_flows(facts)
        .select("from_hub_id", "to_hub_id", "move_count")
        .toDF("source", "target", "weight")
    )
    return page_rank(hubs, eager_checkpoint(lanes), damping).withColumnRenamed(
        "node", "hub_id"
    )


def fastest_hub_routes(facts: DataFrame) -> DataFrame:
    """Find the shortest path by mean hours for each pair of connected hubs, with the direct lane's hours if any."""
    lanes = (
        hub_lane_flows(facts)
        .select("from_hub_id", "to_hub_id", "mean_hours")
        .toDF("source", "target", "cost")
    )
    lanes = eager_checkpoint(lanes)
    routes = shortest_paths(lanes).join(
        lanes.withColumnRenamed("cost", "direct_hours"), ["source", "target"], "left"
    )
    return routes.select(
        F.col("source").alias("from_hub_id"),
        F.col("target").alias("to_hub_id"),
        F.col("cost").alias("route_hours"),
        "direct_hours",
        F.col("first_hop").alias("next_hub_id"),
    )
