"""Dry-run checks that report how incoming batches would load, without writing to the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanhouse.days import batch_days, in_batches
from scanhouse.functions.rules import limit_violations
from scanhouse.functions.values import true_condition_names, to_stored_weight
from scanhouse.operators.cleaning import batch_counts, triage, valid_events
from scanhouse.operators.facts import (
    batch_refusals,
    with_canonical_id,
    with_reject_reason,
)
from scanhouse.operators.history import count_by_day, not_among, possible_matches
from scanhouse.operators.skew import find_hot_keys, salted_join
from scanhouse.runtime import eager_checkpoint, materialize
from scanhouse.schemas import EVENT_KEY


def batch_run_counts(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Dry-run the daily pipeline and report each batch's row counts by stage, outcome and expected inserts."""
    triaged = materialize(
        with_reject_reason(triage(events)).drop("ingest_seq", "destination_pincode"),
        "triaged",
    )
    valid = valid_events(triaged)
    outcome = (
        F.when(
            F.col("malformed_lines") + F.col("unreadable_times") > 0, "transform_failed"
        )
        .when(F.col("reasons").isNotNull(), "load_refused")
        .otherwise("loaded")
    )
    batches = batch_counts(triaged).join(batch_refusals(valid), "batch_date", "left")
    count_cols = ["raw_rows", "quarantined_rows", "duplicate_rows", "kept_rows"]
    batches = eager_checkpoint(
        batches.select("batch_date", *count_cols, outcome.alias("outcome"))
    )

    loaded = with_canonical_id(
        valid.filter(
            in_batches(batch_days(batches.filter(F.col("outcome") == "loaded")))
        )
    )
    first_seen = loaded.groupBy(*EVENT_KEY).agg(F.min("batch_date").alias("batch_date"))
    new_events = not_among(
        first_seen, possible_matches(facts, loaded, count_by_day(loaded))
    )
    insert_counts = new_events.groupBy("batch_date").agg(
        F.count("*").alias("inserted_rows")
    )
    return batches.join(insert_counts, "batch_date", "left").fillna(
        {"inserted_rows": 0}
    )


def load_violations(events: DataFrame) -> DataFrame:
    """Return one row per processed event and field that violates a warehouse limit, with the reason in ``problem``."""
    violation_cols = [
        violation.alias(field) for field, violation in limit_violations().items()
    ]
    checked = events.select("ingest_seq", "batch_date", *violation_cols)
    return checked.unpivot(
        ["ingest_seq", "batch_date"], None, "column_name", "problem"
    ).dropna(subset="problem")


def hub_city_conflicts(events: DataFrame, hubs: DataFrame) -> DataFrame:
    """List conflicting cities for a hub within a batch, flagging whether each matches the hub dimension."""
    keys = ["batch_date", "hub_code"]
    cities = (
        events.dropna(subset="hub_city")
        .groupBy(*keys, "hub_city")
        .agg(F.count("*").alias("row_count"))
    )
    conflicts = cities.groupBy(*keys).agg(
        (F.sum("row_count") > F.max("row_count")).alias("has_several")
    )
    stored_cities = hubs.select("hub_code", F.col("hub_city").alias("stored_city"))
    return (
        cities.join(conflicts.filter("has_several"), keys)
        .join(stored_cities, "hub_code", "left")
        .select(
            *cities.columns,
            F.col("hub_city").eqNullSafe(F.col("stored_city")).alias("is_stored_city")
        )
    )


def conflicting_resends(
    events: DataFrame, facts: DataFrame, hubs: DataFrame, partners: DataFrame
) -> DataFrame:
    """Find processed events with the same key as a stored fact but different values. Loads ignore these events."""
    incoming = with_canonical_id(events)
    stored = possible_matches(facts, incoming, count_by_day(incoming)).select(
        *EVENT_KEY,
        "event_id",
        "hub_id",
        "partner_id",
        F.struct("weight_kg", "destination_pincode").alias("stored")
    )
    matched = (
        salted_join(
            incoming, stored, find_hot_keys(incoming, EVENT_KEY), spread_by="ingest_seq"
        )
        .join(
            hubs.select("hub_id", F.col("hub_code").alias("stored_code")),
            "hub_id",
            "left",
        )
        .join(partners, "partner_id", "left")
    )
    weight_differs = ~to_stored_weight(F.col("weight_kg")).eqNullSafe(
        F.col("stored.weight_kg")
    )
    differences = {
        "hub_code": ~F.equal_null("hub_code", "stored_code"),
        "delivery_partner": ~F.equal_null("delivery_partner", "partner_name"),
        "weight_kg": weight_differs | limit_violations()["weight_kg"].isNotNull(),
        "destination_pincode": ~F.equal_null(
            "destination_pincode", "stored.destination_pincode"
        ),
    }
    changed = matched.withColumn(
        "changed_fields", true_condition_names(differences)
    ).filter(F.col("changed_fields") != "")
    return changed.select("ingest_seq", "batch_date", "event_id", "changed_fields")
