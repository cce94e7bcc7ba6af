"""Impute invalid weights from another scan of the same shipment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanhouse.functions.rules import is_quarantined, quarantine_reason
from scanhouse.operators.sequences import with_adjacent_values


def fails_only_weight_rule() -> Column:
    """Return whether an invalid weight is the row's only quarantine reason."""
    return quarantine_reason() == "invalid_weight"


def with_donor_weights(events: DataFrame) -> DataFrame:
    """Return events that fail only the weight rule, adding ``donor_seq`` and ``repaired_weight_kg``.

    The donor is the shipment's nearest preceding valid scan with a finite weight, ordered by
    (batch_date, ingest_seq), falling back to the nearest following one. Both added columns are null
    if there is no donor.
    """
    is_donor = ~is_quarantined() & (F.col("weight_kg") < float("inf"))
    # Donors far outnumber invalid rows, so keep all columns only for invalid rows to reduce shuffle size.
    scans = events.filter(is_donor | fails_only_weight_rule()).select(
        "shipment_id",
        F.unix_date("batch_date").cast("bigint").alias("batch_day"),
        "ingest_seq",
        F.when(is_donor, F.struct("ingest_seq", "weight_kg")).alias("offer"),
        F.when(fails_only_weight_rule(), F.struct(*events.columns)).alias("broken"),
    )
    donor = F.coalesce("previous", "following")
    return (
        with_adjacent_values(
            scans, ["shipment_id"], ("batch_day", "ingest_seq"), F.col("offer")
        )
        .filter(F.col("broken").isNotNull())
        .select(
            "broken.*",
            donor["ingest_seq"].alias("donor_seq"),
            donor["weight_kg"].alias("repaired_weight_kg"),
        )
    )
