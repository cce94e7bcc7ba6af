"""Archive inactive shipments to keep the fact table small."""

import logging
from datetime import datetime

from pyspark.sql import functions as F

from scanhouse.functions.times import epoch_micros, from_epoch_micros
from scanhouse.operators.skew import find_hot_keys, salted_join
from scanhouse.schemas import UTC_TIMESTAMP
from scanhouse.sources.files import staged
from scanhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def archive_old_shipments(
    warehouse: Warehouse, retention_days: int = 60, now: datetime | None = None
) -> int:
    """Archive shipments inactive for more than ``retention_days`` as of ``now``; return the number of facts moved.

    ``now`` is in UTC and defaults to the latest event time. A shipment's facts move together, and an interrupted
    run is completed by the next one. Only facts added to the warehouse are archived, not those in its snapshot.
    """
    warehouse.finish_rewrite()
    facts = warehouse.facts
    if now:
        as_of = F.lit(now.isoformat()).cast(UTC_TIMESTAMP)
    else:
        as_of = from_epoch_micros(
            F.lit(facts.agg(epoch_micros(F.max("event_time"))).first()[0]).cast("long")
        )
    is_recent = F.col("event_time") >= as_of - F.make_dt_interval(F.lit(retention_days))
    active = (
        facts.filter(is_recent)
        .select("shipment_id")
        .distinct()
        .withColumn("is_active", F.lit(True))
    )
    expired = warehouse.added_facts.filter(~is_recent)
    joined = salted_join(
        expired,
        active,
        find_hot_keys(expired, ["shipment_id"]),
        spread_by="event_id",
        how="left",
    )
    with staged(
        joined.filter(F.isnull("is_active")).select(*facts.columns), "archive"
    ) as inactive_facts:
        warehouse.move_to_archive(inactive_facts)
        log.info("archived %d facts", archived_count := inactive_facts.count())
    return archived_count
