"""The two validation steps applied to a scan before it is loaded into the warehouse.

*Quarantine rules* catch common scanner errors before deduplication.
*Warehouse limits* are the star schema's column constraints, which Parquet does not enforce.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanhouse.functions.values import normalize_uuid, true_condition_names, nan_as_null
from scanhouse.schemas import EVENT_FIELDS, MAX_LENGTHS, WEIGHT_OVERFLOW_KG

OPTIONAL_FIELDS = ("weight_kg", "destination_pincode")


def quarantine_rules() -> dict[str, Column]:
    """Map each rule name to a predicate matching invalid rows. Predicates are never null; a null weight is valid."""
    return {
        "missing_shipment_id": F.col("shipment_id").isNull(),
        "invalid_weight": F.col("weight_kg").isNotNull() & (F.col("weight_kg") <= 0),
        "missing_hub_code": F.col("hub_code").isNull(),
    }


def is_quarantined() -> Column:
    """Check whether the row fails any quarantine rule."""
    return reduce(operator.or_, quarantine_rules().values())


def quarantine_reason() -> Column:
    """Return the comma-separated names of the quarantine rules that the row fails."""
    return true_condition_names(quarantine_rules())


def limit_violations() -> dict[str, Column]:
    """Map each field of an enriched event to its warehouse limit violation, or null if the value is valid."""
    checks = {
        name: F.when(F.length(name) > max_length, "too_long")
        for name, max_length in MAX_LENGTHS.items()
    }
    checks["shipment_id"] = F.when(
        normalize_uuid(F.col("shipment_id")).isNull(), "not_uuid"
    )
    checks["weight_kg"] = F.when(
        F.abs(nan_as_null(F.col("weight_kg"))) >= WEIGHT_OVERFLOW_KG, "out_of_range"
    )

    def check_field(name: str) -> Column:
        if name in OPTIONAL_FIELDS:
            return checks[name]
        return F.when(F.col(name).isNull(), "missing").otherwise(checks.get(name))

    return {name: check_field(name) for name in EVENT_FIELDS}


def is_storable() -> Column:
    """Check whether the enriched event satisfies all warehouse limits."""
    return F.coalesce(*limit_violations().values()).isNull()


def reject_reason(fields: Sequence[str] = EVENT_FIELDS) -> Column:
    """Return comma-separated ``field:violation`` pairs for ``fields``, or an empty string if all are valid."""
    violations = limit_violations()
    return F.concat_ws(
        ",", *(F.concat(F.lit(f"{name}:"), violations[name]) for name in fields)
    )
