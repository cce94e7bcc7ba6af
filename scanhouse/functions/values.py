"""Column helpers for UUID normalization, weights, status predicates and exact percentages."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanhouse.schemas import PERCENT, WEIGHT

_CANONICAL_UUID_PATTERN = (
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
)
_UNHYPHENATED_UUID_PATTERN = (
    r"\A(\p{XDigit}{8})(\p{XDigit}{4})(\p{XDigit}{4})(\p{XDigit}{4})(\p{XDigit}{12})\z"
)


def is_canonical_uuid(text: Column) -> Column:
    """Check whether ``text`` is a lowercase UUID in hyphenated 8-4-4-4-12 format."""
    return text.rlike(_CANONICAL_UUID_PATTERN)


def normalize_uuid(text: Column) -> Column:
    """Normalize a UUID to canonical form, ignoring case, braces and hyphens. Return null if it is invalid."""
    digits = F.translate(text, "{}-", "")
    normalized = F.lower(
        F.regexp_replace(digits, _UNHYPHENATED_UUID_PATTERN, "$1-$2-$3-$4-$5")
    )
    return F.when(is_canonical_uuid(text), text).when(
        digits.rlike(_UNHYPHENATED_UUID_PATTERN), normalized
    )


def nan_as_null(number: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(number), number)


def to_stored_weight(weight: Column) -> Column:
    """Cast a weight to the warehouse type, rounding half up to two decimals. Return null on NaN or overflow."""
    return weight.try_cast(WEIGHT)


def total_weight(weight: Column) -> Column:
    """Sum stored weights, returning 0 instead of null if there are none.

    Summing integer hundredths is exact and much faster than summing decimals at the total's precision.
    """
    hundredths = F.coalesce(F.sum((weight * 100).cast("bigint")), F.lit(0))
    return (hundredths.cast("decimal(18,0)") / 100).cast("decimal(18,2)")


def has_status(status: str) -> Column:
    """Check whether the row's status equals ``status``. Null-safe: a null status yields false."""
    return F.col("status").eqNullSafe(status)


def event_time_if_status(status: str) -> Column:
    """Return the row's event time if it has ``status``, otherwise null."""
    return F.when(has_status(status), F.col("event_time"))


def percent(part: Column, total: Column) -> Column:
    """Compute 100 * part / total, rounded half up to two places. Decimal arithmetic avoids float error on ties."""
    return (part.cast("decimal(18,0)") * 100 / total.cast("decimal(18,0)")).cast(
        PERCENT
    )


def floor_to(number: Column, step: int) -> Column:
    """Round the integer ``number`` down to a multiple of ``step``."""
    return number - F.pmod(number, F.lit(step))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def expand_struct_once(struct_col: Column) -> Column:
    """Expand an expensive struct expression into separate ``select`` columns, evaluating it only once.

    The optimizer inlines an expression into every downstream filter on it, but not through a generator.
    """
    return F.inline_outer(F.array(struct_col))
