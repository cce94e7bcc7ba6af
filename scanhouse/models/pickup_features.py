"""Build model features from the shipment attributes known at pickup time."""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanhouse.analytics.shipments import pickups
from scanhouse.runtime import materialize

_NUM_HASH_FEATURES = 1 << 15


def pickup_table(facts: DataFrame, holdout_days: int, **outcomes: Column) -> DataFrame:
    """Return one row per picked-up shipment with its features, ``delivered_at``, ``outcomes`` and ``cutoff``.

    The cutoff is ``holdout_days`` before the latest event. Models are trained on data before it and
    evaluated on pickups at or after it. All features are categorical, so shipments with identical features
    can be aggregated into one weighted training row and training time stops growing with data volume.
    """
    cutoff = facts.agg(F.max("event_time")).scalar() - F.make_dt_interval(
        days=F.lit(holdout_days)
    )
    area = F.substring("destination_pincode", 1, 3)
    features = {
        "hub": F.col("hub_id"),
        "partner": F.col("partner_id"),
        "area": area,
        "route": F.concat("hub_id", F.lit(">"), area),
        "weight_band": F.floor(F.log2("weight_kg")),
    }
    shipments = pickups(
        facts, "hub_id", "partner_id", "weight_kg", "destination_pincode", **outcomes
    ).select(
        "shipment_id",
        "picked_up_at",
        "delivered_at",
        *outcomes,
        cutoff.alias("cutoff"),
        *(feature.cast("string").alias(name) for name, feature in features.items()),
    )
    return materialize(shipments, "pickups")


def with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector. Feature hashing needs no vocabulary and tolerates null or unseen values."""
    return FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    ).transform(df)
