"""Predict a shipment's transit time at pickup."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanhouse.functions.times import hours_between
from scanhouse.models.pickup_features import pickup_table, with_feature_vector
from scanhouse.runtime import eager_checkpoint

_FEATURES = ("partner", "hub", "area", "route")
# Each category's effect is shrunk as if it had this many additional shipments of average duration.
_PRIOR_SHIPMENTS = 5.0


def transit_time(facts: DataFrame, holdout_days: int = 28) -> DataFrame:
    """Return ``predicted_hours`` and ``actual_hours`` for each shipment picked up in the last ``holdout_days``.

    Trains a ridge regression on shipments delivered before the holdout period. The target is log-transformed,
    so effects are multiplicative (a slow partner scales every route) and outliers have little influence.
    """
    hours = hours_between(F.col("picked_up_at"), F.col("delivered_at"))
    shipments = pickup_table(facts, holdout_days).withColumn(
        "actual_hours", F.when(hours >= 0, hours)
    )
    delivered = shipments.filter(
        F.col("actual_hours").isNotNull() & (F.col("delivered_at") < F.col("cutoff"))
    )
    label = F.avg(F.log1p("actual_hours")).alias("label")
    train_df = eager_checkpoint(
        delivered.groupBy(*_FEATURES).agg(label, F.count("*").alias("count"))
    )
    total, min_label, max_label = train_df.agg(
        F.sum("count"), F.min("label"), F.max("label")
    ).first()

    holdout_df = shipments.filter(F.col("picked_up_at") >= F.col("cutoff"))
    if total and not math.isclose(min_label, max_label):
        penalty = _PRIOR_SHIPMENTS / total
        estimator = LinearRegression(
            weightCol="count", regParam=penalty, standardization=False, tol=1e-4
        )
        model = estimator.fit(with_feature_vector(train_df, _FEATURES))
        holdout_df = model.transform(with_feature_vector(holdout_df, _FEATURES))
    else:
        holdout_df = holdout_df.withColumn("prediction", F.lit(min_label or 0.0))
    predicted = F.expm1(F.greatest("prediction", F.lit(0.0)))
    return holdout_df.select(
        "shipment_id", "actual_hours", predicted.alias("predicted_hours")
    )
