"""Predict at pickup time whether a shipment will be delayed."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanhouse.models.pickup_features import pickup_table, with_feature_vector
from scanhouse.runtime import eager_checkpoint, new_scratch_path

_FEATURES = ("partner", "hub", "weight_band")
# The L2 penalty is fixed in total, not per row, so a hub with few shipments stays near the overall rate.
_PENALTY = 8.0


def delay_risk(
    facts: DataFrame, holdout_days: int = 28, model_folder: str | None = None
) -> DataFrame:
    """Return ``delay_risk`` and ``was_delayed`` for each shipment picked up in the last ``holdout_days``.

    Trains a logistic regression on earlier pickups, using only delays that occurred before the holdout
    period. The model is saved to ``model_folder``, which must not exist yet.
    """
    shipments = pickup_table(
        facts,
        holdout_days,
        delayed_at=F.min(F.when(F.col("is_delayed"), F.col("event_time"))),
    )
    is_train = F.col("picked_up_at") < F.col("cutoff")
    label = (
        F.when(F.col("delayed_at") < F.col("cutoff"), 1.0).otherwise(0.0).alias("label")
    )
    train_df = eager_checkpoint(
        shipments.filter(is_train).groupBy(*_FEATURES, label).count()
    )
    total, delayed = train_df.agg(
        F.sum("count"), F.sum(F.col("count") * F.col("label"))
    ).first()

    holdout_df = shipments.filter(~is_train)
    if total and 0 < delayed < total:
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_PENALTY / total,
            standardization=False,
            tol=1e-4,
        )
        # A freshly fitted model is serialized into every task with its training summary, which references the session.
        # Serialization fails once the session has observed a metric. Saving and reloading drops the summary.
        model_folder = model_folder or new_scratch_path(
            facts.sparkSession, "delay-model"
        )
        estimator.fit(with_feature_vector(train_df, _FEATURES)).save(model_folder)
        holdout_df = LogisticRegressionModel.load(model_folder).transform(
            with_feature_vector(holdout_df, _FEATURES)
        )
        risk = vector_to_array(F.col("probability"))[1]
    else:
        risk = F.lit(((delayed or 0) + 1) / ((total or 0) + 2))
    was_delayed = F.col("delayed_at").isNotNull()
    return holdout_df.select(
        "shipment_id", was_delayed.alias("was_delayed"), risk.alias("delay_risk")
    )
