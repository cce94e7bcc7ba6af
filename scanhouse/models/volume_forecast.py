"""Forecast each hub's daily event volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanhouse.runtime import eager_checkpoint

_NEWEST_DAYS_WEIGHT = 1_000_000


def hub_volume_forecast(
    facts: DataFrame,
    horizon_days: int = 14,
    level_half_life: float = 6,
    pattern_half_life: float = 365,
) -> DataFrame:
    """Return ``forecast_events`` and ``actual_events`` per hub and day for the last ``horizon_days``.

    The forecast uses only data before the horizon. It is the hub's recent level times a weekday seasonality
    factor. Both are weighted medians, so they are robust to outages, peak weeks and faulty scanners. They are
    estimated from the last week and every earlier week in which the hub has facts. Weights decay exponentially
    with age, with half-lives of ``level_half_life`` and ``pattern_half_life`` days respectively. With the
    defaults, the median follows a level shift once it has lasted a week.
    """
    daily = eager_checkpoint(
        facts.dropna(subset=["hub_id", "date_key"])
        .groupBy("hub_id", "date_key")
        .count()
    )
    first_day, last_day = (
        F.lit(day).cast("date")
        for day in daily.agg(F.min("date_key"), F.max("date_key")).first()
    )
    horizon_start = F.date_sub(last_day, horizon_days - 1)
    age = F.datediff(horizon_start, "date_key")
    week = F.ceil(age / 7).cast("int")

    # Week 0 is the horizon. Weeks without facts are skipped, so a date from a reset clock adds one week, not years.
    weeks = (
        daily.filter(age > 0)
        .select("hub_id", F.explode(F.array(week, F.lit(1), F.lit(0))).alias("week"))
        .distinct()
    )
    week_start = F.date_sub(horizon_start, 7 * F.col("week"))
    week_end = F.when(F.col("week") == 0, last_day).otherwise(F.date_add(week_start, 6))
    calendar = F.sequence(F.greatest(week_start, first_day), week_end)
    series = (
        weeks.withColumn("date_key", F.explode(calendar))
        .join(daily, ["hub_id", "date_key"], "left")
        .fillna(0)
    )

    def weighted_median(value: Column, half_life: float) -> Column:
        weight = _NEWEST_DAYS_WEIGHT * F.pow(0.5, F.greatest(age, F.lit(0)) / half_life)
        return F.percentile(value, 0.5, F.floor(weight) + 1)

    train_count = F.when(age > 0, F.col("count"))
    hub_window = Window.partitionBy("hub_id")
    weekday_window = Window.partitionBy("hub_id", F.weekday("date_key"))
    weekday_factor = weighted_median(F.col("against_week"), pattern_half_life).over(
        weekday_window
    )
    return (
        series.repartition("hub_id")
        .withColumn(
            "against_week",
            F.try_divide(
                train_count,
                F.avg(train_count).over(Window.partitionBy("hub_id", "week")),
            ),
        )
        .withColumn("factor", F.coalesce(weekday_factor, F.lit(1.0)))
        .withColumn(
            "level",
            F.zeroifnull(
                weighted_median(
                    F.try_divide(train_count, "factor"), level_half_life
                ).over(hub_window)
            ),
        )
        .withColumn("forecast_events", F.col("level") * F.col("factor"))
        .filter(age <= 0)
        .select(
            "hub_id",
            "date_key",
            F.col("count").alias("actual_events"),
            "forecast_events",
        )
    )
