"""Models trained on the historical facts in ``data_dir`` and evaluated on the most recent ones."""

from pyspark.sql import DataFrame, SparkSession

from scanhouse.models import delay_risk, shift_clusters, transit_time, volume_forecast
from scanhouse.sources.tables import Tables


def delay_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delay risk as of pickup for shipments from the last four weeks."""
    return delay_risk.delay_risk(Tables(spark, data_dir).facts)


def transit_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hours to delivery as of pickup for shipments from the last four weeks."""
    return transit_time.transit_time(Tables(spark, data_dir).facts)


def hub_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each hub's daily volume two weeks ahead and return it alongside the actuals."""
    return volume_forecast.hub_volume_forecast(Tables(spark, data_dir).facts)


def hub_shift_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hubs into three clusters by their hourly pickup distribution, for shift planning."""
    return shift_clusters.hub_shift_clusters(Tables(spark, data_dir).facts)
