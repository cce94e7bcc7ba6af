"""Standard reports over the star schema in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from scanhouse.analytics import standard
from scanhouse.jobs.report import row_counts, run_report
from scanhouse.operators.cleaning import valid_events
from scanhouse.runtime import new_scratch_path
from scanhouse.sources.tables import Tables

WEEKEND_SERVICE_QUERY = """
WITH activity AS (
    SELECT hub_id, partner_id, date_key, count(*) AS events, count(*) FILTER (WHERE is_delayed) AS delays
    FROM fact_shipment_events
    GROUP BY hub_id, partner_id, date_key
), service AS (
    SELECT region, partner_name, is_weekend, sum(events)::BIGINT AS event_count, sum(delays)::BIGINT AS delayed_count
    FROM activity JOIN dim_hub USING (hub_id) JOIN dim_partner USING (partner_id) JOIN dim_date USING (date_key)
    GROUP BY region, partner_name, is_weekend
)
SELECT *, (rank() OVER (PARTITION BY region, is_weekend ORDER BY event_count DESC))::INT AS volume_rank
FROM service
"""


def daily_city_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hub city and day."""
    tables = Tables(spark, data_dir)
    return standard.daily_city_volume(tables.facts, tables.hubs, tables.dates)


def top_delay_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hub cities with the highest delay rate."""
    tables = Tables(spark, data_dir)
    return standard.top_delay_cities(tables.facts, tables.hubs)


def hub_weight_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank events by weight within each hub."""
    return standard.hub_weight_rank(Tables(spark, data_dir).facts)


def running_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries by hub and day, with a running total."""
    return standard.running_delivered(Tables(spark, data_dir).facts)


def delay_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hub's daily delay rate and its change since the hub's previous day with events."""
    return standard.delay_rate_change(Tables(spark, data_dir).facts)


def partner_heaviest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three events by weight for each delivery partner."""
    tables = Tables(spark, data_dir)
    return standard.partner_heaviest(tables.facts, tables.partners)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event keys among the valid raw events, before deduplication."""
    return standard.duplicate_events(valid_events(Tables(spark, data_dir).raw_events))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hour of day."""
    return standard.hourly_volume(Tables(spark, data_dir).facts)


def star_wide_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the facts and their hub, partner and date dimensions into one wide table."""
    tables = Tables(spark, data_dir)
    return standard.star_wide_events(
        tables.facts, tables.hubs, tables.partners, tables.dates
    )


def analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight standard SQL queries as one job, write the results, and return their row counts."""
    return row_counts(
        run_report(Tables(spark, data_dir), new_scratch_path(spark, "report"))
    )


def adhoc_warehouse_sql(
    spark: SparkSession, data_dir: str, query: str = WEEKEND_SERVICE_QUERY
) -> DataFrame:
    """Run ad hoc SQL on the star schema. The default query ranks partners by weekday and weekend volume per region."""
    return Tables(spark, data_dir).sql(query)
