"""Hub, region, lane and partner analytics over the star schema in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from scanhouse.analytics import estimates, hubs, journeys, partners, regions
from scanhouse.sources.tables import Tables


def hub_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average and peak daily event counts for each hub."""
    tables = Tables(spark, data_dir)
    return hubs.hub_daily_average(tables.facts, tables.hubs)


def weekly_hub_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hub's weekly volume, weekend event count and week-over-week growth."""
    tables = Tables(spark, data_dir)
    return hubs.weekly_hub_growth(tables.facts, tables.dates)


def hub_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of event statuses for each hub."""
    return hubs.hub_status_mix(Tables(spark, data_dir).facts)


def delay_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a hub's delays far exceed its baseline from the previous four weeks."""
    return hubs.delay_spike_days(Tables(spark, data_dir).facts)


def hub_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hub's busiest 60-minute window, for capacity planning."""
    return hubs.hub_peak_load(Tables(spark, data_dir).facts)


def hub_silent_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over 12 hours in a hub's scans, which may indicate outages or missing files."""
    return hubs.hub_silent_gaps(Tables(spark, data_dir).facts)


def hub_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipment dwell times for each hub."""
    return journeys.hub_dwell_times(Tables(spark, data_dir).facts)


def hub_lane_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume and travel time of each hub-to-hub lane."""
    return journeys.hub_lane_flows(Tables(spark, data_dir).facts)


def hub_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hub's PageRank centrality in the shipment network."""
    return journeys.hub_importance(Tables(spark, data_dir).facts)


def fastest_hub_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest route between each pair of hubs over the observed lanes."""
    return journeys.fastest_hub_routes(Tables(spark, data_dir).facts)


def approx_distinct_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shipments per hub, for each day and its trailing week."""
    return estimates.approx_distinct_shipments(Tables(spark, data_dir).facts)


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of event weights for each hub."""
    return estimates.approx_weight_quantiles(Tables(spark, data_dir).facts)


def frequent_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destination pincodes that account for at least 0.5% of all deliveries."""
    return estimates.frequent_destinations(Tables(spark, data_dir).facts)


def region_volume_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily volume and delays by region, using each hub's region as of that date."""
    tables = Tables(spark, data_dir)
    return regions.region_volume_as_of(tables.facts, tables.hubs, tables.region_changes)


def region_month_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, delays and distinct shipments by region, city and month, with subtotals and a grand total."""
    tables = Tables(spark, data_dir)
    return regions.region_month_subtotals(tables.facts, tables.hubs, tables.dates)


def partner_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivery partners by monthly volume, delivered weight and delay rate."""
    tables = Tables(spark, data_dir)
    return partners.partner_monthly_scorecard(
        tables.facts, tables.partners, tables.dates
    )


def partner_transit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partner's mean, median and 90th percentile time from pickup to delivery."""
    tables = Tables(spark, data_dir)
    return partners.partner_transit_times(tables.facts, tables.partners)
