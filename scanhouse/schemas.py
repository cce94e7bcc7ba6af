"""Schemas, keys and constraints of the tables that the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
UTC_TIMESTAMP = TimestampNTZType()
WEIGHT = DecimalType(6, 2)
PERCENT = DecimalType(5, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Expected scanner statuses. Other values are stored unchanged.
PICKED_UP = "PICKED_UP"
IN_TRANSIT = "IN_TRANSIT"
AT_HUB = "AT_HUB"
OUT_FOR_DELIVERY = "OUT_FOR_DELIVERY"
DELIVERED = "DELIVERED"
DELAYED = "DELAYED"
STATUSES = (PICKED_UP, IN_TRANSIT, AT_HUB, OUT_FOR_DELIVERY, DELIVERED, DELAYED)

# Deduplication key: scans that match on these three columns are the same event.
EVENT_KEY = ("shipment_id", "event_time", "status")

# Deduplication keeps the first record in arrival order. The source columns identify the raw file split
# that a row was read from; rows that arrive with a sequence number already assigned have none.
SOURCE_COLUMNS = ("source_file", "source_offset")
ARRIVAL_ORDER = ("batch_date", *SOURCE_COLUMNS, "ingest_seq")

_EVENT_COLUMN_TYPES = {
    "shipment_id": STRING,
    "event_time": STRING,
    "hub_code": STRING,
    "hub_city": STRING,
    "delivery_partner": STRING,
    "status": STRING,
    "weight_kg": DOUBLE,
    "destination_pincode": STRING,
}
_ENRICHED_COLUMN_TYPES = _EVENT_COLUMN_TYPES | {
    "event_time": UTC_TIMESTAMP,
    "event_date": DATE,
    "event_hour": INT,
    "is_delayed": BOOLEAN,
}
_ARRIVAL_COLUMN_TYPES = {"ingest_seq": BIGINT, "batch_date": DATE}
_SOURCE_COLUMN_TYPES = {"source_file": STRING, "source_offset": BIGINT}

EVENT = build_schema(**_EVENT_COLUMN_TYPES)
EVENT_FIELDS = tuple(_EVENT_COLUMN_TYPES)

RAW_EVENTS = build_schema(
    **_ARRIVAL_COLUMN_TYPES, landed_at=UTC_TIMESTAMP, **_EVENT_COLUMN_TYPES
)
RAW_LINES = build_schema(
    line_seq=BIGINT, batch_date=DATE, file_name=STRING, line_text=STRING
)
PROCESSED_EVENTS = build_schema(**_ARRIVAL_COLUMN_TYPES, **_ENRICHED_COLUMN_TYPES)
REGION_CHANGES = build_schema(
    hub_code=STRING, region=STRING, effective_date=DATE, recorded_at=UTC_TIMESTAMP
)

# Fields outside the event schema. String values are stored as plain text; all other values are JSON-encoded.
EXTRA_FIELDS = ArrayType(build_schema(name=STRING, type=STRING, value=STRING))

PROCESSED_ZONE = build_schema(
    **_ARRIVAL_COLUMN_TYPES, **_ENRICHED_COLUMN_TYPES, **_SOURCE_COLUMN_TYPES
)
QUARANTINE_ZONE = build_schema(
    **_ARRIVAL_COLUMN_TYPES,
    **_EVENT_COLUMN_TYPES,
    quarantine_reason=STRING,
    **_SOURCE_COLUMN_TYPES,
)
REJECT_ZONE = build_schema(
    **_ARRIVAL_COLUMN_TYPES,
    **_ENRICHED_COLUMN_TYPES,
    reject_reason=STRING,
    **_SOURCE_COLUMN_TYPES,
)
REPAIRED_ZONE = build_schema(
    **_ARRIVAL_COLUMN_TYPES,
    **_ENRICHED_COLUMN_TYPES,
    donor_seq=BIGINT,
    **_SOURCE_COLUMN_TYPES,
)
FEED_LINES = MALFORMED_ZONE = build_schema(
    **_ARRIVAL_COLUMN_TYPES, file_name=STRING, line_text=STRING, **_SOURCE_COLUMN_TYPES
)
DEAD_LETTER_LINES = build_schema(
    **_ARRIVAL_COLUMN_TYPES,
    file_name=STRING,
    line_text=STRING,
    reason=STRING,
    **_SOURCE_COLUMN_TYPES,
)
EVENT_LOG = build_schema(
    **_ARRIVAL_COLUMN_TYPES,
    **{
        name: _ENRICHED_COLUMN_TYPES[name]
        for name in (*EVENT_KEY, "hub_code", "delivery_partner")
    },
    **_SOURCE_COLUMN_TYPES,
    micro_batch=BIGINT,
)

FACTS = build_schema(
    event_id=BIGINT,
    shipment_id=STRING,
    hub_id=BIGINT,
    partner_id=BIGINT,
    date_key=DATE,
    event_time=UTC_TIMESTAMP,
    status=STRING,
    weight_kg=WEIGHT,
    destination_pincode=STRING,
    is_delayed=BOOLEAN,
)
HUBS = build_schema(
    hub_id=BIGINT,
    hub_code=STRING,
    hub_city=STRING,
    region=STRING,
    valid_from=DATE,
    valid_to=DATE,
    is_current=BOOLEAN,
)
PARTNERS = build_schema(partner_id=BIGINT, partner_name=STRING)
DATES = build_schema(
    date_key=DATE, week_of_year=INT, month=INT, year=INT, is_weekend=BOOLEAN
)

HUB_TABLE = "dim_hub"
PARTNER_TABLE = "dim_partner"
DATE_TABLE = "dim_date"
FACT_TABLE = "fact_shipment_events"

# The star schema, dimensions first. The first column of each table is its primary key.
STAR_SCHEMA = {
    HUB_TABLE: HUBS,
    PARTNER_TABLE: PARTNERS,
    DATE_TABLE: DATES,
    FACT_TABLE: FACTS,
}

# Constraints beyond types and primary keys: not-null columns, natural keys and foreign keys.
REQUIRED_COLUMNS = {
    HUB_TABLE: ("hub_id", "hub_code", "hub_city"),
    PARTNER_TABLE: ("partner_id", "partner_name"),
    DATE_TABLE: tuple(DATES.names),
    FACT_TABLE: ("event_id", *EVENT_KEY),
}
NATURAL_KEYS = {
    HUB_TABLE: ("hub_code",),
    PARTNER_TABLE: ("partner_name",),
    FACT_TABLE: EVENT_KEY,
}
FOREIGN_KEYS = {
    "hub_id": HUB_TABLE,
    "partner_id": PARTNER_TABLE,
    "date_key": DATE_TABLE,
}

INPUT_TABLES = {
    "raw_events": RAW_EVENTS,
    "raw_lines": RAW_LINES,
    "processed_events": PROCESSED_EVENTS,
    "hub_region_changes": REGION_CHANGES,
}

# Maximum string length, in code points, that the warehouse accepts for each event field.
MAX_LENGTHS = {
    "hub_code": 20,
    "hub_city": 100,
    "delivery_partner": 100,
    "status": 30,
    "destination_pincode": 10,
}
MAX_STORED_LENGTHS = MAX_LENGTHS | {
    "partner_name": MAX_LENGTHS["delivery_partner"],
    "region": 50,
}
# The smallest weight that overflows the warehouse's decimal(6,2) after rounding.
WEIGHT_OVERFLOW_KG = 9999.995
