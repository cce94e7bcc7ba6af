"""Generate a small synthetic dataset of edge cases that still conform to the schemas.

The data is heavily skewed: one shipment has a third of the fact rows, many with the same timestamp,
and duplicates of one event make up a third of each input. It also includes timestamps on window
boundaries and in a daylight saving gap, orphaned foreign keys, and nulls in nullable columns.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from scanhouse.schemas import EVENT_FIELDS, STATUSES
from tests.support import shipment, write_tables

START_TIME = datetime(2026, 1, 25)
DST_GAP_TIME = datetime(2026, 3, 8, 2, 30)
BATCH_DATES = [date(2026, 3, 7) + timedelta(days=offset) for offset in range(8)]
HOT_SHIPMENT = shipment(0)
CITIES = ["Alpha", "alpha", "Alpha ", "Bêta", "\U0001d538stral", "\uff5aeta", "C" * 100]
REGIONS = ["East", "West", "", None]
PINCODES = ["001234", "001999", "560001", " 56", "", None]
INVALID_STATUSES = ["delayed", "DELIVERED ", ""]


def write_edge_case_tables(data_dir, seed=7):
    rng = random.Random(seed)
    facts = _generate_facts(rng)
    return write_tables(
        data_dir,
        fact_shipment_events=facts,
        dim_hub=_generate_hubs(rng),
        dim_partner=[
            {"partner_id": partner_id, "partner_name": f"Partner {partner_id}"}
            for partner_id in (1, 2, 3, 5)
        ],
        dim_date=_generate_dates(),
        hub_region_changes=_generate_region_changes(rng),
        raw_events=_generate_raw_events(rng, facts),
        raw_lines=_generate_raw_lines(rng, facts),
        processed_events=_generate_processed_events(rng, facts),
    )


def _maybe_edge_case(rng, default, *edge_cases, rate=0.05):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _generate_hubs(rng):
    return [
        {
            "hub_id": hub_id,
            "hub_code": f"H{hub_id}",
            "hub_city": CITIES[hub_id % len(CITIES)],
            "region": rng.choice(REGIONS),
            "valid_from": rng.choice([START_TIME.date(), None]),
            "is_current": rng.choice([True, None]),
        }
        for hub_id in range(10)
    ]


def _generate_dates():
    days = [
        START_TIME.date() + timedelta(days=offset)
        for offset in range(2, 60)
        if offset != 20
    ]
    return [
        {
            "date_key": day,
            "week_of_year": day.isocalendar().week,
            "month": day.month,
            "year": day.year,
            "is_weekend": day.isoweekday() > 5,
        }
        for day in days
    ]


def _generate_region_changes(rng):
    changes = [
        {
            "hub_code": rng.choice(["H1", "H2", "H3", "H4", "h1", None]),
            "region": rng.choice(REGIONS),
            "effective_date": _maybe_edge_case(
                rng, START_TIME.date() + timedelta(days=7 * rng.randrange(1, 7)), None
            ),
            "recorded_at": rng.choice([START_TIME, DST_GAP_TIME, None]),
        }
        for _ in range(60)
    ]
    return changes + changes[:5]


def _generate_status_history(rng, event_time):
    """Yield (event_time, status) pairs in mostly lifecycle order, at intervals on or near the rule thresholds."""
    intervals = [
        timedelta(0),
        timedelta(seconds=60),
        *(timedelta(hours=hours) for hours in (1, 12, 24, 72)),
    ]
    for status in STATUSES[: rng.randint(1, 6)] * rng.choice([1, 1, 2]):
        for _ in range(rng.choice([1, 1, 1, 3])):
            yield event_time, _maybe_edge_case(
                rng, status, *STATUSES, *INVALID_STATUSES, rate=0.2
            )
            event_time += rng.choice(intervals[:3] + intervals) + timedelta(
                microseconds=rng.choice([0, 0, 1, -1])
            )


def _generate_facts(rng):
    keys = [
        (
            _maybe_edge_case(rng, shipment(i), shipment(i).upper(), "", rate=0.01),
            event_time,
            status,
        )
        for i in range(1, 400)
        for event_time, status in _generate_status_history(
            rng, START_TIME + timedelta(minutes=30 * rng.randrange(48 * 45))
        )
    ]
    keys += [
        (
            HOT_SHIPMENT,
            DST_GAP_TIME + timedelta(seconds=20 * rng.randint(-400, 400)),
            rng.choice(STATUSES),
        )
        for _ in range(1000)
    ]
    keys += [(HOT_SHIPMENT, DST_GAP_TIME, f"PROBE_{i}") for i in range(600)]
    keys = list(dict.fromkeys(keys))
    event_ids = rng.sample(range(10**6), len(keys))
    weights = [
        Decimal(text) for text in ("0.00", "1.01", "5.00", "5.00", "29.99", "9999.99")
    ]
    return [
        {
            "event_id": event_id,
            "shipment_id": shipment_id,
            "hub_id": rng.choice(
                [1, 1, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 10, 11, None]
            ),
            "partner_id": rng.choice([1, 1, 1, 2, 3, 4, 6, None]),
            "date_key": _maybe_edge_case(
                rng, event_time.date(), None, event_time.date() - timedelta(days=3)
            ),
            "event_time": event_time,
            "status": status,
            "weight_kg": _maybe_edge_case(rng, rng.choice(weights), None, rate=0.002),
            "destination_pincode": rng.choice(PINCODES),
            "is_delayed": _maybe_edge_case(rng, status == "DELAYED", True, None),
        }
        for event_id, (shipment_id, event_time, status) in zip(event_ids, keys)
    ]


def _generate_incoming_events(rng, facts):
    """Generate incoming events with datetime timestamps. Sequence numbers are independent of batch order."""
    keys = [
        (row["shipment_id"], row["event_time"], row["status"])
        for row in rng.sample(facts, 200)
    ]
    keys += [
        (shipment(i), event_time, status)
        for i in range(380, 560)
        for event_time, status in _generate_status_history(
            rng, DST_GAP_TIME + timedelta(minutes=30 * rng.randrange(-9, 900))
        )
    ]
    keys = [key for key in keys if key[0]]
    keys += rng.sample(keys, 400) + [(HOT_SHIPMENT, DST_GAP_TIME, "AT_HUB")] * 1300
    keys += [(shipment(999), datetime(1969, 12, 31, 23, 59, 59, 5), "DELAYED")]
    events = []
    for ingest_seq, (shipment_id, event_time, status) in zip(
        rng.sample(range(10**6), len(keys)), keys
    ):
        batch_index = rng.randrange(len(BATCH_DATES))
        hub_id = rng.choice([1, 1, 1, 2, 3, 20, 21])
        id_variants = (
            shipment_id.upper(),
            "{" + shipment_id + "}",
            shipment_id.replace("-", ""),
        )
        event = {
            "ingest_seq": ingest_seq,
            "batch_date": BATCH_DATES[batch_index],
            "shipment_id": _maybe_edge_case(rng, shipment_id, *id_variants, rate=0.1),
            "event_time": event_time,
            "hub_code": f"H{hub_id}",
            "hub_city": CITIES[(hub_id + batch_index // 4) % len(CITIES)],
            "delivery_partner": rng.choice(
                ["Partner 1", "Partner 2", "partner 1", 'New "Line"', ""]
            ),
            "status": status,
            "weight_kg": rng.choice([5.0, 5.0, 1.005, 0.004, 9999.994, 29.99, None]),
            "destination_pincode": rng.choice(PINCODES),
        }
        if batch_index == 2:
            event |= _maybe_edge_case(rng, {}, *_LOAD_VIOLATION_OVERRIDES, rate=0.2)
        if batch_index == 7:
            event |= _maybe_edge_case(rng, {}, {"hub_city": "Elsewhere"})
        events.append(event)
    return events


_LOAD_VIOLATION_OVERRIDES = [
    {"shipment_id": "label-torn"},
    {"shipment_id": shipment(1) + "\n"},
    {"event_time": None},
    {"hub_code": "H" * 21},
    {"hub_city": None},
    {"hub_city": "é" * 101},
    {"delivery_partner": None},
    {"status": None},
    {"status": "S" * 31},
    {"weight_kg": 9999.995},
    {"weight_kg": float("inf")},
    {"destination_pincode": "12345678901"},
]
_QUARANTINE_OVERRIDES = [
    {"shipment_id": None},
    {"hub_code": None},
    {"weight_kg": -1.0},
    {"weight_kg": -0.0},
    {"weight_kg": 0.0},
    {"weight_kg": float("-inf")},
    {
        "shipment_id": None,
        "hub_code": None,
        "weight_kg": -1.0,
        "event_time": "no clock",
    },
]
_SCHEMA_DRIFT_OVERRIDES = [
    {"device": {"status": "x"}},
    {"Status": "x"},
    {"destination_pincode": 56},
    {"": 1},
]
_UNPARSEABLE_TIMESTAMPS = [
    "",
    "2026-02-30T08:15:00",
    "2026-03-08 08:15:00",
    "2026-03-08T24:00:00",
    "2026-03-08T08:15",
]


def _generate_raw_events(rng, facts):
    events = _generate_incoming_events(rng, facts)
    for event in events:
        if event_time := event["event_time"]:
            positive_offset_iso = (
                f"{(event_time + timedelta(minutes=330)).isoformat()}+05:30"
            )
            negative_offset_iso = (
                f"{(event_time - timedelta(minutes=30)).isoformat()}-00:30"
            )
            naive_iso = event_time.isoformat()
            event["event_time"] = _maybe_edge_case(
                rng,
                naive_iso,
                f"{naive_iso}Z",
                positive_offset_iso,
                negative_offset_iso,
                rate=0.2,
            )
        is_late = event["batch_date"] in BATCH_DATES[3:6] and rng.random() < 0.3
        event["landed_at"] = datetime.combine(
            event["batch_date"], datetime.max.time()
        ) + timedelta(days=1 + is_late)
        if is_late and event["batch_date"] == BATCH_DATES[4]:
            event["event_time"] = _maybe_edge_case(
                rng, event["event_time"], *_UNPARSEABLE_TIMESTAMPS, rate=0.2
            )
        event |= _maybe_edge_case(
            rng, {}, *_QUARANTINE_OVERRIDES, {"weight_kg": float("nan")}, rate=0.15
        )
    return events


def _generate_raw_lines(rng, facts):
    """Generate raw events as JSON lines, with deliberately malformed records in one batch."""
    lines = []
    for event in _generate_raw_events(rng, facts):
        record = {
            name: event[name]
            for name in EVENT_FIELDS
            if event[name] is not None or rng.random() < 0.5
        }
        record |= _maybe_edge_case(rng, {}, *_SCHEMA_DRIFT_OVERRIDES)
        text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        text = text.replace("NaN", "null").replace("Infinity", "1e300")
        if event["batch_date"] == BATCH_DATES[1]:
            malformed_lines = [
                text[:-9],
                text + text,
                f"{text},{text}",
                f"[{text}]",
                f"{text} x",
                "null",
                "17",
                "{'a': 1}",
            ]
            invalid_weight_lines = [
                '{"weight_kg": "NaN"}',
                '{"weight_kg": "2"}',
                '{"weight_kg": true}',
            ]
            text = _maybe_edge_case(
                rng, text, *malformed_lines, *invalid_weight_lines, rate=0.2
            )
        lines.append(
            {
                "line_seq": event["ingest_seq"],
                "batch_date": event["batch_date"],
                "file_name": rng.choice(["a.json", "b.json"]),
                "line_text": _maybe_edge_case(
                    rng, text, f" {text}\t", f"{text}\r", "", " \t", "{}"
                ),
            }
        )
    return lines


def _generate_processed_events(rng, facts):
    events = _generate_incoming_events(rng, facts)
    for event in events:
        if event_time := event["event_time"]:
            event["event_date"] = _maybe_edge_case(
                rng, event_time.date(), None, date(2021, 1, 1)
            )
            event["event_hour"] = event_time.hour
        event["is_delayed"] = _maybe_edge_case(rng, event["status"] == "DELAYED", True)
        event["weight_kg"] = _maybe_edge_case(rng, event["weight_kg"], float("nan"))
    return events
