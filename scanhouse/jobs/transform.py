"""The transform stage: raw JSON lines to the processed and quarantine zones."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanhouse.days import Days, normalize_days, batch_days, in_batches
from scanhouse.operators.cleaning import (
    batch_counts,
    quarantined_events,
    triage,
    valid_events,
)
from scanhouse.runtime import cached, run_concurrently, get_shuffle_partitions
from scanhouse.sources.zones import Lake

log = logging.getLogger(__name__)

_MIN_ROWS_PER_FILE = 200_000


@dataclass(frozen=True)
class TransformReport:
    """Record counts for one batch. Each record is either malformed, quarantined, a duplicate or kept."""

    batch_date: date
    raw_rows: int = 0
    malformed_lines: int = 0
    quarantined_rows: int = 0
    duplicate_rows: int = 0
    kept_rows: int = 0
    unreadable_times: int = 0

    @property
    def failure(self) -> str | None:
        """The reason the batch failed and wrote no output, or None if it succeeded."""
        error_counts = {
            "malformed lines": self.malformed_lines,
            "unreadable event times": self.unreadable_times,
        }
        return (
            ", ".join(
                f"{name}: {count}" for name, count in error_counts.items() if count
            )
            or None
        )

    @property
    def clean_rows(self) -> int:
        return self.kept_rows + self.duplicate_rows

    @property
    def written_rows(self) -> int:
        return 0 if self.failure else self.kept_rows

    def __str__(self) -> str:
        summary = (
            f"{self.batch_date}: {self.raw_rows} raw, {self.clean_rows} clean, {self.quarantined_rows} quarantined, "
            f"{self.duplicate_rows} duplicate, {self.written_rows} written"
        )
        return f"{summary}; failed ({self.failure})" if self.failure else summary


def transform_days(lake: Lake, days: Days = None) -> list[TransformReport]:
    """Transform the raw files for one or more days (default: today in UTC) in a single pass.

    Raises :class:`MissingPartitionError` if any of the days is missing from the raw zone.
    """
    days = normalize_days(days)
    records = lake.decode(lake.raw.read_lines(days)).drop("file_name", "line_text")
    return transform_events(lake, records, days)


def transform_events(
    lake: Lake, events: DataFrame, days: Iterable[date] = ()
) -> list[TransformReport]:
    """Quarantine, deduplicate and enrich complete batches, overwriting only their output partitions.

    A batch with a malformed line, or a kept record with an unparseable timestamp, is reported as failed and
    writes nothing, while the other batches continue. Any of ``days`` without events gets empty outputs.
    """
    with cached(triage(events)) as triaged:
        reports = {day: TransformReport(day) for day in days}
        reports |= {
            row.batch_date: TransformReport(**row.asDict())
            for row in batch_counts(triaged).collect()
        }
        if valid_batches := [
            report for report in reports.values() if not report.failure
        ]:
            _write_batches(lake, triaged, valid_batches)
    sorted_reports = [reports[day] for day in sorted(reports)]
    for report in sorted_reports:
        log.log(
            logging.WARNING if report.failure else logging.INFO, "transform %s", report
        )
    return sorted_reports


def _write_batches(
    lake: Lake, triaged: DataFrame, batches: list[TransformReport]
) -> None:
    days = [batch.batch_date for batch in batches]
    events = triaged.filter(in_batches(days))
    # Deduplication shuffles each day across all tasks. Repartition only if that would produce small files.
    rows_per_file = (
        sum(batch.kept_rows for batch in batches)
        / len(days)
        / get_shuffle_partitions(lake.spark)
    )
    run_concurrently(
        lake.spark,
        lambda: lake.processed.replace(
            valid_events(events), days, regroup=rows_per_file < _MIN_ROWS_PER_FILE
        ),
        lambda: lake.quarantine.replace(
            quarantined_events(events.withColumn("event_time", F.col("sent_time"))),
            days,
        ),
    )


def is_late_arrival(grace_days: int = 1) -> Column:
    """Whether the row's file arrived more than ``grace_days`` after its batch date, and so missed the daily run."""
    return F.datediff(F.col("landed_at").cast("date"), "batch_date") > grace_days


def transform_late_days(
    lake: Lake, events: DataFrame, grace_days: int = 1
) -> list[TransformReport]:
    """Fully reprocess only the batches that received a late-arriving file."""
    late_days = batch_days(events.filter(is_late_arrival(grace_days)))
    return transform_events(lake, events.filter(in_batches(late_days)))


def transform_late_files(
    lake: Lake, days: Days = None, grace_days: int = 1
) -> list[TransformReport]:
    """Like :func:`transform_late_days`, but check the given raw zone days using file modification times."""
    return transform_days(
        lake,
        batch_days(
            lake.raw.arrivals(normalize_days(days)).filter(is_late_arrival(grace_days))
        ),
    )
