"""Daily pipeline: land, transform and load. Scheduler-agnostic and safe to rerun."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from scanhouse.days import Days, normalize_days, in_batches
from scanhouse.jobs.load import LoadReport, load_days
from scanhouse.jobs.transform import TransformReport, transform_days
from scanhouse.sources.warehouse import Warehouse
from scanhouse.sources.zones import Lake

log = logging.getLogger(__name__)


class StageFailure(NamedTuple):
    """The stage at which a day failed, and the reason."""

    stage: str
    reason: str


@dataclass(frozen=True)
class RunReport:
    """Outcome of a pipeline run: loaded days, failed days and per-stage counts."""

    loaded_days: list[date]
    failures: dict[date, StageFailure]
    transforms: list[TransformReport]
    load: LoadReport


def run_days(
    lake: Lake,
    warehouse: Warehouse,
    days: Days = None,
    incoming: DataFrame | None = None,
    delivery: str = "daily",
    load_day: date | None = None,
) -> RunReport:
    """Run the pipeline for one logical date (default: today in UTC) or a date range.

    If ``incoming`` is given, its rows for those days are first landed as ``delivery``. Otherwise the
    run starts from the existing raw zone data. Each stage processes all its days in one Spark pass.
    A day whose data fails a stage is reported and skipped downstream, while the other days continue.
    """
    days = normalize_days(days)
    if incoming is not None:
        with _stage_error_context("land"):
            lake.raw.land(incoming.filter(in_batches(days)), delivery)
    failures = {
        day: StageFailure("land", "no raw files") for day in lake.raw.missing(days)
    }
    for day in failures:
        log.warning("land %s: no raw files", day)

    def get_remaining_days() -> list[date]:
        return [day for day in days if day not in failures]

    with _stage_error_context("transform"):
        transform_reports = transform_days(lake, get_remaining_days())
    failures |= {
        report.batch_date: StageFailure("transform", report.failure)
        for report in transform_reports
        if report.failure
    }

    with _stage_error_context("load"):
        load_report = load_days(
            warehouse, lake.processed, get_remaining_days(), load_day
        )
    failures |= {
        day: StageFailure("load", ", ".join(reasons))
        for day, reasons in load_report.refused.items()
    }
    return RunReport(
        get_remaining_days(),
        dict(sorted(failures.items())),
        transform_reports,
        load_report,
    )


@contextmanager
def _stage_error_context(name: str) -> Iterator[None]:
    """Log which stage failed and re-raise. Retrying is left to the caller."""
    try:
        yield
    except Exception:
        log.error(
            "the %s stage stopped; running the same days again resumes the work", name
        )
        raise
