"""Streaming ingestion of JSON lines into the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanhouse.functions.rules import is_quarantined, quarantine_reason, reject_reason
from scanhouse.jobs.load import load_storable
from scanhouse.operators.cleaning import enrich
from scanhouse.operators.json_lines import decode_lines, is_blank_line
from scanhouse.runtime import cached, run_concurrently
from scanhouse.schemas import DEAD_LETTER_LINES
from scanhouse.sources.files import Folder
from scanhouse.sources.versions import VersionedOutput
from scanhouse.sources.warehouse import Warehouse
from scanhouse.sources.zones import with_ingest_seq
from scanhouse.streaming.queries import start_query

_FILE_WITHDRAWN_REASON = "file_withdrawn"


class StreamIngest:
    """Loads valid rows and routes invalid lines, with a reason, to a dead-letter table without failing the stream.

    The query is stateless. Events are deduplicated against the fact table, which handles both
    arbitrarily late duplicates and micro-batches replayed after a restart.
    """

    def __init__(self, warehouse: Warehouse, root: str):
        self.warehouse = warehouse
        self.root = Folder(warehouse.spark, root)
        self._set_aside = VersionedOutput(self.root / "set_aside", DEAD_LETTER_LINES)

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume ingesting ``lines``. Without ``trigger_interval``, process the available data and stop.

        ``lines`` comes from a :class:`RawFeed`, or is any other stream with the columns ``batch_date``,
        ``ingest_seq``, ``file_name`` and ``line_text``.
        """
        return start_query(
            lines,
            self.load_micro_batch,
            (self.root / "checkpoint").path,
            trigger_interval,
        )

    def set_aside(self) -> DataFrame:
        """Return each dead-letter line once, with its text, source location and ``reason``.

        When a delivery is overwritten, lines from its new files supersede those from its old files.
        """
        dead_letters = self._set_aside.read()
        is_tombstone = F.col("reason") == _FILE_WITHDRAWN_REASON
        current_lines = dead_letters.filter(~is_tombstone).join(
            dead_letters.filter(is_tombstone), ["batch_date", "file_name"], "left_anti"
        )
        return current_lines.select(*dead_letters.columns)

    def load_micro_batch(self, lines: DataFrame, batch_id: int) -> None:
        lines = with_ingest_seq(lines).filter(F.isnull("line_text") | ~is_blank_line())
        records = enrich(decode_lines(lines, keep_blank=True)).withColumn(
            "reason", _dead_letter_reason()
        )
        is_dead_letter = F.col("reason") != ""
        dead_letter_columns = {
            name: F.when(is_dead_letter, F.col(name))
            for name in ("file_name", "line_text")
        }
        with cached(records.withColumns(dead_letter_columns)) as records:
            run_concurrently(
                lines.sparkSession,
                lambda: self._set_aside.write(
                    batch_id, records.filter(is_dead_letter).hint("rebalance")
                ),
                lambda: load_storable(self.warehouse, records.filter(~is_dead_letter)),
            )


def _dead_letter_reason() -> Column:
    """Return the reasons from the first validation stage that fails, or an empty string if all pass."""
    return (
        F.when(F.isnull("line_text"), _FILE_WITHDRAWN_REASON)
        .when(F.col("is_malformed"), "malformed_line")
        .when(is_quarantined(), quarantine_reason())
        .otherwise(reject_reason())
    )
