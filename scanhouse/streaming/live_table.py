"""Base class for keyed tables maintained by a streaming query."""

from abc import ABC, abstractmethod
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scanhouse.operators.dedupe import last_per_key
from scanhouse.schemas import BIGINT
from scanhouse.sources.files import Folder
from scanhouse.sources.versions import VersionedOutput
from scanhouse.streaming.queries import start_query


class LiveTable(ABC):
    """Merge-on-read table into which each micro-batch upserts its changed rows.

    Parquet cannot be updated in place, so each upsert is written as a versioned change set and readers
    select the latest row per key. Write volume therefore scales with the batch size rather than the
    table size, and replaying a micro-batch after a restart is idempotent.
    """

    schema: StructType
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str, snapshot_every: int = 100):
        """A full snapshot is written every ``snapshot_every`` micro-batches so readers can skip older change sets."""
        self.root = Folder(spark, root)
        self.snapshot_every = snapshot_every
        storage_schema = StructType(list(self.schema)).add("micro_batch", BIGINT)
        self._changes = VersionedOutput(self.root / "changes", storage_schema)
        self._snapshots = VersionedOutput(self.root / "snapshots", storage_schema)

    @abstractmethod
    def follow(self, feed: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose new or updated rows are passed to :meth:`apply`."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table."""
        self.upsert(batch_df, batch_id)

    def merge(self, changes: DataFrame) -> DataFrame:
        """Merge the change sets of multiple micro-batches into one row per key."""
        return last_per_key(changes, self.key, ["micro_batch"])

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on ``feed``. Without ``trigger_interval``, process the available data and stop."""
        return start_query(
            self.follow(feed),
            self.apply,
            (self.root / "checkpoint").path,
            trigger_interval,
        )

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's change set, and a snapshot if one is due."""
        self._changes.write(
            batch_id, changes.withColumn("micro_batch", F.lit(batch_id))
        )
        if (batch_id + 1) % self.snapshot_every == 0:
            self._snapshots.write(batch_id, self.rows_before(batch_id + 1))

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        return self.rows_before(float("inf")).select(*self.schema.names)

    def history(self) -> DataFrame:
        """Return the change feed for downstream consumers: every upserted row with its ``micro_batch``."""
        return self._changes.read()

    def rows_before(self, batch_id: float) -> DataFrame:
        """Return the merged rows of all micro-batches before ``batch_id``."""
        snapshot_batch_id, snapshot = self._snapshots.latest(batch_id)
        newer_versions = takewhile(
            lambda version: version[0] > snapshot_batch_id,
            self._changes.finished(batch_id),
        )
        return self.merge(
            snapshot.union(self._changes.read([path for _, path in newer_versions]))
        )
