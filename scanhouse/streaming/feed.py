"""Feed raw zone files to a streaming job exactly once and in arrival order."""

import time
from collections.abc import Callable, Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanhouse.schemas import FEED_LINES
from scanhouse.sources.files import Folder, working_folder
from scanhouse.sources.frames import conform_to_schema
from scanhouse.sources.zones import RawZone

QueryStarter = Callable[[DataFrame], StreamingQuery]
# Maps batch date -> file name -> True if the file is to be read, False if it was withdrawn.
FeedChunk = dict[str, dict[str, bool]]

MAX_CHUNK_BYTES = 64 << 30

_MAX_CHUNK_FILES = 10_000
_IN_PROGRESS_FILE = "_under_way.json"
_LISTINGS_FILE = "_listings.json"


class RawFeed:
    """Streaming source of raw zone lines for a single job, with progress checkpointed under ``root``.

    Spark's built-in file source orders files by modification time, lists the whole zone for each micro-batch
    and tracks every file indefinitely. This source sorts pending files by date and path and splits them into
    chunks of at most ``max_bytes`` (or a single file). Each chunk is staged in an inbox folder that Spark
    streams from, so chunk boundaries do not affect the results.

    Each poll lists only the modified partitions, the latest ``recent_days`` partitions, and a round-robin sweep
    of ``sweep_days`` partitions. The sweep finds late files where folder modification times are unreliable, as on
    object stores. When a delivery is overwritten, each removed file yields a tombstone row with a null ``line_text``.
    """

    def __init__(
        self,
        raw: RawZone,
        root: str,
        max_bytes: int | None = None,
        recent_days: int = 3,
        sweep_days: int = 30,
    ):
        self.raw = raw
        self.root = Folder(raw.spark, root)
        self.max_bytes = max_bytes or MAX_CHUNK_BYTES
        self.recent_days = recent_days
        self.swept_days = sweep_days
        self._inbox = self.root / "inbox"
        self._taken = self.root / "taken"

    def catch_up(self, query_starter: QueryStarter) -> None:
        """Process all available files, calling ``query_starter`` to resume the job on a stream of lines."""
        self._deliver(query_starter)
        previous_listing = self.root.read_note(_LISTINGS_FILE)
        modified_times = {str(day): mtime for day, mtime in self.raw.days().items()}
        days = sorted(modified_times)
        days_to_sweep = sorted(
            days, key=lambda day: day <= previous_listing.get("swept_to", "")
        )[: self.swept_days]
        changed_days = (
            day
            for day in days
            if modified_times[day] != previous_listing.get("changed_at", {}).get(day)
        )
        for chunk in self._stretches(
            sorted({*changed_days, *days[::-1][: self.recent_days], *days_to_sweep})
        ):
            with working_folder(self.raw.spark, "stretch", self._inbox) as folder:
                self._lines(chunk).write.parquet((folder / "_lines").path)
                self.root.write_note(
                    _IN_PROGRESS_FILE, {"folder": folder.name, "stretch": chunk}
                )
                self._deliver(query_starter)
        self.root.write_note(
            _LISTINGS_FILE,
            {
                "changed_at": modified_times,
                "swept_to": days_to_sweep[-1] if days_to_sweep else "",
            },
        )

    def follow(self, query_starter: QueryStarter, poll_interval_seconds: float) -> None:
        """Poll for new files and process them until the process is stopped."""
        while True:
            self.catch_up(query_starter)
            time.sleep(poll_interval_seconds)

    def _stretches(self, days: list[str]) -> Iterator[FeedChunk]:
        chunk, chunk_bytes, file_count = {}, 0, 0
        for day in days:
            file_sizes, processed_files = self.raw.file_sizes(
                date.fromisoformat(day)
            ), self._taken.read_note(day)
            pending_files = sorted(file_sizes.keys() - processed_files.keys())
            deliveries = {
                name.partition("/")[0]
                for name in pending_files
                if name.startswith("delivery=")
            }
            removed_files = [
                name
                for name in processed_files
                if processed_files[name]
                and name not in file_sizes
                and name.partition("/")[0] in deliveries
            ]
            for name in [*removed_files, *pending_files]:
                if (
                    chunk_bytes
                    and chunk_bytes + file_sizes.get(name, 0) > self.max_bytes
                    or file_count == _MAX_CHUNK_FILES
                ):
                    yield chunk
                    chunk, chunk_bytes, file_count = {}, 0, 0
                chunk.setdefault(day, {})[name] = name in file_sizes
                chunk_bytes = chunk_bytes + file_sizes.get(name, 0)
                file_count = file_count + 1
        if chunk:
            yield chunk

    def _lines(self, chunk: FeedChunk) -> DataFrame:
        files = [
            (day, name, exists)
            for day, day_files in chunk.items()
            for name, exists in day_files.items()
        ]
        paths = [
            f"{self.raw.folder(date.fromisoformat(day)).path}/{name}"
            for day, name, exists in files
            if exists
        ]
        lines = conform_to_schema(self.raw.read_files(paths), FEED_LINES)
        if removed_files := [[day, name] for day, name, exists in files if not exists]:
            removed_df = self.raw.spark.range(1).select(
                F.explode(F.lit(removed_files)).alias("file")
            )
            tombstones = removed_df.select(
                removed_df.file[0].cast("date").alias("batch_date"),
                removed_df.file[1].alias("file_name"),
            )
            return lines.union(conform_to_schema(tombstones, FEED_LINES))
        return lines

    def _deliver(self, query_starter: QueryStarter) -> None:
        """Process and commit the in-progress chunk, if any. Every step is idempotent."""
        if in_progress := self.root.read_note(_IN_PROGRESS_FILE):
            # Spark ignores folders that start with an underscore, so the rename makes the lines visible.
            (self._inbox / in_progress["folder"]).move("_lines", "lines")
            reader = self.raw.spark.readStream.schema(FEED_LINES).option(
                "recursiveFileLookup", "true"
            )
            query_starter(reader.parquet(self._inbox.path)).awaitTermination()
            for day, day_files in in_progress["stretch"].items():
                self._taken.write_note(day, self._taken.read_note(day) | day_files)
            self.root.write_note(_IN_PROGRESS_FILE, {})
