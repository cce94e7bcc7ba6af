"""Versioned Parquet outputs that become visible to readers atomically."""

import uuid
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scanhouse.sources.files import Folder
from scanhouse.sources.frames import conform_to_schema, read_parquet

_COMPLETE = "_COMPLETE"
_NO_VERSION = (-1, None)


class VersionedOutput:
    """A directory of outputs numbered by version or micro-batch id.

    Each attempt writes to its own subdirectory and commits by adding a completion marker. Readers
    therefore never see the output of an interrupted write, and no file is replaced while being read.
    """

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = schema

    def finished(self, before: float = float("inf")) -> Iterator[tuple[int, str]]:
        """Yield ``(version, path)`` for each committed version below ``before``, newest first.

        Versions are listed 100 at a time when ``before`` is set, and completion markers are checked lazily,
        so fetching the latest few stays cheap however many versions exist.
        """
        version_globs = (
            ["[0-9]*"]
            if before == float("inf")
            else (f"{prefix:08d}??" for prefix in range(int(before) // 100, -1, -1))
        )
        for path in (
            path
            for version_glob in version_globs
            for path in self.folder.find_backwards(f"{version_glob}-*")
        ):
            version = int(path.rpartition("/")[2].partition("-")[0])
            if (
                version < before
                and Folder(self.folder.spark, f"{path}/{_COMPLETE}").exists()
            ):
                yield version, path

    def latest(self, before: float = float("inf")) -> tuple[int, DataFrame]:
        """Return the latest committed version below ``before`` and its data, or -1 and an empty DataFrame if none."""
        version, path = next(self.finished(before), _NO_VERSION)
        return version, self.read([path] if path else [])

    def add(self, df: DataFrame) -> None:
        """Write ``df`` as the next version."""
        latest_version, _ = next(self.finished(), _NO_VERSION)
        self.write(latest_version + 1, df)

    def write(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as ``version``, unless an earlier attempt already committed it."""
        if self.folder.find(f"{version:010d}-*/{_COMPLETE}"):
            # A replayed micro-batch must still be computed, or its streaming state would not advance.
            df.write.format("noop").mode("append").save()
            return
        attempt_dir = self.folder / f"{version:010d}-{uuid.uuid4().hex[:12]}"
        conform_to_schema(df, self.schema).write.parquet(attempt_dir.path)
        attempt_dir.write_bytes(_COMPLETE, b"")

    def read(self, paths: Collection[str] | None = None) -> DataFrame:
        """Read the given output paths, or all committed versions by default."""
        if paths is None:
            paths = [path for _, path in self.finished()]
        return read_parquet(self.folder.spark, self.schema, paths)
