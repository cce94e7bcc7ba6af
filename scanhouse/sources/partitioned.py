"""A partitioned Parquet table that supports crash-safe rewrites of selected files."""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scanhouse.sources.files import FileInfo, Folder, working_folder
from scanhouse.sources.frames import (
    create_append_writer,
    rebalance_by_partition,
    create_empty_df,
    read_parquet,
    create_partition_overwrite_writer,
)

SMALL_FILE_BYTES = 8 * 1024 * 1024

_REWRITE_MARKER_FILE = "_rewrite.json"


class UnfinishedRewriteError(ValueError):
    """Raised when reading a table that may be missing rows because a rewrite has not completed."""


class PartitionedTable:
    """A Parquet table with ``schema``, partitioned by ``partitions`` and sorted by ``order`` within each file."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partitions: Sequence[str],
        order: Sequence[str] = (),
    ):
        self.folder = folder
        self.schema = schema
        self.partitions = tuple(partitions)
        self.order = tuple(order)

    def read(self, paths: Collection[str] | None = None) -> DataFrame:
        """Read the given partition directories or files, or the whole table by default."""
        if self.folder.read_note(_REWRITE_MARKER_FILE):
            raise UnfinishedRewriteError(
                f"a rewrite of {self.folder.path} is not finished; compact it to complete that"
            )
        if paths is None:
            paths = [self.folder.path] if self.folder.exists() else []
        return read_parquet(
            self.folder.spark, self.schema, paths, basePath=self.folder.path
        ).select(*self.schema.names)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for writing: rebalance by the partition columns and sort within partitions."""
        return rebalance_by_partition(df, *self.partitions).sortWithinPartitions(
            *self.partitions, *self.order
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df``, which should already be rebalanced and sorted (see :meth:`arranged`)."""
        self.finish_rewrite()
        create_append_writer(df.select(*self.schema.names)).partitionBy(
            *self.partitions
        ).parquet(self.folder.path)

    def files(self, partition_glob: str | None = None) -> list[FileInfo]:
        """List the data files in partitions matching ``partition_glob``, or in all partitions by default."""
        return self.folder.files(
            f"{partition_glob or '/'.join(f'{column}=*' for column in self.partitions)}/[^_.]*"
        )

    def small_files(
        self,
        partition_glob: str | None = None,
        small_bytes: int = SMALL_FILE_BYTES,
        tolerated: int = 1,
    ) -> list[FileInfo]:
        """List the :meth:`files` smaller than ``small_bytes`` in partitions with more than ``tolerated`` such files."""
        small_files_by_partition = defaultdict(list)
        for file in self.files(partition_glob):
            if file.bytes < small_bytes:
                small_files_by_partition[file.parent].append(file)
        return [
            file
            for files in small_files_by_partition.values()
            if len(files) > tolerated
            for file in files
        ]

    def rewrite(
        self,
        files: Collection[FileInfo],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact ``files`` into as few files as needed, dropping any rows that ``transform`` filters out.

        Spark only overwrites whole partitions, and not atomically. The new rows are therefore staged first,
        the partitions' other files are temporarily moved out without being read, and a marker file records
        the recovery state until the swap is complete.
        """
        if not files:
            return
        stale_paths = {self._within(file) for file in files}
        partition_dirs = sorted({path.rpartition("/")[0] for path in stale_paths})
        retained_paths = {
            self._within(file) for file in self.files(f"{{{','.join(partition_dirs)}}}")
        } - stale_paths
        with working_folder(self.folder.spark, ".rewrite", self.folder) as staging_dir:
            transform(self.read([file.path for file in files])).write.parquet(
                (staging_dir / "rows").path
            )
            self.folder.write_note(
                _REWRITE_MARKER_FILE,
                {
                    "aside": staging_dir.name,
                    "spared": sorted(retained_paths),
                    "stale": sorted(stale_paths),
                },
            )
            self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete an in-progress or interrupted :meth:`rewrite`, if there is one."""
        if not (marker := self.folder.read_note(_REWRITE_MARKER_FILE)):
            return
        spark = self.folder.spark
        staging_dir = self.folder / marker["aside"]
        temp_paths = {
            path: f"{staging_dir.name}/spared-{index}"
            for index, path in enumerate(marker["spared"])
        }
        if marker["stale"]:
            for path, temp_path in temp_paths.items():
                self.folder.move(path, temp_path)
            staged_df = read_parquet(spark, self.schema, [(staging_dir / "rows").path])
            create_partition_overwrite_writer(
                self.arranged(staged_df), *self.partitions
            ).parquet(self.folder.path)
            for partition_dir, path in {
                path.rpartition("/")[0]: path for path in marker["stale"]
            }.items():
                if (self.folder / path).exists():
                    empty_df = create_empty_df(spark, self.schema).drop(
                        *self.partitions
                    )
                    empty_df.write.mode("overwrite").parquet(
                        (self.folder / partition_dir).path
                    )
            self.folder.write_note(_REWRITE_MARKER_FILE, marker | {"stale": []})
        for path, temp_path in temp_paths.items():
            self.folder.move(temp_path, path)
        self.folder.write_note(_REWRITE_MARKER_FILE, {})

    def _within(self, file: FileInfo) -> str:
        return "/".join(file.path.split("/")[-len(self.partitions) - 1 :])
