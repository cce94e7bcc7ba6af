"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage the session can read.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from scanhouse.runtime import get_scratch_root

_BACKUP_SUFFIX = ".spare"
_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException", "FileNotFoundException")


class FileInfo(NamedTuple):
    """A file's path, size and modification time in milliseconds."""

    path: str
    bytes: int
    modified: int

    @property
    def parent(self) -> str:
        return self.path.rpartition("/")[0]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        fs, hadoop_path = self._locate(self.path)
        return fs.exists(hadoop_path)

    def create(self) -> None:
        fs, hadoop_path = self._locate(self.path)
        fs.mkdirs(hadoop_path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted full paths under this directory that match a glob pattern."""
        return sorted(self.find_backwards(pattern))

    def find_backwards(self, pattern: str) -> Iterator[str]:
        """Like :meth:`find`, but in reverse order. Paths are fetched lazily from the JVM."""
        return (
            status.getPath().toString() for status in reversed(self._matches(pattern))
        )

    def files(self, pattern: str) -> list[FileInfo]:
        """Like :meth:`find`, but with file sizes and modification times."""
        return sorted(map(_to_file_info, self._matches(pattern)))

    def all_files(self) -> dict[str, FileInfo]:
        """List all files recursively, keyed by their path relative to this directory."""
        fs, hadoop_path = self._locate(self.path)
        listing = fs.listFiles(hadoop_path, True)
        base_path = fs.makeQualified(hadoop_path).toString()
        files_by_path = {}
        while listing.hasNext():
            file = _to_file_info(listing.next())
            files_by_path[file.path.removeprefix(f"{base_path}/")] = file
        return files_by_path

    def existing(self, names: Collection[str]) -> list[str]:
        """Return the full paths of the ``names`` that exist in this directory, using a single listing.

        The names must not contain glob metacharacters.
        """
        return self.find(f"{{{','.join(names)}}}") if names else []

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. Does nothing if the source is missing, so it is safe to retry."""
        fs, source_path = self._locate(f"{self.path}/{name}")
        if fs.exists(source_path) and not fs.rename(
            source_path, self._locate(f"{self.path}/{new_name}")[1]
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file to this directory."""
        fs, hadoop_path = self._locate(f"{self.path}/{name}")
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(content)

    def write_note(self, name: str, content: dict[str, Any]) -> None:
        """Write a small JSON metadata file. Spark's readers skip names that start with ``_``.

        Not every file system can replace a file atomically, so a backup is kept and each copy is written only
        while the other is intact. An interrupted write always leaves either the old or the new content.
        """
        file_names = [name, name + _BACKUP_SUFFIX]
        for file_name in (
            file_names
            if (self / name).exists() and self._whole_note(name) is None
            else reversed(file_names)
        ):
            self.write_bytes(file_name, json.dumps(content).encode())

    def read_note(self, name: str) -> dict[str, Any]:
        """Read a JSON metadata file, or its backup if it is corrupt. Return an empty dict if it does not exist."""
        if not (self / name).exists():
            return {}
        for file_name in (name, name + _BACKUP_SUFFIX):
            if (content := self._whole_note(file_name)) is not None:
                return content
        raise ValueError(f"{self.path}/{name} and its spare copy are damaged")

    def _whole_note(self, name: str) -> dict[str, Any] | None:
        fs, hadoop_path = self._locate(f"{self.path}/{name}")
        try:
            with closing(fs.open(hadoop_path)) as stream:
                return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in _PARTIAL_WRITE_ERRORS:
                return None
            raise

    def _matches(self, pattern: str) -> Sequence[Any]:
        fs, hadoop_path = self._locate(f"{escape_glob(self.path)}/{pattern}")
        return fs.globStatus(hadoop_path) or []

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


def _to_file_info(status: Any) -> FileInfo:
    return FileInfo(
        status.getPath().toString(), status.getLen(), status.getModificationTime()
    )


@contextmanager
def working_folder(
    spark: SparkSession, label: str, parent: Folder | None = None
) -> Iterator[Folder]:
    """Yield a temporary directory under ``parent`` or the scratch root. It is deleted on success and kept on failure."""
    folder = (
        parent or Folder(spark, get_scratch_root(spark))
    ) / f"{label}-{uuid.uuid4().hex}"
    yield folder
    fs, hadoop_path = folder._locate(folder.path)
    fs.delete(hadoop_path, True)


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet in a :func:`working_folder` for the duration of the ``with`` block."""
    spark = rows.sparkSession
    with working_folder(spark, label) as staging_dir:
        rows.write.parquet(staging_dir.path)
        yield spark.read.schema(rows.schema).parquet(staging_dir.path)
