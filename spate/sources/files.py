"""File system utilities for listing, reading, writing and copying files inside Spark tasks.

Spark's file source skips empty files and names that start with ``_`` or ``.``, cannot seek, and
gives no control over output file names. Raster I/O needs all of these, so this module uses
PyArrow's file systems, which support local and mounted disks, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, isnull, lit

from spate.operators.columns import create_local_df
from spate.operators.skew import spread
from spate.operators.tasks import map_rows
from spate.runtime import (
    Metric,
    resolve_hadoop_path,
    materialize,
    measured,
    generate_unique_name,
)

LISTING_SCHEMA = "file_path string, size bigint, modified_micros bigint"

_HADOOP_S3_PREFIX = re.compile(r"^s3[an]:")


@dataclass(frozen=True)
class Folder:
    """A directory, addressed by ``uri`` in Spark and by ``root`` on the PyArrow file system ``system`` in tasks."""

    uri: str
    system: fs.FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        """Return the folder at ``path``, resolved exactly as Spark's readers and writers resolve it."""
        hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
        uri = hadoop_fs.makeQualified(hadoop_path).toString().rstrip("/")
        if uri.startswith("file:"):
            return cls(uri, fs.LocalFileSystem(), uri.removeprefix("file:"))
        return cls(uri, *fs.FileSystem.from_uri(_HADOOP_S3_PREFIX.sub("s3:", uri)))

    def __truediv__(self, name: str) -> Folder:
        return Folder(f"{self.uri}/{name}", self.system, self._path(name))

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.system.get_file_info(self.root).type != fs.FileType.NotFound

    def entries(self, recursive: bool = False) -> list[fs.FileInfo]:
        """List the folder's contents, or return an empty list if it does not exist."""
        return self.system.get_file_info(
            fs.FileSelector(self.root, allow_not_found=True, recursive=recursive)
        )

    def scan(self) -> Iterator[fs.FileInfo]:
        """Iterate over :meth:`entries`, lazily on local or mounted disks. PyArrow lists other storage eagerly."""
        if not isinstance(self.system, fs.LocalFileSystem):
            yield from self.entries()
        elif self.exists():
            with os.scandir(self.root) as dir_entries:
                file_infos = (
                    self.system.get_file_info(dir_entry.path)
                    for dir_entry in dir_entries
                )
                yield from (
                    info for info in file_infos if info.type != fs.FileType.NotFound
                )

    def describe(self, name: str) -> tuple[str, int, int]:
        """Return the ``LISTING_SCHEMA`` row for one file."""
        return self.listing_row(self.system.get_file_info(self._path(name)))

    def listing_row(self, info: fs.FileInfo) -> tuple[str, int | None, int | None]:
        """Return an entry's relative path, size and modification time; the last two are None for a directory."""
        path = info.path[len(self.root) + 1 :]
        return (
            (path, info.size, info.mtime_ns // 1000)
            if info.is_file
            else (path, None, None)
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self.system.open_input_file(self._path(name))

    def read(self, name: str) -> bytes:
        """Read a whole file as bytes."""
        with self.open(name) as stream:
            return stream.read()

    def create(self, name: str) -> pa.NativeFile:
        """Open a file for writing, creating parent directories and truncating any existing content."""
        path = self._path(name)
        self.system.create_dir(posixpath.dirname(path))
        return self.system.open_output_stream(path, compression=None)

    def write(self, name: str, content: bytes) -> None:
        """Write a file. This is idempotent: a retried task overwrites any partial output with the same bytes."""
        with self.create(name) as stream:
            stream.write(content)

    def publish(self, name: str, content: bytes) -> None:
        """Write a new file atomically, so that readers never see partial content."""
        if (self / name).exists():
            raise FileExistsError(f"{self.uri}/{name} was published by another writer.")
        temp_name = f"{name}.{generate_unique_name()}.draft"
        self.write(temp_name, content)
        self.system.move(self._path(temp_name), self._path(name))

    def require_empty(self) -> None:
        """Raise ``FileExistsError`` if the folder is not empty, to avoid mixing new output with existing files."""
        if self.entries():
            raise FileExistsError(f"{self.uri} is not empty.")

    def _path(self, name: str) -> str:
        if name.startswith("/") or ".." in name.split("/"):
            raise ValueError(f"{name!r} is not a path inside {self.uri}.")
        return f"{self.root}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists. Uses Hadoop's file system, so it also works on storage only Spark can access."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def list_files(
    spark: SparkSession, folder: Folder, subfolders: list[str] | None = None
) -> DataFrame:
    """Recursively list the files in a folder, or in the given ``subfolders``, with their relative ``file_path``.

    The tree is traversed breadth-first, with the directories of each level distributed across all tasks.
    """
    if not folder.exists():
        raise FileNotFoundError(f"{folder.uri} does not exist.")

    def list_directory(path: str) -> Iterator[tuple]:
        return map(folder.listing_row, (folder / path if path else folder).scan())

    pending_df = create_local_df(
        spark,
        [(path,) for path in ([""] if subfolders is None else subfolders)],
        "file_path string",
    )
    level_dfs, has_subfolders = [], True
    while has_subfolders:
        entries_df = map_rows(pending_df, list_directory, ["file_path"], LISTING_SCHEMA)
        level_df, has_subfolders = measured(
            entries_df, Metric(bool_or(isnull("size")), bool)
        )
        level_dfs.append(level_df)
        pending_df = spread(level_df.where("size IS NULL"), "file_path")
    return spread(
        reduce(DataFrame.union, level_dfs).where("size IS NOT NULL"), "file_path"
    )


def write_files(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Write each row's ``file_bytes`` to its ``file_path``, which must be unique, in an empty folder.

    Returns the input rows with ``file_bytes`` replaced by the file's ``size``.
    """
    folder.require_empty()
    folder.system.create_dir(folder.root)

    def write_file(path: str, content: bytes) -> Iterator[tuple]:
        folder.write(path, content)
        yield (len(content),)

    passthrough_cols = files_df.drop("file_bytes").columns
    return materialize(
        map_rows(
            files_df,
            write_file,
            ["file_path", "file_bytes"],
            "size bigint",
            passthrough_cols,
        )
    )


def copy_files(listing_df: DataFrame, source: Folder, target: Folder) -> int:
    """Copy the listed files to the same relative paths in ``target`` and return the number of bytes copied."""

    def copy_file(path: str) -> Iterator[tuple]:
        source_path = (source / path).root
        target_path = (target / path).root
        target.system.create_dir(posixpath.dirname(target_path))
        fs.copy_files(
            source_path, target_path, source.system, target.system, use_threads=False
        )
        yield (target.describe(path)[1],)

    copied_df = map_rows(listing_df, copy_file, ["file_path"], "size bigint")
    return copied_df.agg(coalesce(F.sum("size"), lit(0))).first()[0]
