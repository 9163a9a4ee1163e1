"""File system helpers for listings, marker files and small documents on HDFS, object stores or local disk."""

from __future__ import annotations

import json
import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowloom.errors import StorageError


def literal_path(path: str) -> str:
    """Escape the characters that Spark readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def base_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def read_parquet(
    spark: SparkSession, *paths: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet from ``paths`` without glob expansion. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*map(literal_path, paths))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    FileSystem(spark, path).create(path, json.dumps(content, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(FileSystem(spark, path).read(path))


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``. It exposes no delete or overwrite operations."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())
        # The local file system's checksum layer does not support colons in file names.
        is_local = self._fs.getUri().getScheme() == "file"
        self._naming = self._fs.getRawFileSystem() if is_local else self._fs

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def children(self, folder: str) -> list[str]:
        """Return the sorted paths in ``folder``, without filtering by name."""
        return self._sorted_paths(self._fs.listStatus(self._path(folder)))

    def paths(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` matching the glob ``pattern``; empty if the folder is missing."""
        return self._sorted_paths(
            self._fs.globStatus(self._path(f"{literal_path(folder)}/{pattern}"))
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, as it appears in listings."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toUri().toString()

    def stamp(self, path: str) -> tuple[int, int]:
        """Return the file's size in bytes and its modification time."""
        status = self._fs.getFileStatus(self._path(path))
        return status.getLen(), status.getModificationTime()

    def usage(self, path: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of ``path``."""
        summary = self._fs.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def create(self, path: str, content: bytes = b"") -> None:
        """Create a small file, failing if it already exists."""
        stream = self._naming.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, failing if ``target`` already exists."""
        if self.exists(target) or not self._naming.rename(
            self._path(source), self._path(target)
        ):
            raise StorageError(f"Cannot move {source} to {target}")

    def _sorted_paths(self, statuses: Any) -> list[str]:
        """Return the sorted paths of ``statuses``, concatenating them in the JVM to fetch them in one Py4J call."""
        if not statuses:
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return sorted(
            self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
        )
