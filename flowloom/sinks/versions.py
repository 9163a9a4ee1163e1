"""Versioned, write-once directories with completion markers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from flowloom.errors import StorageError
from flowloom.runtime.files import FileSystem, base_name, literal_path

COMPLETION_MARKER = "_COMPLETE"

_VERSION_PATTERN = re.compile(r"v(\d+)(?:-(.+))?")


class Version(NamedTuple):
    """A directory named ``v<number>`` or ``v<number>-<tag>``."""

    number: int
    tag: str
    path: str


class Versions:
    """Manage the versions of one output under ``root``. Concurrent writers are not supported.

    A version is committed by creating an empty marker file, which is atomic even on object stores.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._storage = FileSystem(spark, root)

    def started(self) -> list[Version]:
        """List all versions, including incomplete ones, oldest first."""
        return _parse_versions(self._storage.paths(self.root, "v*"))

    def complete(self) -> list[Version]:
        """List the complete versions, oldest first."""
        markers = self._storage.paths(self.root, f"v*/{COMPLETION_MARKER}")
        return _parse_versions(
            marker.removesuffix(f"/{COMPLETION_MARKER}") for marker in markers
        )

    def current(self) -> Version:
        """Return the latest complete version."""
        versions = self.complete()
        if not versions:
            raise StorageError(f"Nothing complete is stored at {self.root}")
        return versions[-1]

    def has(self, tag: str) -> bool:
        """Return whether a complete version with this tag exists."""
        tagged_versions = _parse_versions(
            self._storage.paths(self.root, f"v*-{literal_path(tag)}")
        )
        return any(
            version.tag == tag and self.is_finished(version)
            for version in tagged_versions
        )

    def begin(self, tag: str = "") -> Version:
        number = max((version.number for version in self.started()), default=0) + 1
        path = f"{self.root}/v{number:06d}" + (f"-{tag}" if tag else "")
        self._storage.make_folder(path)
        return Version(number, tag, path)

    def finish(self, version: Version) -> None:
        self._storage.create(f"{version.path}/{COMPLETION_MARKER}")

    def is_finished(self, version: Version) -> bool:
        return self._storage.exists(f"{version.path}/{COMPLETION_MARKER}")

    @contextmanager
    def writing(self, tag: str = "") -> Iterator[str]:
        """Yield a new version's directory and mark it complete unless the block raises."""
        version = self.begin(tag)
        yield version.path
        self.finish(version)


def _parse_versions(paths: Iterable[str]) -> list[Version]:
    matches = ((_VERSION_PATTERN.fullmatch(base_name(path)), path) for path in paths)
    return sorted(
        Version(int(match[1]), match[2] or "", path) for match, path in matches if match
    )
