"""Versioned folder storage that exposes only committed versions to readers.

A writer populates a new version folder, validates it, and commits it with an empty marker file.
A failure before the commit leaves the previous state readable. No step relies on renaming
folders, which object stores cannot do atomically. Superseded and uncommitted versions are retained
until their owner expires them.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyfold.runtime import files
from tallyfold.sources.tables import read_parquet_folders

log = logging.getLogger(__name__)


@dataclass(frozen=True, order=True)
class Version:
    """A version folder, named ``<number>-<full or append>-<random ID>-<tag>``."""

    number: int
    path: str
    appends: bool
    tag: str

    @classmethod
    def at(cls, path: str) -> Version:
        """Parse a version from its folder path."""
        number, mode, _, tag = path.rsplit("/", 1)[-1].split("-", 3)
        return cls(int(number), path, mode == "append", tag)


@dataclass(frozen=True)
class VersionedFolder:
    """The versions stored under ``root``. Concurrent writes to the same data are not supported."""

    spark: SparkSession
    root: str

    def live(self) -> list[Version]:
        """Return the latest committed full version and subsequent appends, oldest first."""
        markers = files.glob(self.spark, self.root, f"*/{files.COMMIT_MARKER}")
        versions = sorted(Version.at(marker.rsplit("/", 1)[0]) for marker in markers)
        snapshot_indices = [
            index for index, version in enumerate(versions) if not version.appends
        ]
        return versions[max(snapshot_indices, default=0) :]

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return max(self.live(), default=None)

    def ends_with(self, tag: str) -> bool:
        """Return whether the latest commit has ``tag``, meaning that step has completed."""
        latest = self.latest()
        return latest is not None and latest.tag == tag

    def begin(self, *, appends: bool = False, tag: str = "run") -> Version:
        """Allocate a new version. On commit it supersedes all others unless ``appends`` is set."""
        latest = self.latest()
        number = latest.number + 1 if latest else 1
        mode = "append" if appends else "full"
        return Version.at(
            f"{self.root}/{number:06d}-{mode}-{uuid.uuid4().hex[:12]}-{tag}"
        )

    def commit(self, version: Version) -> None:
        """Write the commit marker, making the version visible to readers."""
        files.write_text(self.spark, f"{version.path}/{files.COMMIT_MARKER}", "")
        log.info("committed %s", version.path)

    def read(self, table: str, schema: str) -> DataFrame:
        """Read the Parquet subfolder ``table`` across live versions; empty before any commit."""
        folders = [f"{version.path}/{table}" for version in self.live()]
        return read_parquet_folders(self.spark, folders, schema)
