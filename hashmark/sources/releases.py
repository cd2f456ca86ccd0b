"""Publish multiple tables atomically on file systems without locks or atomic directory renames.

Each job run writes to a new numbered folder and commits by adding a small manifest as its last step. Readers use the
highest-numbered folder with a manifest. They therefore see either all of a run's tables or none, a failed run has no
effect, and queries still reading the previous release are unaffected. To roll back a committed run, publish a new
release whose manifest points to the tables of an earlier one.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from hashmark.toolkit import files

MANIFEST = "_RELEASE.json"
_TABLES_DIR_KEY = "_tables_in"


class Release(NamedTuple):
    """The output tables of one run and their metadata."""

    number: int
    folder: str
    details: dict

    @property
    def name(self) -> str:
        """An identifier for the release's tables that is stable across restores and moves of the output folder."""
        return self.folder.rpartition("/")[2]


class Releases:
    """Manages the releases of one job. If two concurrent runs both commit, readers see all the tables of just one."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._drafted: list[str] = []

    def current(self) -> Release | None:
        """Return the latest committed release, if any."""
        return next((release for _, release in self._finished()), None)

    def history(self) -> list[Release]:
        """The finished releases that are still there, oldest first; of overlapping runs, the one that counted."""
        return list(
            {
                release.number: release for _, release in reversed([*self._finished()])
            }.values()
        )

    def restore(self, number: int) -> Release:
        """Republish an earlier release's tables. No data is copied or deleted, so the rollback is reversible."""
        target = next(
            (release for release in self.history() if release.number == number), None
        )
        if target is None or not files.exists(
            self.spark, f"{target.folder}/{MANIFEST}"
        ):
            raise FileNotFoundError(
                f"{self.folder} does not hold the tables of a finished release {number}."
            )
        self.record(**target.details, **{_TABLES_DIR_KEY: target.name})
        return self.current()

    def record(self, **details: object) -> None:
        """Publish a metadata-only release."""
        with self.drafting(**details):
            pass

    @contextmanager
    def drafting(self, **details: object) -> Iterator[str]:
        """Yield a new folder path and commit it as the current release if the block exits without an error."""
        folder = self._next(uuid.uuid4().hex[:12])
        self._drafted.append(folder)
        try:
            yield folder
        except BaseException:
            self.discard_last()
            raise
        files.create(self.spark, f"{folder}/{MANIFEST}", json.dumps(details).encode())

    def discard_last(self) -> None:
        """Delete the last folder created by this instance, if any. Other folders are never deleted."""
        if self._drafted:
            fs, hadoop_path = files.get_fs_and_path(self.spark, self._drafted.pop())
            fs.delete(hadoop_path.suffix(f"/{MANIFEST}"), False)
            fs.delete(hadoop_path, True)

    def progress_folder(self) -> str:
        """Return the checkpoint folder shared by all attempts at the next release."""
        return self._next("progress")

    def superseded(self) -> list[str]:
        """List the folders that only `restore` could still need. They can be deleted once no query is reading them."""
        manifest_folder, current = next(self._finished(), (None, None))
        if current is None:
            return []
        folders = self._numbered_folders()
        in_use = (manifest_folder, current.folder)
        return [
            folder
            for number, folder in folders
            if number <= current.number and folder not in in_use
        ]

    def _finished(self) -> Iterator[tuple[str, Release]]:
        """Yield `(folder, release)` for each folder that has a manifest, newest first."""
        for number, folder in reversed(self._numbered_folders()):
            if files.exists(self.spark, f"{folder}/{MANIFEST}"):
                details = json.loads(
                    files.read_bytes(self.spark, f"{folder}/{MANIFEST}")
                )
                restored_dir = details.pop(_TABLES_DIR_KEY, None)
                yield folder, Release(
                    number,
                    f"{self.folder}/{restored_dir}" if restored_dir else folder,
                    details,
                )

    def _next(self, suffix: str) -> str:
        current = self.current()
        return f"{self.folder}/{current.number + 1 if current else 1:06d}-{suffix}"

    def _numbered_folders(self) -> list[tuple[int, str]]:
        matches = (
            re.fullmatch(r"(\d+)-\w+", name)
            for name in files.list_names(self.spark, self.folder)
        )
        return sorted(
            (int(match[1]), f"{self.folder}/{match[0]}") for match in matches if match
        )
