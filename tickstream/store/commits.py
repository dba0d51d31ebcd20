"""A Parquet commit log that stores each write in its own subdirectory."""

from __future__ import annotations

import json
import re
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickstream.session import create_empty_df
from tickstream.sources.filesystem import Folder, OwnedFolder
from tickstream.sources.workspace import validate_shared_path

COMMIT_COLUMN = "commit"

# How long a replaced commit's files are retained for in-flight readers.
READER_GRACE_SECONDS = 3_600

_FINISHED = "_SUCCESS"
_OVERTAKEN = "_OVERTAKEN"
_REPLACED_LABELS = "_labels.json"

# Labels with increasing sequence numbers: "fold-<n>" for compactions, "<query id>-<n>" for batches.
_NUMBERED_LABEL = re.compile(
    r"(fold|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})-(\d+)"
)
_FOLDER_NAME = re.compile(rf"{COMMIT_COLUMN}=(\d+)-(\d+)-([\w-]+)")


@dataclass(frozen=True)
class Commit:
    """A single write. It supersedes all earlier commits numbered ``since`` or higher."""

    number: int
    since: int
    label: str

    @property
    def name(self) -> str:
        return f"{COMMIT_COLUMN}={self.number:010d}-{self.since:010d}-{self.label}"


@dataclass(frozen=True)
class CommitSnapshot:
    """A point-in-time listing of all started commits and the subset that is live."""

    started: list[Commit]
    live: list[Commit]


class ConcurrentWriteError(RuntimeError):
    """Raised when a rewrite conflicts with a concurrent commit that it did not read."""


class CommitLog:
    """A log of numbered, idempotent writes, for one writer at a time and any number of readers.

    A write becomes visible once it has a ``_SUCCESS`` marker, so partial output from a crash
    is never read. Files are never overwritten. A writer deletes only its own commits, a grace
    period after replacing them. ``partition_by`` sets the partition columns within each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        validate_shared_path(spark, path)
        self.spark = spark
        self.schema = schema
        self._partition_by = list(partition_by) or None
        self._folder = Folder(spark, path)
        self._written: dict[Commit, OwnedFolder] = {}
        self._replaced_at: dict[Commit, float] = {}

    @property
    def path(self) -> str:
        return self._folder.path

    def listing(self) -> CommitSnapshot:
        """List the directory once. A commit is live if it is complete and not superseded."""
        matches = map(_FOLDER_NAME.fullmatch, self._folder.names())
        started = [
            Commit(int(match[1]), int(match[2]), match[3]) for match in matches if match
        ]
        live: list[Commit] = []
        for commit in reversed(started):
            if (not live or commit.number < live[-1].since) and self._has(
                commit, _FINISHED
            ):
                live.append(commit)
        return CommitSnapshot(started, live[::-1])

    def live(self) -> list[Commit]:
        """Return the live commits, oldest first."""
        return self.listing().live

    def obsolete(self) -> list[str]:
        """Return paths that no new reader will open, for an external retention policy to expire."""
        listing = self.listing()
        latest_number = listing.live[-1].number if listing.live else 0
        return [
            self._folder.child(commit.name)
            for commit in listing.started
            if commit.number < latest_number and commit not in listing.live
        ]

    def append(
        self,
        df: DataFrame,
        label: str,
        replaces: Sequence[Commit] = (),
        listing: CommitSnapshot | None = None,
    ) -> bool:
        """Commit ``df`` unless ``label`` is already committed. Return whether it was written.

        ``replaces`` lists the latest live commits, which this write supersedes and whose labels it
        retains. Such a rewrite fails if another write intervenes. An earlier write still in flight
        fails instead and can be retried. Pass a current ``listing`` to save a directory listing.
        """
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(f"a label is letters, digits, '_' and '-', not {label!r}")
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.path} takes the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        listing = listing or self.listing()
        prefix, sequence_number = _parse_label(label)
        if sequence_number <= self._latest_places(listing.live).get(prefix, -1):
            return False
        next_number = max((commit.number for commit in listing.started), default=-1) + 1
        commit = Commit(
            next_number, replaces[0].since if replaces else next_number, label
        )
        folder = OwnedFolder(self.spark, self._folder.child(commit.name))
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(folder.path, mode="append", partitionBy=self._partition_by)
        # Each writer sets its marker before checking the other's, so at least one sees a conflict.
        if replaces:
            self._overtake(
                [
                    other
                    for other in listing.started
                    if other.number > replaces[-1].number
                ]
            )
            current_listing = self.listing()
            superseded = [
                other for other in current_listing.live if other.number >= commit.since
            ]
            if superseded != list(replaces) or set(current_listing.started) - {
                *listing.started,
                commit,
            }:
                folder.remove()
                raise ConcurrentWriteError(
                    f"another job wrote to {self.path} meanwhile"
                )
            folder.write_note(
                _REPLACED_LABELS, json.dumps(self._latest_places(replaces))
            )
        folder.write_note(_FINISHED, "")
        if folder.has(_OVERTAKEN):
            raise ConcurrentWriteError(f"another job rewrote {self.path} meanwhile")
        self._written[commit] = folder
        self._retire(replaces)
        return True

    def replace(
        self, df: DataFrame, label: str, based_on: DataFrame | None = None
    ) -> bool:
        """Replace the entire contents with ``df``.

        For a read-modify-write, pass the source scan as ``based_on``: the write then fails
        rather than replace a commit that the scan does not include.
        """
        listing = self.listing()
        if based_on is not None and listing.live:
            input_path_parts = {
                part for file in based_on.inputFiles() for part in file.split("/")
            }
            if any(commit.name not in input_path_parts for commit in listing.live):
                raise ConcurrentWriteError(
                    f"{self.path} has commits that were not read"
                )
        return self.append(df, label, listing.live, listing)

    def read(self) -> DataFrame:
        """Read the rows of all live commits."""
        return self.scan(self.live()).drop(COMMIT_COLUMN)

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, with each row's commit number in the ``commit`` column."""
        schema = StructType([*self.schema, StructField(COMMIT_COLUMN, StringType())])
        if commits:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            df = reader.parquet(
                *[self._folder.child(commit.name) for commit in commits]
            )
        else:
            df = create_empty_df(self.spark, schema)
        return df.withColumn(
            COMMIT_COLUMN, F.substring_index(COMMIT_COLUMN, "-", 1).cast("long")
        )

    def size(self, commit: Commit) -> int:
        """Return the total size of a commit's files in bytes."""
        return self._folder.size(commit.name)

    def _has(self, commit: Commit, filename: str) -> bool:
        return self._folder.has(f"{commit.name}/{filename}")

    def _overtake(self, pending_commits: Sequence[Commit]) -> None:
        """Mark pending commits as superseded by a rewrite, so any writers still running fail."""
        for commit in pending_commits:
            if not self._has(commit, _OVERTAKEN):
                self._folder.write_note(f"{commit.name}/{_OVERTAKEN}", "")

    def _latest_places(self, commits: Sequence[Commit]) -> dict[str, int]:
        """Return the latest sequence number per label prefix, including replaced commits."""
        latest_by_prefix: dict[str, int] = {}
        for commit in commits:
            if commit.since < commit.number and self._has(commit, _REPLACED_LABELS):
                latest_by_prefix |= json.loads(
                    self._folder.read_note(f"{commit.name}/{_REPLACED_LABELS}")
                )
            latest_by_prefix.update([_parse_label(commit.label)])
        return latest_by_prefix

    def _retire(self, replaced: Sequence[Commit]) -> None:
        now = time.monotonic()
        self._replaced_at.update(
            {commit: now for commit in replaced if commit in self._written}
        )
        for commit, replaced_at in list(self._replaced_at.items()):
            if now - replaced_at >= READER_GRACE_SECONDS:
                self._written.pop(commit).remove()
                del self._replaced_at[commit]


def _parse_label(label: str) -> tuple[str, int]:
    """Split a label into its prefix and sequence number, or return ``(label, 0)`` if unnumbered.

    Only the latest sequence number per prefix needs to be tracked.
    """
    match = _NUMBERED_LABEL.fullmatch(label)
    return (match[1], int(match[2])) if match else (label, 0)
