"""Merge-on-read upserts on plain Parquet: write only the changes and merge them by key on read."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstream.operators.ordered import filter_top_n_values
from tickstream.store.commits import COMMIT_COLUMN, Commit, CommitLog

MergeRule = Callable[[str], Column]

MOST_LIVE_COMMITS = 16


def newest_value(name: str) -> Column:
    """Return the column's latest non-null value by commit, so that nulls never overwrite."""
    return F.max_by(name, F.when(F.col(name).isNotNull(), F.col(COMMIT_COLUMN)))


class KeyedTable:
    """A table with one row per key. Upsert cost scales with the rows written, not the table size.

    ``rules`` maps a column to the associative aggregate that merges its versions, such as
    ``F.sum`` for increments. The default is ``newest_value``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        rules: Mapping[str, MergeRule] | None = None,
    ) -> None:
        self.commits = CommitLog(spark, path, schema)
        self._keys = list(keys)
        self._rules = dict(rules or {})

    def upsert(self, df: DataFrame, label: str) -> bool:
        """Upsert ``df``, whose keys must be unique, unless ``label`` was already applied."""
        listing = self.commits.listing()
        written = self.commits.append(
            df.sortWithinPartitions(*self._keys), label, (), listing
        )
        if len(listing.live) + written > MOST_LIVE_COMMITS:
            self._fold(self._worth_folding(self.commits.live()))
        return written

    def read(self) -> DataFrame:
        """Read the current rows. Key filters are pushed down; a single commit needs no merge."""
        return self._merged(self.commits.live())

    def last_rows(self, count: int) -> DataFrame:
        """Return the ``count`` rows with the highest keys, without merging the whole table."""
        live = self.commits.live()
        # A key has at most one version per commit, so this includes every version of the top keys.
        versions = filter_top_n_values(
            self.commits.scan(live), self._keys[0], count * len(live)
        )
        return self._merge(versions).orderBy(*self._keys, ascending=False).limit(count)

    def compact(self) -> None:
        """Compact all live commits into one, so that reads need no shuffle."""
        self._fold(self.commits.live())

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        versions = self.commits.scan(commits)
        return (
            self._merge(versions) if len(commits) > 1 else versions.drop(COMMIT_COLUMN)
        )

    def _merge(self, versions: DataFrame) -> DataFrame:
        columns = self.commits.schema.names
        merge_exprs = [
            self._rules.get(name, newest_value)(name).alias(name)
            for name in columns
            if name not in self._keys
        ]
        return versions.groupBy(*self._keys).agg(*merge_exprs).select(*columns)

    def _fold(self, commits: Sequence[Commit]) -> None:
        if len(commits) > 1:
            compacted_df = self._merged(commits).sortWithinPartitions(*self._keys)
            self.commits.append(
                compacted_df, f"fold-{commits[-1].number}", replaces=commits
            )

    def _worth_folding(self, live: Sequence[Commit]) -> Sequence[Commit]:
        """Select the latest commits for size-tiered compaction.

        An older commit is included only once the commits after it add up to at least its size.
        """
        sizes = [self.commits.size(commit) for commit in live]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return live[next(eligible_indices, -2) :]
