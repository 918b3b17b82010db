"""Merge-on-read upserts for plain files, which ``MERGE INTO`` does not support.

Every write goes to a new directory and becomes visible only once its commit marker exists in ``_commits``. A job
that fails midway therefore leaves the previous table version readable, and a query can read the table it is about
to update. Files are never overwritten or deleted. A table supports only one writer at a time.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelflake.scaling import skew_aware_join
from shelflake.sources.files import HadoopPath, create_empty_df
from shelflake.sources.formats import PARQUET, FileFormat, WriteResult


@dataclass(frozen=True)
class _Commit:
    """A committed write. It supersedes all earlier commits numbered ``since`` or higher."""

    number: int
    since: int
    attempt: str
    batch: str

    @classmethod
    def parse(cls, name: str) -> "_Commit":
        number, since, attempt, batch = name.split("_", 3)
        return cls(int(number), int(since), attempt, batch)

    @property
    def name(self) -> str:
        return f"{self.number:010d}_{self.since}_{self.attempt}_{self.batch}"


@dataclass(frozen=True)
class KeyedTable:
    """A table upserted by ``key``. Keys need not be unique; with an empty key, the table is an append-only log."""

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    gather: bool = True
    file_format: FileFormat = PARQUET
    compact_after: int = 32

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the current snapshot, which excludes later writes. ``key_filter`` may reference only key columns."""
        return self._newest_rows(self._live_commits(), key_filter)

    def upsert(self, df: DataFrame, batch: str | None = None) -> WriteResult:
        """Replace all stored rows for the keys in ``df``, writing only the incoming rows.

        An already committed ``batch`` is skipped, which makes replaying a micro-batch idempotent.
        """
        if batch and self.holds(batch):
            return WriteResult(0, self.path)
        result = self._commit(df, batch=batch)
        if len(live_commits := self._live_commits()) > self.compact_after:
            self._compact(live_commits)
        return result

    def replace(self, df: DataFrame) -> WriteResult:
        """Replace the entire table contents with ``df``."""
        return self._commit(df, since=0)

    def holds(self, batch: str) -> bool:
        return any(commit.batch == batch for commit in self._commits())

    def obsolete_folders(self) -> list[str]:
        """Return the directories of superseded commits. New readers do not need them, so the storage owner can expire them."""
        commits = self._commits()
        live_commits = self._live_commits()
        return [
            self._folder(commit) for commit in commits if commit not in live_commits
        ]

    def _compact(self, live_commits: list[_Commit]) -> None:
        """Merge the latest commits, stopping at one larger than their combined size, to limit write amplification."""
        sizes = [
            HadoopPath(self.spark, self._folder(commit)).size()
            for commit in live_commits
        ]
        start = len(live_commits) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        self._commit(
            self._newest_rows(live_commits[start:]), since=live_commits[start].number
        )

    def _commit(
        self, df: DataFrame, since: int | None = None, batch: str | None = None
    ) -> WriteResult:
        number = max((commit.number + 1 for commit in self._commits()), default=0)
        commit = _Commit(
            number,
            number if since is None else since,
            uuid.uuid4().hex[:8],
            batch or "job",
        )
        typed_df = df.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            )
        )
        result = self.file_format.write(
            typed_df, self._folder(commit), self.partition_by, gather=self.gather
        )
        if result.rows or since is not None:
            HadoopPath(self.spark, f"{self.path}/_commits/{commit.name}").touch()
        return WriteResult(result.rows, self.path)

    def _commits(self) -> list[_Commit]:
        return [
            _Commit.parse(name)
            for name in HadoopPath(self.spark, f"{self.path}/_commits").names()
        ]

    def _live_commits(self) -> list[_Commit]:
        live_commits = []
        for commit in self._commits():
            live_commits = [
                *(
                    previous
                    for previous in live_commits
                    if previous.number < commit.since
                ),
                commit,
            ]
        return live_commits

    def _newest_rows(
        self, commits: list[_Commit], key_filter: Column | None = None
    ) -> DataFrame:
        """Return the rows from the latest commit for each key.

        The oldest commit is usually by far the largest, so it is only anti-joined against the keys of the others.
        """
        if not commits:
            return create_empty_df(self.spark, self.schema)
        columns = StructType.fromDDL(self.schema).names
        if not self.key or len(commits) == 1:
            return self._load(commits, key_filter).select(columns)
        base_df, updates_df = self._load(commits[:1], key_filter), self._load(
            commits[1:], key_filter
        )
        unchanged_df = base_df.join(
            updates_df,
            [base_df[name].eqNullSafe(updates_df[name]) for name in self.key],
            "left_anti",
        )
        if len(commits) > 2:
            latest_commit_df = updates_df.groupBy(*self.key).agg(
                F.max("commit").alias("newest")
            )
            updates_df = skew_aware_join(updates_df, latest_commit_df, self.key).filter(
                col("commit") == col("newest")
            )
        return unchanged_df.select(columns).union(updates_df.select(columns))

    def _load(self, commits: list[_Commit], key_filter: Column | None) -> DataFrame:
        reader = self.file_format.reader(self.spark, f"{self.schema}, commit string")
        df = reader.option("basePath", self.path).load(
            [self._folder(commit) for commit in commits]
        )
        return df if key_filter is None else df.filter(key_filter)

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/commit={commit.name}"
