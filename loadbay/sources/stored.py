"""Persistent Parquet tables that support overwrite, append and merge.

Each write goes to a new directory and is committed only once its marker file exists, so a job that
fails midway leaves the table unchanged. A merge writes only the changed rows, which are applied on
read to the latest full snapshot, or to the live export if there is none. Committed data is never
rewritten or deleted.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.times import timestamp_literal
from loadbay.sources.folders import Folder
from loadbay.sources.schemas import Table

DATA_PREFIX = "commit="
MARKER_PREFIX = "_done-"

# Number of commits compacted into one at each compaction tier, to keep reads cheap.
COMMITS_PER_BUNDLE = 32
COMPACTED_PREFIX = "since_"

# Skip date partition pruning and read the full table if a lookup touches more days than this.
MAX_PRUNED_DAYS = 400

# Hash buckets per partition when rebalancing a write; Spark further splits any oversized bucket.
LANES_PER_PARTITION = 8


class Commit(NamedTuple):
    """A completed write: its unique name, write type and job-supplied label."""

    name: str
    kind: str
    label: str

    @property
    def number(self) -> int:
        """The commit's sequence number within the table."""
        return int(self.name.split("-")[0])

    @property
    def first_number(self) -> int:
        """The first sequence number covered: the commit's own, unless it is a compacted commit."""
        is_compacted = self.label.startswith(COMPACTED_PREFIX)
        return int(self.label.split("_")[1]) if is_compacted else self.number

    @property
    def tier(self) -> int:
        """The compaction tier: 0 for a regular commit, 1 for a compaction of those, and so on."""
        return int(math.log(self.number - self.first_number + 1, COMMITS_PER_BUNDLE))


class StoredTable:
    """A keyed table at `path` that initially holds the rows returned by `seed`, or is empty.

    Write methods return the written rows, read back from storage. A `label` makes a write
    idempotent: repeating it returns the rows of the original write and changes nothing.
    Appends with disjoint keys may run concurrently; all other writers must share a lock.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: Table,
        path: str,
        seed: Callable[[], DataFrame] | None = None,
    ):
        self._spark = spark
        self._table = table
        self._folder = Folder(spark, path)
        self._seed = seed
        self.key = list(table.key)

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        markers = [
            name for name in self._folder.names() if name.startswith(MARKER_PREFIX)
        ]
        names = [marker.removeprefix(MARKER_PREFIX) for marker in markers]
        return [Commit(name, *name.split("-")[1:3]) for name in names]

    def is_new(self) -> bool:
        """Return whether the table has no seed and no commits."""
        return self._seed is None and not self.commits()

    def read(self) -> DataFrame:
        """Return a snapshot of the current table, unaffected by later writes."""
        return self._read("true")

    def around(self, df: DataFrame, margin: str = "INTERVAL 0 SECONDS") -> DataFrame:
        """Return a superset of the stored rows within `margin` of the timestamps in `df`.

        Requires a date-partitioned table and a `margin` of less than a day. Time bounds are
        computed per day, so a late row does not pull in the days in between.
        """
        time_col = self._table.dated_by
        timestamps = df.selectExpr(
            f"explode(array({time_col} - {margin}, {time_col} + {margin})) AS at"
        )
        daily_bounds = timestamps.groupBy(F.expr("CAST(at AS DATE)")).agg(
            F.min("at"), F.max("at")
        )
        time_ranges = daily_bounds.take(MAX_PRUNED_DAYS + 1)
        if len(time_ranges) > MAX_PRUNED_DAYS:
            return self.read()
        predicates = [
            (
                f"(day = DATE '{day}' AND {time_col} BETWEEN {timestamp_literal(start)} - 2 * {margin} "
                f"AND {timestamp_literal(end)} + 2 * {margin})"
                if day
                else "day IS NULL"
            )
            for day, start, end in time_ranges
        ]
        return self._read(" OR ".join(predicates) or "false")

    def near(self, df: DataFrame) -> DataFrame:
        """Read only the time ranges of `df` if date-partitioned, else its leading key's range."""
        if self._table.dated_by:
            return self.around(df)
        leading_key = F.col(self.key[0])
        bounds = df.agg(
            F.min(leading_key).cast("string"), F.max(leading_key).cast("string")
        ).first()
        key_type = self._table.schema[self.key[0]].dataType
        return self.read().where(
            leading_key.between(*(F.lit(bound).cast(key_type) for bound in bounds))
        )

    def rows_of(self, *commits: Commit) -> DataFrame:
        """Return the rows written by the given commits, excluding tombstones."""
        return (
            self._scan(commits)
            .where("deleted IS NOT TRUE")
            .selectExpr(*self._table.columns)
        )

    def labelled(self, label: str) -> DataFrame | None:
        """Return the rows committed with `label`, or None if there is no such commit."""
        return next((self.rows_of(c) for c in self.commits() if c.label == label), None)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in the table."""
        return df if self.is_new() else df.join(self.near(df), self.key, "left_anti")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key occurs in `df`."""
        if self.is_new():
            return self._table.empty(self._spark)
        return self.near(df).join(df, self.key, "left_semi")

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `df`."""
        return self._commit("full", self._table.conform(df), label)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append rows whose keys are known to be new."""
        return self._commit("append", self._table.conform(df), label)

    def add_new(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append the rows whose key is not yet in the table. Keys must be unique in `df`."""
        return self.append(self.unseen(df), label)

    def merge(
        self, df: DataFrame, label: str = "", delete_when: str = "false"
    ) -> DataFrame:
        """Upsert `df` (one row per key), deleting the keys of rows that match `delete_when`."""
        changes = self._table.conform(df, f"({delete_when}) AS deleted")
        written = self._commit("merge", changes, label)
        self.tidy()
        return written

    def tidy(self) -> None:
        """Compact recent commits once enough accumulate. Requires exclusive write access."""
        _, deltas = self._since_full_copy()
        recent = deltas[-COMMITS_PER_BUNDLE:]
        if len(recent) == COMMITS_PER_BUNDLE and recent[0].tier <= recent[-1].tier:
            self._bundle(recent)
            self.tidy()

    def compact(self) -> None:
        """Compact all commits into one. Changes to an exported table remain a delta on top of it."""
        snapshot, deltas = self._since_full_copy()
        if snapshot or not self._seed:
            self.replace(self.read())
        elif len(deltas) > 1:
            self._bundle(deltas)

    def _bundle(self, commits: list[Commit]) -> None:
        label = f"{COMPACTED_PREFIX}{commits[0].first_number}_{commits[-1].number}"
        if all(commit.kind == "append" for commit in commits):
            self._commit("append", self.rows_of(*commits), label)
        else:
            changes = self._latest_changes(self._scan(commits))
            self._commit(
                "merge", changes.select(*self._table.columns, "deleted"), label
            )

    def _read(self, predicate: str) -> DataFrame:
        snapshot, deltas = self._since_full_copy()
        parts = (
            [self._scan([snapshot]).where(predicate)]
            if snapshot
            else [self._seed()] if self._seed else []
        )
        last_merge = max(
            (i for i, c in enumerate(deltas, 1) if c.kind == "merge"), default=0
        )
        if last_merge:
            changes = self._scan(deltas[:last_merge]).where(predicate)
            parts = [part.join(changes, self.key, "left_anti") for part in parts]
            changes = self._latest_changes(changes) if last_merge > 1 else changes
            parts.append(changes.where("deleted IS NOT TRUE"))
        if deltas[last_merge:]:
            parts.append(self._scan(deltas[last_merge:]).where(predicate))
        if not parts:
            return self._table.empty(self._spark)
        return reduce(
            DataFrame.union, (part.selectExpr(*self._table.columns) for part in parts)
        )

    def _commit(self, kind: str, df: DataFrame, label: str) -> DataFrame:
        if label and not label.isidentifier():
            raise ValueError(
                f"a label holds only letters, digits and underscores: {label!r}"
            )
        prior_commits = self.commits()
        for commit in prior_commits:
            if label and commit.label == label:
                return self.rows_of(commit)

        commit_number = prior_commits[-1].number + 1 if prior_commits else 1
        commit_dir = self._folder.new_name(
            f"{DATA_PREFIX}{commit_number:09d}-{kind}-{label}"
        )
        partition_col = "day" if self._table.dated_by else self._table.partition_by
        if self._table.dated_by:
            df = df.withColumn("day", F.col(self._table.dated_by).cast("date"))
        if self._table.many_partitions or self._table.dated_by:
            salted = df.withColumn(
                "lane", F.pmod(F.hash(*self.key), F.lit(LANES_PER_PARTITION))
            )
            df = salted.hint("rebalance", partition_col, "lane").drop("lane")
        df.write.parquet(self._folder / commit_dir, partitionBy=partition_col)

        commit = Commit(commit_dir.removeprefix(DATA_PREFIX), kind, label)
        if prior_commits and kind != "full" and self._scan([commit]).isEmpty():
            self._folder.discard(commit_dir)
            return self._table.empty(self._spark)
        self._folder.touch(MARKER_PREFIX + commit.name)
        return self.rows_of(commit)

    def _since_full_copy(self) -> tuple[Commit | None, list[Commit]]:
        """Return the latest full snapshot and the later commits not superseded by compaction."""
        snapshot, deltas = None, []
        for commit in self.commits():
            if commit.kind == "full":
                snapshot, deltas = commit, []
            elif commit.first_number < commit.number:
                deltas = [
                    *(delta for delta in deltas if delta.number < commit.first_number),
                    commit,
                ]
            else:
                deltas.append(commit)
        return snapshot, deltas

    def _latest_changes(self, changes: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("commit"))
        )
        return changes.withColumn("age", recency_rank).where("age = 1").drop("age")

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        day_ddl = ", day date" if self._table.dated_by else ""
        reader = self._spark.read.schema(
            f"{self._table.ddl}, deleted boolean, commit string{day_ddl}"
        )
        commit_paths = [
            self._folder / (DATA_PREFIX + commit.name) for commit in commits
        ]
        return reader.option("basePath", self._folder.path).parquet(*commit_paths)
