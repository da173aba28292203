"""Versioned table storage with atomic commits, so an interrupted write cannot corrupt a table.

Every write goes to a new directory, `<root>/<table>/commit=<version>-<kind>-<source version>`, and
becomes visible only once Spark writes the `_SUCCESS` marker. A table consists of its latest `full`
commit plus subsequent `change` commits. Nothing is overwritten or deleted, so an existing DataFrame
remains a valid snapshot after later writes. Concurrent writers to a table are not supported.

Change commits are periodically compacted to limit the number of small directories. Their rows
retain the original `_version`, so compaction is transparent to readers.
"""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import make_scratch_path
from tillroll.sources.table import Table

FULL, CHANGE = "full", "change"

# Unpartitioned keyed tables are fully rewritten after this many upserts to keep reads cheap.
MAX_UPSERTS = 16
# Other tables compact only their change commits, once this many new ones have accumulated.
MAX_CHANGES = 16


class MissingTableError(LookupError):
    """Raised when a required table has not been written yet."""

    def __init__(self, table: Table, root: str):
        super().__init__(
            f"Table {table.name} is not stored under {root}; run its job first"
        )


class Commit(NamedTuple):
    """A table write covering versions `first` through `version`, which are equal unless compacted.

    `source_version` is the version of the upstream table it was derived from.
    """

    version: int
    kind: str
    source_version: int
    first: int

    @property
    def span(self) -> int:
        return self.version - self.first + 1

    @property
    def folder(self) -> str:
        name = f"commit={self.version:09d}-{self.kind}-{self.source_version}"
        return f"{name}-{self.first}" if self.span > 1 else name

    @classmethod
    def from_folder(cls, name: str) -> "Commit":
        version, kind, source_version, *first = name.removeprefix("commit=").split("-")
        return cls(
            int(version), kind, int(source_version), int(first[0] if first else version)
        )


class Warehouse:
    """Stores tables and models under `root`, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, make_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of a table or streaming checkpoint."""
        return f"{self.root}/{name}"

    def head(self, table: Table) -> Commit | None:
        """Return the table's latest completed commit, or None if there is none."""
        return next(self._newest_first(table), None)

    def version(self, table: Table) -> int:
        """Return the latest committed version; raise `MissingTableError` if there is none."""
        head = self.head(table)
        if head is None:
            raise MissingTableError(table, self.root)
        return head.version

    def exists(self, table: Table) -> bool:
        """Return whether the table has a completed commit."""
        return self.head(table) is not None

    def read(
        self,
        table: Table,
        version: int | None = None,
        partition_filter: Column | str = "true",
    ) -> DataFrame:
        """Read the table as of `version` (latest by default), pruned by `partition_filter`."""
        commits = self._live(table, version)
        if not commits:
            raise MissingTableError(table, self.root)
        if not table.key or len(commits) == 1:
            return (
                self._scan(table, commits, version)
                .filter(partition_filter)
                .select(*table.columns)
            )
        base_df = self._scan(table, commits[:1]).filter(partition_filter)
        changes_df = (
            self._scan(table, commits[1:], version)
            .filter(partition_filter)
            .groupBy(*table.key)
            .agg(
                F.max_by(F.struct(*table.columns, "withdrawn"), "_version").alias(
                    "latest"
                )
            )
            .select("latest.*")
        )
        join_condition = [
            base_df[name].eqNullSafe(changes_df[name]) for name in table.key
        ]
        unchanged_df = base_df.join(changes_df, join_condition, "left_anti").select(
            *table.columns
        )
        return unchanged_df.unionByName(
            changes_df.filter(~F.col("withdrawn")).select(*table.columns)
        )

    def appended_between(
        self, table: Table, after_version: int, max_version: int
    ) -> DataFrame | None:
        """Return rows appended in `(after_version, max_version]`.

        Return None if the table was replaced within that range.
        """
        new_commits = [
            commit
            for commit in self._live(table, max_version)
            if commit.version > after_version
        ]
        if any(commit.kind == FULL for commit in new_commits):
            return None
        return self._scan(table, new_commits, max_version, after_version).select(
            *table.columns
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        source_version: int = 0,
        clustered: bool = False,
    ) -> DataFrame:
        """Replace the table's contents with `rows` and return the stored result.

        If `clustered` is set (see `Table.arrange`), rows are written without another shuffle.
        """
        commit = self._write(
            table, table.conform(rows), FULL, source_version, clustered=clustered
        )
        return self._scan(table, [commit]).select(*table.columns)

    def save_records(
        self, table: Table, records: Iterable[Mapping], source_version: int = 0
    ) -> DataFrame:
        """Replace a small table, such as model parameters or job metrics, with `records`."""
        df = table.from_records(self.spark, records)
        return self.replace(table, df.coalesce(1), source_version)

    def load_records(self, table: Table) -> list[dict]:
        """Load the records written by `save_records`."""
        return self.read(table).toArrow().to_pylist()

    def append(
        self,
        table: Table,
        rows: DataFrame,
        source_version: int = 0,
        clustered: bool = False,
    ) -> None:
        """Append to an unkeyed table, creating it if needed. See `Table.arrange` for `clustered`."""
        if table.key:
            raise ValueError(f"Table {table.name} has a key; use upsert")
        live_commits = self._live(table)
        self._merge(table, _select_commits_to_compact(live_commits[1:]))
        kind = CHANGE if live_commits else FULL
        self._write(
            table, table.conform(rows), kind, source_version, clustered=clustered
        )

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        source_version: int = 0,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Insert or update `rows` by key and delete the `withdrawn` rows in a single commit."""
        if not table.key:
            raise ValueError(f"Table {table.name} has no key; use append")
        live_commits = self._live(table)
        if not live_commits:
            self.replace(table, rows, source_version)
            return
        if table.partition_by:
            self._merge(table, _select_commits_to_compact(live_commits[1:]))
        changes_df = table.conform(rows).withColumn("withdrawn", F.lit(False))
        if withdrawn is not None:
            changes_df = changes_df.union(
                table.conform(withdrawn).withColumn("withdrawn", F.lit(True))
            )
        self._write(table, changes_df, CHANGE, source_version)
        if len(live_commits) >= MAX_UPSERTS and not table.partition_by:
            self.compact(table)

    def compact(self, table: Table) -> None:
        """Rewrite a keyed table without its stale rows, or compact an unkeyed table's appends."""
        if table.key:
            self.replace(table, self.read(table), self.head(table).source_version)
        else:
            self._merge(table, self._live(table)[1:])

    def folders(self, table: Table) -> list[str]:
        """Return the commit directories in the table's current snapshot."""
        return [self._folder(table, commit) for commit in self._live(table)]

    def superseded(self, table: Table) -> list[str]:
        """Return obsolete commit directories, which a retention policy may expire."""
        live_commits = self._live(table)
        older_commits = [
            commit
            for commit in self._started(table)
            if live_commits and commit < live_commits[-1]
        ]
        return [
            self._folder(table, commit)
            for commit in older_commits
            if commit not in live_commits
        ]

    def _merge(self, table: Table, change_commits: list[Commit]) -> None:
        """Compact the table's latest `change_commits` into a single commit."""
        if len(change_commits) > 1:
            df = self._scan(table, change_commits).select(
                *table.columns, "withdrawn", "_version"
            )
            self._write(
                table,
                df,
                CHANGE,
                change_commits[-1].source_version,
                change_commits[0].first,
            )

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        kind: str,
        source_version: int,
        first: int = 0,
        clustered: bool = False,
    ) -> Commit:
        started_commits = self._started(table)
        version = started_commits[-1].version + 1 if started_commits else 1
        commit = Commit(version, kind, source_version, first or version)
        writer = table.arrange(rows, clustered).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            self._folder(table, commit),
            table.file_format,
            partitionBy=list(table.partition_by),
            **table.file_options,
        )
        return commit

    def _scan(
        self,
        table: Table,
        commits: list[Commit],
        max_version: int | None = None,
        after_version: int = 0,
    ) -> DataFrame:
        """Read the commits' rows written in `(after_version, max_version]`, with their `_version`."""
        schema = f"{table.ddl}, withdrawn boolean, _version bigint, commit string"
        paths = [self._folder(table, commit) for commit in commits]
        df = self.spark.read.schema(schema).load(
            paths,
            table.file_format,
            basePath=self.path(table.name),
            **table.file_options,
        )
        row_version = F.expr(
            "coalesce(_version, CAST(substring_index(`commit`, '-', 1) AS bigint))"
        )
        df = df.withColumn("_version", row_version)
        if any(commit.first <= after_version for commit in commits):
            df = df.filter(F.col("_version") > after_version)
        if max_version is not None and any(
            commit.version > max_version for commit in commits
        ):
            df = df.filter(F.col("_version") <= max_version)
        return df

    def _folder(self, table: Table, commit: Commit) -> str:
        return f"{self.path(table.name)}/{commit.folder}"

    def _live(self, table: Table, version: int | None = None) -> list[Commit]:
        return sorted(self._newest_first(table, version))

    def _newest_first(
        self, table: Table, version: int | None = None
    ) -> Iterator[Commit]:
        """Yield a snapshot's completed commits, newest first, without checking superseded ones."""
        fs, root = self._locate(self.path(table.name))
        min_covered_version = None
        for commit in reversed(self._started(table)):
            is_after_snapshot = version is not None and commit.first > version
            is_superseded = (
                min_covered_version is not None
                and commit.version >= min_covered_version
            )
            if (
                is_after_snapshot
                or is_superseded
                or not fs.exists(root.suffix(f"/{commit.folder}/_SUCCESS"))
            ):
                continue
            yield commit
            if commit.kind == FULL:
                return
            min_covered_version = commit.first

    def _started(self, table: Table) -> list[Commit]:
        fs, pattern = self._locate(f"{self.path(table.name)}/commit=*")
        statuses = fs.globStatus(pattern) or []
        return sorted(
            Commit.from_folder(status.getPath().getName()) for status in statuses
        )

    def _locate(self, location: str) -> tuple:
        """Return the Hadoop `FileSystem` and `Path` for a location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )


def _select_commits_to_compact(change_commits: list[Commit]) -> list[Commit]:
    """Select commits to compact once `MAX_CHANGES` uncompacted commits have accumulated.

    A previously compacted commit is included only if the result spans at least twice as many
    versions. Rewrites per row and the directory count thus grow logarithmically with the number
    of changes.
    """
    start = sum(commit.span > 1 for commit in change_commits)
    if len(change_commits) - start < MAX_CHANGES:
        return []
    while (
        start
        and change_commits[start - 1].span
        <= change_commits[-1].version - change_commits[start].first + 2
    ):
        start -= 1
    return change_commits[start:]
