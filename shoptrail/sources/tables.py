"""Directory-based tables with atomic writes, made idempotent by commit labels.

Each write goes to a new numbered subdirectory (a commit) and becomes visible only once Spark writes its `_SUCCESS`
marker. As a result, a crash leaves either the old or the new version, a job can read the table it is replacing,
and no files are ever overwritten or deleted. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    struct,
)
from pyspark.sql.types import StructType

from shoptrail.schemas import COUNT, STRING, columns
from shoptrail.sources import storage

_COMMIT_FOLDER_PATTERN = re.compile(
    r"commit=(\d+)-(replace|append|since\d+)-([\w.-]*)", re.ASCII
)


def step_of(label: str) -> str:
    """Return the step name: the label up to its first dot. Any suffix identifies a part or version of that step."""
    return label.partition(".")[0]


class Commit(NamedTuple):
    number: int
    mode: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:09d}-{self.mode}-{self.label}"

    @property
    def since(self) -> int:
        """The first commit number this commit covers. It supersedes all earlier commits from that number on."""
        return int(
            {"replace": 0, "append": self.number}.get(
                self.mode, self.mode.removeprefix("since")
            )
        )


@dataclass
class Table:
    """A Parquet table at `path`. If no schema is given, it is inferred from the data files.

    A write may have a label, such as its run date or micro-batch ID. The label acts as an idempotency key: a write
    whose label is already committed is skipped, so a restarted job never applies a step twice.

    Until its first write creates it, the table reads as `starts_from`, or as empty if that is not set.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: Sequence[str] = ()
    starts_from: DataFrame | None = None
    max_commits: int = 20
    _finished: set[Commit] = field(default_factory=set, init=False, repr=False)

    def exists(self) -> bool:
        return self.starts_from is not None or bool(self._commits())

    def create(self) -> None:
        """Create the table with its initial rows if it has no commits."""
        if not self._commits():
            self.replace(self._initial_rows())

    def writes(self) -> list[Commit]:
        """Return the committed writes, oldest first, excluding compactions."""
        return [
            commit
            for commit in self._commits()
            if commit.label or not commit.mode.startswith("since")
        ]

    def labels(self) -> list[str]:
        """Return the labels of the committed writes, oldest first."""
        return [commit.label for commit in self._commits() if commit.label]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self.labels()

    def replace(self, df: DataFrame, label: str = "") -> None:
        self._commit(df, "replace", label)

    def append(self, df: DataFrame, label: str = "") -> None:
        if self.starts_from is not None:
            self.create()
        self._commit(df, "append", label)

    def append_batch(self, df: DataFrame, label: str = "") -> None:
        """Append `df`, first compacting recent commits if the table would exceed `max_commits` live commits.

        A commit is compacted only once it is followed by as many writes as it contains, so each row is rewritten a
        logarithmic number of times. Do not use this on a directory that is a streaming source.
        """
        live_commits = self.live_commits()
        if len(live_commits) >= self.max_commits and not self.has(label):
            spans = [commit.number - commit.since + 1 for commit in live_commits]
            start = next(
                (i for i, span in enumerate(spans) if span <= sum(spans[i + 1 :])), 0
            )
            self._commit(
                self._condensed(self._scan(live_commits[start:])),
                f"since{live_commits[start].since}",
                "",
            )
        self.append(df, label)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._rows(self.live_commits())

    def read_without(self, step: str) -> DataFrame:
        """Read the table, excluding any rows appended by `step`, which should be its latest step."""
        return self._rows(
            [commit for commit in self.live_commits() if step_of(commit.label) != step]
        )

    def written_under(self, label: str) -> DataFrame:
        """Return the rows committed with this label."""
        return self._rows(
            [commit for commit in self._commits() if commit.label == label]
        )

    def folders(self) -> list[str]:
        """Return the live commit directories. Superseded commits only need to retain their `_SUCCESS` marker."""
        return [self._folder(commit) for commit in self.live_commits()]

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the current snapshot."""
        live = []
        for commit in self._commits():
            while live and live[-1].number >= commit.since:
                live.pop()
            live.append(commit)
        return live

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/commit={commit.name}"

    def _commits(self) -> list[Commit]:
        """Return the completed commits in order. Completion is permanent, so markers are cached once found."""
        attempts = self._attempts()
        self._finished |= {
            attempt
            for attempt in attempts
            if attempt not in self._finished
            and storage.exists(self.spark, f"{self._folder(attempt)}/_SUCCESS")
        }
        return [attempt for attempt in attempts if attempt in self._finished]

    def _attempts(self) -> list[Commit]:
        matches = filter(
            None,
            map(
                _COMMIT_FOLDER_PATTERN.fullmatch,
                storage.list_names(self.spark, self.path),
            ),
        )
        return sorted(Commit(int(match[1]), match[2], match[3]) for match in matches)

    def _commit(self, df: DataFrame, mode: str, label: str) -> None:
        if not re.fullmatch(r"[\w.-]*", label, re.ASCII):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        if self.has(label):
            return
        commit_number = 1 + max(
            (attempt.number for attempt in self._attempts()), default=0
        )
        writer = self._writer(df if self.schema is None else df.to(self.schema))
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.partitionBy(*self.partition_by).save(
            self._folder(Commit(commit_number, mode, label))
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _condensed(self, df: DataFrame) -> DataFrame:
        """Return the rows to write when compacting the commits scanned in `df`."""
        return df.hint("rebalance", *self.partition_by)

    def _rows(self, commits: Sequence[Commit]) -> DataFrame:
        df = self._scan(commits)
        return df if self.schema is None else df.to(self.schema)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, adding the commit name as `commit` if the declared schema has no such column."""
        if not commits:
            return self._initial_rows().withColumn("commit", lit(""))
        commit_dirs = [self._folder(commit) for commit in commits]
        if self.schema is None:
            return self._reader().load(
                commit_dirs, mergeSchema=True, recursiveFileLookup=True
            )
        if "commit" in self.schema.names:
            return self._reader().load(commit_dirs, schema=self.schema)
        # Spark moves partition columns to the end, so restore the column order after loading.
        schema = columns(*self.schema, commit=STRING)
        return (
            self._reader()
            .load(commit_dirs, schema=schema, basePath=self.path)
            .to(schema)
        )

    def _initial_rows(self) -> DataFrame:
        if self.starts_from is not None:
            return self.starts_from
        if self.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        null_cols = (
            lit(None).cast(column.dataType).alias(column.name) for column in self.schema
        )
        return self.spark.range(1).select(*null_cols).limit(0)


@dataclass
class KeyedTable(Table):
    """A merge-on-read table with one row per `key`. Upserts append rows, and reads keep the latest version per key."""

    key: Sequence[str] = ()

    def upsert(self, df: DataFrame, label: str = "") -> None:
        self.append_batch(df, label)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to `keys`."""
        versions_df = self._scan(self.live_commits())
        return self._condensed(
            versions_df
            if keys is None
            else versions_df.join(keys, list(self.key), "left_semi")
        )

    def _condensed(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in self.schema.names if name not in self.key))
        latest_df = df.groupBy(*self.key).agg(max_by(values, "commit").alias("values"))
        return latest_df.select(*self.key, "values.*").select(*self.schema.names)


class ChangeSet(NamedTuple):
    """A job's changes to a table: each existing row is either `kept` or `removed`, and new rows are `added`."""

    kept: DataFrame
    removed: DataFrame
    added: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.kept.unionByName(self.added)


class ChangelogTable(Table):
    """A table stored as a changelog, where `copies` is 1 for an inserted row and -1 for a deleted row.

    Reads sum `copies` for each distinct row. Filters on any column are still pushed down to the files, so a single
    day can be read without a full scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, columns(*schema, copies=COUNT), partition_by)
        self.names = schema.names

    def row_count(self) -> DataFrame:
        """Return the row count as a one-row DataFrame. Only `copies` is summed, so no rows are grouped or shuffled."""
        live_commits = self.live_commits()
        df = (
            self._scan(live_commits)
            if live_commits
            else self._counted(self._initial_rows())
        )
        return df.agg(coalesce(F.sum("copies"), lit(0)).alias("rows"))

    def change(
        self, removed_df: DataFrame, added_df: DataFrame, label: str = ""
    ) -> None:
        """Atomically delete the rows in `removed_df`, which must exist in the table, and insert those in `added_df`."""
        self.append_batch(self._signed(removed_df, added_df), label)

    def revise(
        self, compute_changes: Callable[[DataFrame], ChangeSet], label: str = ""
    ) -> None:
        """Apply the changes computed from the current rows. A new version of the last step supersedes the old one."""
        if self.has(label):
            return
        live_commits = self.live_commits()
        superseded_commit = (
            live_commits.pop()
            if live_commits
            and label
            and step_of(live_commits[-1].label) == step_of(label)
            else None
        )
        changes = compute_changes(self._rows(live_commits))
        if not live_commits:
            self.replace(changes.rows, label)
        elif superseded_commit:
            self._commit(
                self._signed(changes.removed, changes.added),
                f"since{superseded_commit.since}",
                label,
            )
        else:
            self.change(changes.removed, changes.added, label)

    def _signed(self, removed_df: DataFrame, added_df: DataFrame) -> DataFrame:
        return self._counted(removed_df, -1).unionByName(self._counted(added_df))

    def _counted(self, df: DataFrame, copies: int = 1) -> DataFrame:
        return df.select(*self.names, lit(copies).cast(COUNT).alias("copies"))

    def _commit(self, df: DataFrame, mode: str, label: str) -> None:
        changelog_df = df if "copies" in df.columns else self._counted(df)
        super()._commit(changelog_df.hint("rebalance", *self.partition_by), mode, label)

    def _condensed(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self.names)
            .agg(F.sum("copies").alias("copies"))
            .filter(col("copies") != 0)
        )

    def _rows(self, commits: Sequence[Commit]) -> DataFrame:
        df = self._scan(commits)
        if any(commit.mode != "replace" for commit in commits):
            copies = array_repeat(lit(0), col("copies").cast("int"))
            df = self._condensed(df).withColumn("copies", explode(copies))
        return df.select(*self.names)
