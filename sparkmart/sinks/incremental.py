"""Parquet tables with exactly-once streaming writes, whose cost scales with batch size rather than table size.

Every write goes to a new folder, ``<path>/commit=<first>_<last>_<token>``, and is committed only once Spark has
written its ``_SUCCESS`` marker. An interrupted write therefore leaves the table readable, and a replayed batch is
detected by its idempotency token. Compaction writes one folder that supersedes the commits ``first`` to ``last``.
Superseded folders are later archived in ``<path>/_retired``, which keeps listings small for long-running streams.
Data is never modified in place or deleted. A table supports one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import KW_ONLY, dataclass, field
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmart import files
from sparkmart.operators.latest import latest_per_key
from sparkmart.operators.matching import semi_join, anti_join
from sparkmart.operators.partitioning import in_ranges, spread_in_order
from sparkmart.sources.tables import read_partitioned, create_local_df

MAX_LIVE_COMMITS = 16

# Retain a superseded folder for this many further writes, since running queries may still be reading it.
RETAINED_WRITES = 32

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMMIT_FOLDER_PATTERN = re.compile(r"commit=(\d+)_(\d+)_([\w-]+)")

RowFilter = Callable[[DataFrame], DataFrame]


class Commit(NamedTuple):
    first: int
    last: int
    token: str

    @property
    def folder(self) -> str:
        return f"commit={self.first:010d}_{self.last:010d}_{self.token}"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table.

    Attributes:
        partition_by: partition columns. Reads are pruned by the first, which must be a key if the table has keys.
        cluster_by: if given, each write is range-partitioned by ``partition_by`` and these columns. This spreads
            a skewed partition over many tasks, keeps the file count low, and enables min/max data skipping.
        packed: write without ``partition_by`` folders, producing one file per task instead of per partition.
            A table can mix both layouts, and reads both regardless of this setting.
    """

    spark: SparkSession
    path: str
    schema: StructType
    _: KW_ONLY
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    packed: bool = False
    _opened: dict[Commit, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def write(
        self, df: DataFrame, token: str | None = None, *, unique: bool = False
    ) -> None:
        """Write ``df``, unless a write with this idempotency ``token`` has already been committed.

        Set ``unique`` if ``df`` is guaranteed to have no duplicate keys; this saves keyed tables a shuffle.
        """
        token = token or uuid.uuid4().hex
        if not _COMMIT_FOLDER_PATTERN.fullmatch(Commit(0, 0, token).folder):
            raise ValueError(
                f"A token consists of letters, digits, - and _, unlike {token!r}."
            )
        commits = self._commits()
        if self._has(commits, token):
            return
        self._maintain(commits)
        commit_number = _last_commit_number(commits) + 1
        df = df.select(*self.schema.names)
        self._store(
            df if unique else self._reduce(df),
            Commit(commit_number, commit_number, token),
        )

    def next_number(self) -> int:
        """Return the next commit number. Numbers increase monotonically but may have gaps."""
        return _last_commit_number(self._commits()) + 1

    def last_number(self) -> int:
        """Return the number of the last completed commit, or 0 if there is none."""
        return _last_commit_number(self._visible())

    def has(self, token: str) -> bool:
        return self._has(self._commits(), token)

    def read(
        self, row_filter: RowFilter | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the table, optionally as of just before the write whose token is ``before``.

        ``row_filter`` is applied before rows are merged by key, so it is pushed down to the scan. If it keeps
        a row, it must also keep all rows that would be merged over it.
        """
        commits = self._visible(before)
        if row_filter is None and len(commits) > 1:
            return self._merge(commits)
        df = (
            self._scan(commits)
            if row_filter is None
            else row_filter(self._scan(commits))
        )
        return self._reduce(df) if len(commits) > 1 else df

    def read_write(self, token: str) -> DataFrame:
        """Return the rows committed with ``token``."""
        commit = self._find(self._commits(), token)
        return self._scan([commit] if commit else [])

    def read_matching(
        self, lookup_df: DataFrame, keys: Sequence[str], before: str | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``lookup_df`` on ``keys`` (null-safe). See ``read`` for ``before``.

        Only the partitions present in ``lookup_df`` are scanned, and for a small batch no stored row is shuffled.
        """
        partition_filter = F.lit(True)
        if self.partition_by and self._visible(before):
            # Safe to collect: there is one name per partition folder, and Spark lists those on the driver anyway.
            partition_filter = self.in_partitions(
                lookup_df.agg(F.collect_set(self._partition_name())).first()[0]
            )
        return self.read(
            lambda df: semi_join(df.filter(partition_filter), lookup_df, keys), before
        )

    def unseen(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` that match no stored row on ``join_keys`` (null-safe anti join)."""
        return (
            df
            if self.is_empty()
            else anti_join(df, self.read_matching(df, join_keys), join_keys)
        )

    def read_partitions_written_after(self, commit_number: int) -> DataFrame | None:
        """Read all partitions modified after ``commit_number``, and possibly others once those commits are archived.

        Return None if the folder names show that no partition was modified.
        """
        newer = [commit for commit in self._commits() if commit.last > commit_number]
        deltas = [commit for commit in newer if commit.first == commit.last]
        commits = self._cover(
            deltas
            if len(deltas) == _last_commit_number(newer) - commit_number
            else newer
        )
        partitions = self._partitions(commits)
        if partitions is None and commits == self._visible():
            # Every stored row is new, so there are no partitions to prune.
            return self.read(lambda df: df)
        if partitions is None:
            partitions_df = self._scan(commits).select(self.partition_by[0]).distinct()
            return self.read(
                lambda df: semi_join(df, partitions_df, partitions_df.columns)
            )
        return (
            self.read(lambda df: df.filter(self.in_partitions(partitions)))
            if partitions
            else None
        )

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Build a partition-pruning predicate that selects ``partitions``."""
        return self._partition_name().isin(sorted(partitions))

    def is_empty(self) -> bool:
        """Return whether the table has no completed commits."""
        return not self._visible()

    def compact(self) -> None:
        """Compact all commits into one without changing the table's contents."""
        self._fold(self._visible())

    def unused_folders(self) -> list[str]:
        """List superseded, abandoned and archived folders, which can be deleted once no running query reads them."""
        commits = self._commits()
        live = self._cover(commits)
        # An incomplete folder may still be in progress unless a newer commit has completed.
        unused = [
            self._path(commit)
            for commit in commits
            if commit not in live and commit.last <= _last_commit_number(live)
        ]
        return (
            [*unused, self._retired()]
            if files.exists(self.spark, self._retired())
            else unused
        )

    def _reduce(self, df: DataFrame) -> DataFrame:
        return df

    def _merge(self, commits: list[Commit]) -> DataFrame:
        return self._reduce(self._scan(commits))

    def _maintain(self, commits: list[Commit]) -> None:
        """Limit the folder count by compacting the newest commits and archiving superseded ones past retention.

        Compaction is size-tiered: an older folder is included only if it is no larger than all newer ones combined,
        so each row is rewritten a logarithmic number of times and the bulk of a large table is untouched.
        """
        live = self._cover(commits)
        if len(live) < MAX_LIVE_COMMITS:
            return
        sizes = [files.total_bytes(self.spark, self._path(commit)) for commit in live]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        self._fold(live[next(eligible_indices, -2) :])

        old_commits = [
            commit
            for commit in commits
            if commit.last <= _last_commit_number(commits) - RETAINED_WRITES
        ]
        for commit in set(old_commits) - set(self._cover(old_commits)):
            # Archive completed commits by token, so replays can still be detected without a listing.
            name = commit.token if self._is_finished(commit) else commit.folder
            files.move(self.spark, self._path(commit), f"{self._retired()}/{name}")

    def _fold(self, commits: list[Commit]) -> None:
        if len(commits) > 1:
            self._store(
                self._merge(commits),
                Commit(commits[0].first, commits[-1].last, uuid.uuid4().hex),
            )
            for commit in commits:
                del self._opened[commit]

    def _store(self, df: DataFrame, commit: Commit) -> None:
        df = df.to(self.schema.toNullable())
        if self.cluster_by:
            repartition = in_ranges if self.packed else spread_in_order
            df = repartition(df, *self.partition_by, *self.cluster_by)
        df.write.partitionBy(*() if self.packed else self.partition_by).parquet(
            self._path(commit)
        )
        files.mark_complete(self.spark, self._path(commit))

    def _scan(self, commits: list[Commit]) -> DataFrame:
        if not commits:
            return create_local_df(self.spark, [], self.schema.toNullable())
        return reduce(DataFrame.union, map(self._open, commits))

    def _open(self, commit: Commit) -> DataFrame:
        """Read a commit. Completed commits are immutable, so their partitions are listed only once."""
        if commit not in self._opened:
            self._opened[commit] = read_partitioned(
                self.spark, self._path(commit), self.schema
            )
        return self._opened[commit].select(*self.schema.names)

    def _path(self, commit: Commit) -> str:
        return f"{self.path}/{commit.folder}"

    def _retired(self) -> str:
        return f"{self.path}/_retired"

    def _partition_name(self) -> Column:
        return F.coalesce(
            F.nullif(F.col(self.partition_by[0]).cast("string"), F.lit("")),
            F.lit(_NULL_PARTITION),
        )

    def _partitions(self, commits: list[Commit]) -> set[str] | None:
        """Return the partition names, or None if a commit is ``packed``, since it may contain any partition."""
        names = [
            name
            for commit in commits
            for name in files.list_names(self.spark, self._path(commit))
        ]
        if any(name.endswith(".parquet") and "=" not in name for name in names):
            return None
        return {unquote(name.partition("=")[2]) for name in names if "=" in name}

    def _commits(self) -> list[Commit]:
        """List all commits, including incomplete ones."""
        matches = map(
            _COMMIT_FOLDER_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return [
            Commit(int(match[1]), int(match[2]), match[3]) for match in matches if match
        ]

    def _visible(self, before: str | None = None) -> list[Commit]:
        commits = self._commits()
        cutoff = self._find(commits, before) if before else None
        return self._cover(commits, below=cutoff.first if cutoff else None)

    def _is_finished(self, commit: Commit) -> bool:
        return commit in self._opened or files.is_complete(
            self.spark, self._path(commit)
        )

    def _find(self, commits: list[Commit], token: str) -> Commit | None:
        return next(
            (
                commit
                for commit in commits
                if commit.token == token and self._is_finished(commit)
            ),
            None,
        )

    def _has(self, commits: list[Commit], token: str) -> bool:
        return self._find(commits, token) is not None or files.exists(
            self.spark, f"{self._retired()}/{token}"
        )

    def _cover(self, commits: list[Commit], below: int | None = None) -> list[Commit]:
        """Return the minimal set of completed commits that covers each write exactly once, oldest first."""
        selected = []
        for commit in sorted(commits, key=lambda commit: (-commit.last, commit.first)):
            if (below is None or commit.last < below) and self._is_finished(commit):
                selected.insert(0, commit)
                below = commit.first
        return selected


def _last_commit_number(commits: list[Commit]) -> int:
    return max((commit.last for commit in commits), default=0)


@dataclass(frozen=True, kw_only=True)
class UpsertTable(AppendTable):
    """A table with upsert semantics: for each key, it keeps the row with the greatest ``order``.

    The result is independent of arrival order and duplicate deliveries.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def _reduce(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.order)

    def _merge(self, commits: list[Commit]) -> DataFrame:
        """Merge newer commits into the oldest (usually largest) one, deduplicating only the keys with newer rows.

        Other base rows pass through. Partitions without newer rows are scanned once and skip the joins.
        """
        base_df = self._scan(commits[:1])
        updates_df = self._scan(commits[1:])
        affected_partitions = (
            self._partitions(commits[1:]) if self.partition_by else None
        )
        is_affected = (
            F.lit(True)
            if affected_partitions is None
            else self.in_partitions(affected_partitions)
        )
        target_df = base_df.filter(is_affected)
        merged_df = self._reduce(
            semi_join(target_df, updates_df, self.keys).unionByName(updates_df)
        )
        return (
            base_df.filter(~is_affected)
            .unionByName(anti_join(target_df, updates_df, self.keys))
            .unionByName(merged_df)
        )


@dataclass(frozen=True, kw_only=True)
class AggregateTable(AppendTable):
    """A table of partial aggregates, merged by key using the per-column aggregate functions in ``combine``."""

    keys: Sequence[str]
    combine: dict[str, Callable[[str], Column]]

    def _reduce(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in self.combine.items())
        )
