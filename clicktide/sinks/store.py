"""Versioned result storage on plain Parquet, with upserts and idempotent retries.

Every write is a regular ``DataFrame.write`` to a new subdirectory, a *version*, which becomes
visible to readers once a success marker commits it. Nothing is overwritten, so an interrupted write
is harmless. A version is a full snapshot, the delta of one write, or the compacted deltas since an
earlier version. Reads load the versions that are not superseded and keep the latest row per key.
Each result supports one writer at a time.
"""

import math
import re
import time
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from functools import lru_cache
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from clicktide.files import SUCCESS_MARKER, Folder
from clicktide.functions.time import MINUTE, utc_date
from clicktide.operators.frames import create_empty_df, union_all
from clicktide.operators.skew import prefilter_by_keys
from clicktide.sinks.results import Result

COMPACT_EVERY = 16
SUPERSEDED_RETENTION = 15 * MINUTE

# Prefix of micro-batch tags. Only the last batch is ever replayed, so older tags can be dropped.
STREAM_TAG_PREFIX = "stream."
DATE_COLUMN = "event_date"

_UNTAGGED = "untagged"
_COMPACTION_CHANGE_RATIO = 0.1
_ROWS_PER_FILE = 250_000
_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.+-]*")
_VERSION_PATTERN = re.compile(
    r"v(\d+)-(whole|changes|since\d+)(\.dated)?-(.*)-[0-9a-f]+"
)
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _Version(NamedTuple):
    """A table version. It supersedes all earlier versions numbered ``since`` or higher."""

    number: int
    since: float
    is_dated: bool
    tag: str
    folder: str


def _parse_version(folder: str) -> _Version:
    number, kind, dated_suffix, tag = _VERSION_PATTERN.fullmatch(folder).groups()
    since = {"whole": "0", "changes": "inf"}.get(kind, kind.removeprefix("since"))
    return _Version(int(number), float(since), bool(dated_suffix), tag, folder)


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} cannot be part of a folder name")
    return name


def _get_live_versions(versions: list[_Version]) -> list[_Version]:
    live_versions, superseded_from = [], math.inf
    for version in reversed(versions):
        if version.number < superseded_from:
            live_versions.append(version)
            superseded_from = min(superseded_from, version.since)
    return live_versions[::-1]


def _load_versions(
    spark: SparkSession,
    paths: Sequence[str],
    result: Result,
    file_format: str = "parquet",
) -> DataFrame:
    """Load the versions at ``paths``, adding ``_result``, ``_version`` and any date column."""

    def ancestor_dir_expr(levels: int) -> str:
        return f"substring_index(substring_index(_metadata.file_path, '/', {-levels - 1}), '/', 1)"

    def scan(folders: str | list[str], schema_ddl: str, depth: int) -> DataFrame:
        return spark.read.load(folders, file_format, schema_ddl).selectExpr(
            "*",
            f"bigint(substring({ancestor_dir_expr(depth)}, 2, 10)) as _version",
            f"{ancestor_dir_expr(depth + 1)} as _result",
        )

    partitioned_paths = [
        path for path in paths if _parse_version(path.rpartition("/")[2]).is_dated
    ]
    scans = [
        scan(path, f"{result.columns}, {DATE_COLUMN} date", 2)
        for path in partitioned_paths
    ]
    if unpartitioned_paths := [path for path in paths if path not in partitioned_paths]:
        scans.append(_with_date(scan(unpartitioned_paths, result.columns, 1), result))
    return union_all(scans)


def _with_date(df: DataFrame, result: Result) -> DataFrame:
    return df.withColumn(DATE_COLUMN, utc_date(result.time)) if result.time else df


def _get_latest_per_key(df: DataFrame, result: Result, *group_cols: str) -> DataFrame:
    latest_exprs = [f"max_by({name}, _version) as {name}" for name in result.values]
    return df.groupBy(*group_cols, *result.keys).agg(*map(expr, latest_exprs))


class ResultTable:
    """A single result, stored as a directory of versions.

    Once ``compact_every`` versions are live, the newest are compacted, which caps the number of
    versions per read. Superseded versions are retained for ``keep_superseded`` to protect in-flight
    readers; versions from earlier runs are never deleted. A result with a ``time`` column is
    partitioned by its UTC date, except for upserts that have not been compacted yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        result: Result,
        compact_every: int | None = COMPACT_EVERY,
        keep_superseded: timedelta = SUPERSEDED_RETENTION,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._format = file_format
        self._folder = Folder(spark, path)
        self._result = result
        self._compact_every = compact_every or math.inf
        self._keep_seconds = keep_superseded.total_seconds()
        self._known: list[_Version] = []
        self._superseded: deque[tuple[float, _Version]] = deque()
        self._size_of = lru_cache(self._folder.size)

    def is_written(self) -> bool:
        return bool(self._versions())

    def tags(self) -> list[str]:
        """Return the tags of committed writes, oldest first. Old micro-batch tags expire."""
        return [version.tag for version in self._versions()]

    def has(self, tag: str | None) -> bool:
        """Return whether a write with this tag has been committed."""
        return tag in self.tags()

    def live_paths(self) -> list[str]:
        """Return the live version paths. All other subdirectories are superseded or uncommitted."""
        return [
            self._folder / version.folder
            for version in _get_live_versions(self._versions())
        ]

    def read(
        self,
        before: str | None = None,
        since: date | None = None,
        until: date | None = None,
    ) -> DataFrame:
        """Read the current rows, or the table as it was before the write tagged ``before``.

        For a result with a time column, only UTC dates in ``[since, until)`` are read.
        """
        versions = list(
            takewhile(lambda version: version.tag != before, self._versions())
        )
        return self._rows(_get_live_versions(versions), since, until)

    def read_for(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Like ``read``, but rows whose ``keys`` are not in ``keys_df`` may be filtered out.

        This lets a small update to a large result shuffle only the affected rows.
        """
        return prefilter_by_keys(self.read(), keys_df, keys)

    def write(
        self, df: DataFrame, tag: str | None = None, count: int | None = None
    ) -> None:
        """Upsert ``df``, which must be unique by key, or append it if the result has no key.

        No version is added if ``df`` is empty or a write with the same ``tag`` has been committed.
        """
        versions = self._versions()
        if count == 0 or any(version.tag == tag for version in versions):
            # A replayed micro-batch must still be executed to commit its state.
            if count is None:
                df.count()
            return
        df = self._result.storable(df)
        if count:
            df = df.coalesce(math.ceil(count / _ROWS_PER_FILE))
        self._save(df, versions, "changes", tag, unless_empty=count is None)
        if len(_get_live_versions(self._known)) >= self._compact_every:
            self._merge_newest()

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Replace all rows with ``df``, unless a write with the same ``tag`` has been committed."""
        if not self.has(tag):
            self._save(self._result.storable(df), self._known, "whole", tag)

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Apply ``transform`` to the current rows and rewrite them as one full snapshot."""
        if self.is_written():
            self.replace(transform(self.read()))

    def remove_dates_before(self, cutoff: date) -> list[str]:
        """Delete the date partitions before ``cutoff`` that this run wrote.

        Return the paths of the expired partitions that were not deleted.
        """
        skipped_paths = []
        for name in self._folder.glob(f"v*/{DATE_COLUMN}=[0-9]*"):
            if name.rpartition("=")[
                2
            ] < cutoff.isoformat() and not self._folder.discard(name):
                skipped_paths.append(self._folder / name)
        return skipped_paths

    def next_whole_version(self) -> str:
        """Return a subdirectory name for publishing staged files as the next full snapshot."""
        return self._name_after(self._versions(), "whole")

    def _merge_newest(self) -> None:
        """Compact versions, starting at the oldest one that is small relative to its successors.

        Live versions then shrink tenfold from one to the next, so a large result is never
        rewritten for a few changes.
        """
        live_versions = _get_live_versions(self._known)
        sizes = [self._size_of(version.folder) for version in live_versions]
        for index, oldest in enumerate(live_versions[:-1]):
            if sum(sizes[index + 1 :]) >= _COMPACTION_CHANGE_RATIO * sizes[index]:
                kind = (
                    f"since{min(oldest.number, oldest.since):.0f}" if index else "whole"
                )
                return self._save(self._rows(live_versions[index:]), self._known, kind)

    def _name_after(
        self, versions: list[_Version], kind: str, tag: str | None = None
    ) -> str:
        number = versions[-1].number + 1 if versions else 1
        return self._folder.new_name(
            f"v{number:010d}-{kind}-{_validate_name(tag or _UNTAGGED)}"
        )

    def _save(
        self,
        df: DataFrame,
        versions: list[_Version],
        kind: str,
        tag: str | None = None,
        unless_empty: bool = False,
    ) -> None:
        result, partition_col = self._result, None
        if result.time and not (result.keys and kind == "changes"):
            df = _with_date(df, result)
            kind = f"{kind}.dated"
            partition_col = DATE_COLUMN
            if result.keys == (result.time,):
                # The number of windows per date is bounded, so write one file per date.
                df = df.repartition(
                    self._spark.sparkContext.defaultParallelism, DATE_COLUMN
                )
        name = self._name_after(versions, kind, tag)
        observation = Observation()
        if unless_empty:
            df = df.observe(observation, expr("count(*) as rows"))
        is_new_table = not versions and not self._folder.holds("")
        writer = df.write.option(_SUCCESS_MARKER_CONF, False)
        writer.save(self._folder / name, self._format, partitionBy=partition_col)
        if unless_empty and not observation.get["rows"]:
            self._folder.discard(name, and_emptied_folder=is_new_table)
            return
        self._folder.touch(f"{name}/{SUCCESS_MARKER}")
        self._known = [*versions, _parse_version(name)]
        self._tidy(
            sorted(
                set(_get_live_versions(versions)) - set(_get_live_versions(self._known))
            )
        )

    def _tidy(self, newly_superseded: list[_Version]) -> None:
        """Delete this run's superseded versions once their retention period has passed.

        Versions whose tags are still needed for idempotency are kept.
        """
        now = time.monotonic()
        while self._superseded and now - self._superseded[0][0] >= self._keep_seconds:
            _, version = self._superseded.popleft()
            self._folder.discard(version.folder)
            self._known = [known for known in self._known if known != version]
        for version in newly_superseded:
            can_expire = version.tag == _UNTAGGED or version.tag.startswith(
                STREAM_TAG_PREFIX
            )
            if can_expire and self._folder.is_own(version.folder):
                self._superseded.append((now, version))

    def _versions(self) -> list[_Version]:
        """Return committed versions in order. The writer caches them to avoid a full listing."""
        if not self._wrote_last():
            names = [
                marker.split("/")[0]
                for marker in self._folder.glob(f"v*/{SUCCESS_MARKER}")
            ]
            versions = [
                _parse_version(name)
                for name in names
                if _VERSION_PATTERN.fullmatch(name)
            ]
            # Deduplicate on all fields except the folder, so a write committed twice counts once.
            self._known = sorted(
                {version[:-1]: version for version in reversed(versions)}.values()
            )
        return self._known

    def _wrote_last(self) -> bool:
        if not self._known or not self._folder.is_own(self._known[-1].folder):
            return False
        return not self._folder.glob(
            f"v{self._known[-1].number + 1:010d}-*/{SUCCESS_MARKER}"
        )

    def _rows(
        self,
        live_versions: list[_Version],
        since: date | None = None,
        until: date | None = None,
    ) -> DataFrame:
        if not live_versions:
            return create_empty_df(self._spark, self._result.columns)
        paths = [self._folder / version.folder for version in live_versions]
        df = _load_versions(self._spark, paths, self._result, self._format)
        if since:
            df = df.filter(f"{DATE_COLUMN} >= date '{since}'")
        if until:
            df = df.filter(f"{DATE_COLUMN} < date '{until}'")
        if self._result.keys and len(live_versions) > 1:
            df = _get_latest_per_key(df, self._result)
        return df.selectExpr(*self._result.schema.names)


class ResultStore:
    """A directory with one table per result name. See ``ResultTable`` for the settings."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        compact_every: int | None = COMPACT_EVERY,
        keep_superseded: timedelta = SUPERSEDED_RETENTION,
    ):
        self._spark = spark
        self._root = Folder(spark, root)
        self._upkeep = compact_every, keep_superseded

    def table(self, result: Result, name: str | None = None) -> ResultTable:
        path = self._root / _validate_name(name or result.name)
        return ResultTable(self._spark, path, result, *self._upkeep)

    def read(
        self, result: Result, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        return self.table(result).read(since=since, until=until)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the names of the stored results that match a glob pattern."""
        markers = self._root.glob(f"{pattern}/v*/{SUCCESS_MARKER}")
        return sorted({marker.split("/")[0] for marker in markers})

    def scan(self, pattern: str, like: Result) -> DataFrame:
        """Read all results whose names match ``pattern``, adding the name as a ``result`` column.

        They must share the schema and key of ``like``. Unpartitioned versions are read in one scan.
        """
        live_paths = [
            self.table(like, name).live_paths() for name in self.names(pattern)
        ]
        if not live_paths:
            return create_empty_df(self._spark, f"result string, {like.columns}")
        df = _load_versions(
            self._spark, [path for paths in live_paths for path in paths], like
        )
        if like.keys and any(len(paths) > 1 for paths in live_paths):
            df = _get_latest_per_key(df, like, "_result")
        return df.selectExpr("_result as result", *like.schema.names)

    def replace_each(
        self, df: DataFrame, like: Result, even_if_empty: Iterable[str] = ()
    ) -> None:
        """Replace every result named in the ``result`` column, in a single pass over ``df``."""
        staging_dir = self._root.new_name("_staging")
        like.storable(df, "result").write.partitionBy("result").parquet(
            self._root / staging_dir
        )
        for name in even_if_empty:
            self._root.make_folder(f"{staging_dir}/result={_validate_name(name)}")
        for partition in self._root.glob(f"{staging_dir}/result=*"):
            name = partition.partition("=")[2]
            version_dir = f"{name}/{self.table(like, name).next_whole_version()}"
            self._root.make_folder(name)
            self._root.move(partition, version_dir)
            self._root.touch(f"{version_dir}/{SUCCESS_MARKER}")
        self._root.discard(staging_dir)
