"""Result table definitions, including the eight KPI tables, and sink interfaces."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

# Data type for summed prices.
MONEY_TYPE = "decimal(38,2)"


@dataclass(frozen=True)
class Result:
    """A result table's name, DDL columns and keys. Keyed results are upserted, others appended.

    ``time`` names the timestamp column that a Parquet store uses to partition the table by date.
    """

    name: str
    columns: str
    keys: tuple[str, ...] = ()
    time: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def values(self) -> list[str]:
        """Names of the non-key columns."""
        return [name for name in self.schema.names if name not in self.keys]

    def with_columns(self, columns: str) -> "Result":
        """Return a copy of this result with the given DDL columns appended."""
        return replace(self, columns=f"{self.columns}, {columns}")

    def storable(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Cast ``df`` to this schema, keeping ``extra_columns``, and drop rows with a null key."""
        cast_exprs = [
            f"cast({f.name} as {f.dataType.simpleString()})" for f in self.schema
        ]
        keys_not_null = " and ".join(f"{key} is not null" for key in self.keys)
        return df.filter(keys_not_null or "true").selectExpr(
            *cast_exprs, *extra_columns
        )


class Sink(Protocol):
    """Write interface for a single result."""

    def write(self, df: DataFrame, tag: str, count: int | None = None) -> None:
        """Upsert or append ``df``. Writes are idempotent per ``tag``; empty input is a no-op.

        Pass ``count`` if the row count is already known.
        """

    def is_written(self) -> bool:
        """Return whether the result is known to have been written."""


class Target(Protocol):
    """An output destination that provides a separate sink for each result."""

    def table(self, result: Result) -> Sink: ...


@dataclass(frozen=True)
class TimestampedTarget:
    """A target that adds a ``written_at`` timestamp to every row."""

    target: Target
    clock: Callable[[], Column] = current_timestamp

    def table(self, result: Result) -> Sink:
        sink = self.target.table(result.with_columns("written_at timestamp"))
        return _TimestampedSink(sink, self.clock)


@dataclass(frozen=True)
class _TimestampedSink:
    sink: Sink
    clock: Callable[[], Column]

    def write(self, df: DataFrame, tag: str, count: int | None = None) -> None:
        self.sink.write(df.withColumn("written_at", self.clock()), tag, count)

    def is_written(self) -> bool:
        return self.sink.is_written()


def _make_time_series_result(name: str, value_ddl: str) -> Result:
    return Result(
        name, f"window_start timestamp, {value_ddl}", ("window_start",), "window_start"
    )


ITEM = Result(
    "item",
    "item_id string, max_per_sec bigint, min_per_sec bigint, total_interactions bigint",
    ("item_id",),
)
USER = Result("user", "user_id string, total_interactions bigint", ("user_id",))
AVERAGE = Result("avg", "doc_id string, avg_interactions_per_user double", ("doc_id",))
FUNNEL = Result(
    "funnel",
    "item_id string, view bigint, click bigint, add_to_cart bigint, purchase bigint, "
    "cr_view_click double, cr_click_purchase double",
    ("item_id",),
)
ACTIVE_USERS = _make_time_series_result("active_users", "active_users bigint")
REVENUE = _make_time_series_result("revenue", f"sum_price_usd {MONEY_TYPE}")
CATEGORY = Result(
    "category",
    f"category string, total_units bigint, total_revenue {MONEY_TYPE}",
    ("category",),
)
EVENT_RATE = _make_time_series_result("rps", "rps bigint")

KPI_RESULTS = (ITEM, USER, AVERAGE, FUNNEL, ACTIVE_USERS, REVENUE, CATEGORY, EVENT_RATE)
