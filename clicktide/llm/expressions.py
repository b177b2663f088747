"""Column expressions for words, lines and spans. Each runs in time linear in its input."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start:int,end:int>>"


def quoted_col(name: str) -> Column:
    """Return the column ``name``, quoted so that it may contain dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def words(text: Column) -> Column:
    """Return ``WORD_PATTERN`` matches. Splitting on one character avoids a regex match per word."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def lines(text: Column) -> Column:
    return split(text, "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(F.array(value), body)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so that the optimizer cannot inline it into downstream expressions."""
    return explode(F.array(value))


def indices(start: int, stop: Column) -> Column:
    """Return an array of the integers from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return when(stop > start, sequence(lit(start), stop - 1)).otherwise(F.array())


def empty_if_null(array: Column) -> Column:
    return coalesce(array, F.array())


def union_of_spans(start: Column, end: Column) -> Column:
    """Aggregate half-open spans into a sorted ``SPANS_TYPE``, merging overlapping or adjacent ones.

    With starts and ends sorted separately, a gap occurs wherever a start exceeds the previous end.
    """

    def merge_spans(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: (i == 0) | (pos > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: coalesce(get(starts, i + 1) > pos, lit(True))
        )
        return arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    starts = sort_array(collect_list(start))
    ends = sort_array(collect_list(end))
    return let(struct(starts.alias("starts"), ends.alias("ends")), merge_spans)


def total_span_length(spans: Column) -> Column:
    """Sum the span lengths in a ``SPANS_TYPE`` array, returning 0 for null."""
    zero = lit(0).cast("long")
    return aggregate(
        empty_if_null(spans), zero, lambda acc, span: acc + span["end"] - span["start"]
    )
