"""Predicates, aggregates and sort keys shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from clicktide.schema import CLICK, PURCHASE, STAGES, VIEW


def is_stage(stage: str) -> Column:
    """Check whether the event type equals ``stage`` (case- and whitespace-sensitive)."""
    return col("interaction_type") == stage


def is_purchase() -> Column:
    """Check whether the event is a purchase."""
    return is_stage(PURCHASE)


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    condition = lit(True)
    for name in col_names:
        condition &= col(name).isNotNull()
    return condition


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def purchase_revenue() -> Column:
    """Sum the purchase prices in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(when(is_purchase(), col("price_usd"))))


def stage_counts(stages: Sequence[str] = STAGES) -> list[Column]:
    """Return one event count aggregate per stage, aliased to the stage name."""
    return [count_if(is_stage(stage)).alias(stage) for stage in stages]


def conversion_ratios(
    view_col: str = VIEW, click_col: str = CLICK, purchase_col: str = PURCHASE
) -> dict[str, Column]:
    """Compute clicks per view and purchases per click from count columns; null on a zero divisor."""
    return {
        "cr_view_click": try_divide(click_col, view_col),
        "cr_click_purchase": try_divide(purchase_col, click_col),
    }


def sketch_key(col_name: str) -> Column:
    """Hash a column to a 64-bit key for a distinct-count sketch, preserving nulls.

    Spark's sketches ignore the empty string, which is a valid ID here.
    """
    return when(col(col_name).isNotNull(), xxhash64(col_name))


def nulls_last_sort_key(*col_names: str) -> Column:
    """Build a struct that sorts by the given columns in order, with nulls last.

    Taking its ``min`` selects a group's first row using partial aggregation, whereas
    ``row_number`` would shuffle the whole group to a single task.
    """
    fields = []
    for name in col_names:
        fields += [col(name).isNull().alias(f"no_{name}"), col(name)]
    return struct(*fields)
