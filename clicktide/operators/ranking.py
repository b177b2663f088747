"""Top-N rankings. Ties are always broken by key, in ascending byte order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    try_divide,
    when,
)

OTHER = "Other"


def top_n(
    df: DataFrame,
    key: str,
    metric: str,
    n: int,
    agg_func: Callable[[str], Column] = F.sum,
    other: bool = True,
    share: bool = False,
) -> DataFrame:
    """Return the top ``n`` non-null keys by ``agg_func(metric)``, ranked from 1.

    ``agg_func`` is ``sum``, ``max`` or ``min``. If ``other`` is set, any remaining keys are
    aggregated the same way into a final row; ``is_other`` distinguishes it from a real key named
    "Other". If ``share`` is set, each row also gets its fraction of the total over the returned
    rows, or null if that total is 0.
    """
    if n < 1:
        raise ValueError(f"a leaderboard needs at least one place, not {n}")
    totals = (
        df.filter(col(key).isNotNull()).groupBy(key).agg(agg_func(metric).alias(metric))
    )
    order_by = [col(metric).desc(), col(key)]
    # Each task keeps only its top n rows, so the window and the broadcast see at most n.
    top_rows = totals.orderBy(*order_by).limit(n)
    ranked = top_rows.withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    if other:
        ranked = (
            totals.join(broadcast(ranked.select(key, "rank")), key, "left")
            .groupBy(
                coalesce("rank", lit(n + 1)).alias("rank"),
                _key_or_other(key).alias(key),
            )
            .agg(agg_func(metric).alias(metric))
        )
    ranked = ranked.select("rank", key, (col("rank") > n).alias("is_other"), metric)
    if share:
        total = F.sum(metric).over(Window.partitionBy())
        ranked = ranked.withColumn(
            "share", try_divide(col(metric).cast("double"), total)
        )
    return ranked


def _key_or_other(key: str) -> Column:
    return when(col("rank").isNotNull(), col(key)).otherwise(OTHER)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], key: str, metric: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows by ``metric`` in each group, with their ``rank``.

    Spark also applies the rank filter before the shuffle, so each task shuffles at most ``n`` rows
    per group, even for a skewed group.
    """
    window = Window.partitionBy(*group_cols).orderBy(col(metric).desc(), key)
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= n)
