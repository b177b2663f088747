"""Incremental updates to user totals, with one scheduled run per batch."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from clicktide.functions.measures import zero_if_null
from clicktide.functions.time import timestamp_literal
from clicktide.operators.kpis import user_totals
from clicktide.sinks.results import USER
from clicktide.sinks.store import ResultTable

USER_TOTALS_WITH_AUDIT = USER.with_columns("writes bigint, written_at timestamp")


def upsert_user_totals(
    events: DataFrame,
    batch_no: int,
    users_table: ResultTable,
    written_at: datetime | None = None,
) -> None:
    """Add a batch of events to the stored totals, unless ``batch_no`` was already applied.

    Only users in the batch are upserted. Their ``written_at`` defaults to the current timestamp.
    """
    tag = f"delivery.{batch_no}"
    if users_table.has(tag):
        return
    increments_df = user_totals(events).withColumnRenamed("total_interactions", "added")
    totals_df = increments_df.join(
        users_table.read_for(increments_df, ["user_id"]), "user_id", "left"
    ).select(
        "user_id",
        (zero_if_null("total_interactions") + col("added")).alias("total_interactions"),
        (zero_if_null("writes") + 1).alias("writes"),
        (timestamp_literal(written_at) if written_at else current_timestamp()).alias(
            "written_at"
        ),
    )
    users_table.write(totals_df, tag)
