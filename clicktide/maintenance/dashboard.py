"""Refresh the dashboard from stored results."""

from datetime import datetime, timedelta, timezone

from clicktide.functions.time import DAY
from clicktide.operators.dashboard import all_panels
from clicktide.sinks.results import ACTIVE_USERS, AVERAGE, CATEGORY, ITEM, Result
from clicktide.sinks.search_index import SearchIndices
from clicktide.sinks.store import ResultStore, ResultTable

DASHBOARD_INPUTS = (AVERAGE, ITEM, CATEGORY, ACTIVE_USERS)

PANELS = Result(
    "panels",
    "panel string, position bigint, label string, amount double, share double",
    ("panel", "position"),
)


def refresh_dashboard(
    store: ResultStore | SearchIndices,
    panels_table: ResultTable,
    now: datetime,
    lookback: timedelta = DAY,
) -> None:
    """Recompute and overwrite ``panels_table``. Item panels cover all results matching ``item*``."""
    throughput = store.scan(f"{ITEM.name}*", like=ITEM)
    average = store.read(AVERAGE)
    sales = store.read(CATEGORY)
    since, until = (
        ts.astimezone(timezone.utc).date() for ts in (now - lookback, now + DAY)
    )
    active_users = store.read(ACTIVE_USERS, since, until)
    panels_table.replace(
        all_panels(average, throughput, sales, active_users, now, lookback)
    )
