"""Shared SQL fragments for the plans' DuckDB queries.

Times are handled as epoch microseconds and returned as timezone-naive UTC timestamps.
"""

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_to(duration: int | str, time_expr: str = "t") -> str:
    """Return SQL for the start of the epoch-aligned window containing ``time_expr``."""
    return f"({time_expr} - (({time_expr} % {duration}) + {duration}) % {duration})"


def date_of(time_expr: str = "t") -> str:
    """Return SQL for the UTC date of ``time_expr``."""
    return f"make_timestamp({time_expr})::DATE"


def monday_of(time_expr: str = "t") -> str:
    """Return SQL for the start date (Monday) of the UTC week containing ``time_expr``."""
    return f"date_trunc('week', make_timestamp({time_expr}))::DATE"


# HISTORY and TOPIC define the events CTE ``e``, with event time ``t`` and arrival time ``arrived``.
HISTORY = """
e AS (SELECT *, epoch_us(event_time) AS t, epoch_us(arrived_at) AS arrived FROM interactions)"""

_TEXT_FIELDS = ", ".join(
    f"if(json_type(j, '{name}') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), j ->> '{name}', NULL) {name}"
    for name in (
        "event_id",
        "session_id",
        "user_id",
        "item_id",
        "category",
        "interaction_type",
    )
)
_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)"

TOPIC = f"""
texts AS (SELECT *, try(decode(payload)) AS text FROM topic_messages),
objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS j
    FROM texts
),
e AS (
    SELECT partition_no, msg_offset, epoch_us(arrived_at) AS arrived, payload, j, {_TEXT_FIELDS},
           TRY_CAST(j ->> 'price_usd' AS DECIMAL(28, 2)) AS price_usd,
           CASE WHEN regexp_full_match(j ->> 'timestamp', '{_ISO_TIMESTAMP_PATTERN}')
                THEN epoch_us(TRY_CAST(j ->> 'timestamp' AS TIMESTAMPTZ)) END AS t
    FROM objects
)"""

FUNNEL_COLUMNS = """
    count(*) FILTER (interaction_type = 'view') AS "view",
    count(*) FILTER (interaction_type = 'click') AS click,
    count(*) FILTER (interaction_type = 'add_to_cart') AS add_to_cart,
    count(*) FILTER (interaction_type = 'purchase') AS purchase,
    click / nullif("view", 0) AS cr_view_click,
    purchase / nullif(click, 0) AS cr_click_purchase"""

PURCHASE_REVENUE = "coalesce(sum(price_usd) FILTER (interaction_type = 'purchase'), 0)"

# CTEs for the eight KPIs over ``e``, including null keys.
KPIS = f"""
item_seconds AS (
    SELECT item_id, {floor_to(SECOND)} AS w, count(*) AS n FROM e WHERE t IS NOT NULL GROUP BY ALL
),
item_kpi AS (
    SELECT item_id, max(n) AS max_per_sec, min(n) AS min_per_sec,
           sum(n)::BIGINT AS total_interactions
    FROM item_seconds GROUP BY item_id
),
user_kpi AS (SELECT user_id, count(*) AS total_interactions FROM e GROUP BY user_id),
avg_kpi AS (
    SELECT 'global' AS doc_id, avg(total_interactions) AS avg_interactions_per_user FROM user_kpi
),
funnel_kpi AS (SELECT item_id, {FUNNEL_COLUMNS} FROM e GROUP BY item_id),
active_users_kpi AS (
    SELECT make_timestamp({floor_to(5 * MINUTE)}) AS window_start,
           count(DISTINCT user_id) AS active_users
    FROM e WHERE t IS NOT NULL GROUP BY ALL
),
revenue_kpi AS (
    SELECT make_timestamp({floor_to(MINUTE)}) AS window_start,
           sum(price_usd)::DOUBLE AS sum_price_usd
    FROM e WHERE t IS NOT NULL AND interaction_type = 'purchase' GROUP BY ALL
),
category_kpi AS (
    SELECT category, count(*) AS total_units, sum(price_usd)::DOUBLE AS total_revenue
    FROM e WHERE interaction_type = 'purchase' GROUP BY category
),
rps_kpi AS (
    SELECT make_timestamp({floor_to(SECOND)}) AS window_start, count(*) AS rps
    FROM e WHERE t IS NOT NULL GROUP BY ALL
)"""


def with_watermark(relation: str = "e") -> str:
    """Return a subquery that adds a ``watermark`` column to ``relation``.

    The watermark is derived from the event times in ``relation``, across all batches of ``e``.
    """
    return f"""(
    SELECT * FROM {relation} JOIN (
        SELECT batch_no, max(newest) OVER (
            ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
        ) - {60 * SECOND} AS watermark
        FROM (SELECT DISTINCT batch_no FROM e)
        LEFT JOIN (SELECT batch_no, max(t) AS newest FROM {relation} GROUP BY ALL) USING (batch_no)
    ) USING (batch_no))"""


def is_late(duration: int) -> str:
    """Return a predicate for ``with_watermark`` rows whose window the watermark has closed."""
    return f"coalesce({floor_to(duration)} + {duration} <= watermark, false)"


def on_time_rows(duration: int, relation: str = "e") -> str:
    """Return a subquery that drops late and null-timestamp rows and adds the window start ``w``."""
    return f"""(
    SELECT *, {floor_to(duration)} AS w FROM {with_watermark(relation)}
    WHERE t IS NOT NULL AND NOT {is_late(duration)})"""


def top_n_with_other(
    relation: str, key: str, metric: str, n: int, agg_func: str
) -> str:
    """Return a subquery of the top ``n`` rows by ``metric``, aggregating the rest into Other.

    ``relation`` must have one row per ``key``.
    """
    return f"""(
    SELECT least(place, {n + 1})::INTEGER AS rank, if(place > {n}, 'Other', {key}) AS {key},
           place > {n} AS is_other, {agg_func}({metric}) AS {metric}
    FROM (SELECT *, row_number() OVER (ORDER BY {metric} DESC, {key}) AS place
          FROM {relation} WHERE {key} IS NOT NULL)
    GROUP BY 1, 2, 3)"""
