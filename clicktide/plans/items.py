"""Reports on items and categories."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import browsing, catalog, co_choice, popularity, sales
from clicktide.operators.frames import cast_decimals_to_double
from clicktide.plans import sql
from clicktide.sources.tables import read_catalog, read_history


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by event count plus an Other bucket, with their traffic shares."""
    return popularity.item_popularity(read_history(spark, data_dir))


ITEM_POPULARITY_SQL = f"""
WITH counts AS (SELECT item_id, count(*) AS events FROM interactions GROUP BY item_id)
SELECT * REPLACE (events::BIGINT AS events), events / sum(events) OVER () AS share
FROM {sql.top_n_with_other("counts", "item_id", "events", 10, "sum")}"""


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue and buyers by category and day, with subtotals and a grand total."""
    return cast_decimals_to_double(sales.sales_rollup(read_history(spark, data_dir)))


CATEGORY_SALES_ROLLUP_SQL = f"""
WITH {sql.HISTORY}
SELECT ['category_day', 'category', 'day', 'all'][1 + grouping(category, event_date)] AS level,
       category, event_date, count(*) AS total_units, sum(price_usd)::DOUBLE AS total_revenue,
       count(DISTINCT user_id) AS buyers
FROM (SELECT *, {sql.date_of()} AS event_date FROM e WHERE interaction_type = 'purchase')
GROUP BY CUBE (category, event_date) HAVING count(*) > 0"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by revenue and compute their cumulative share for Pareto analysis."""
    return cast_decimals_to_double(
        popularity.revenue_concentration(read_history(spark, data_dir))
    )


REVENUE_CONCENTRATION_SQL = """
WITH items AS (
    SELECT item_id, count(*) AS total_units, coalesce(sum(price_usd), 0) AS revenue
    FROM interactions WHERE interaction_type = 'purchase' AND item_id IS NOT NULL GROUP BY item_id
)
SELECT item_id, total_units, revenue::DOUBLE AS total_revenue, row_number() OVER best AS rank,
       sum(revenue) OVER best / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM items WINDOW best AS (ORDER BY revenue DESC, item_id)"""


def popularity_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to item popularity in each category to measure its skew."""
    history = read_history(spark, data_dir)
    items = read_catalog(spark, data_dir)
    return popularity.popularity_curves(history, items)


POPULARITY_CURVE_FIT_SQL = """
WITH points AS (
    SELECT c.category, ln(count(*)) AS y,
           ln(row_number() OVER (PARTITION BY c.category ORDER BY count(*) DESC)) AS x
    FROM interactions JOIN item_catalog c USING (item_id)
    WHERE c.category IS NOT NULL GROUP BY c.category, item_id
)
SELECT category, count(*) AS items, if(min(y) = max(y), 0, -regr_slope(y, x)) AS exponent,
       regr_intercept(y, x) AS intercept, if(min(y) = max(y), NULL, regr_r2(y, x)) AS r_squared
FROM points GROUP BY category HAVING items >= 2"""


def conversion_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel conversion rates by price band within each catalog category."""
    history = read_history(spark, data_dir)
    items = read_catalog(spark, data_dir)
    return cast_decimals_to_double(catalog.conversion_by_price_band(history, items))


CONVERSION_BY_PRICE_BAND_SQL = f"""
WITH banded AS (
    SELECT *, 1 + 4 * (rank() OVER (PARTITION BY category ORDER BY price_usd) - 1)
                    // count(*) OVER (PARTITION BY category) AS band
    FROM item_catalog WHERE category IS NOT NULL AND price_usd IS NOT NULL
)
SELECT * EXCLUDE (add_to_cart) FROM (
    SELECT b.category, band::INTEGER AS band, count(DISTINCT item_id) AS items,
           min(b.price_usd)::DOUBLE AS min_price, max(b.price_usd)::DOUBLE AS max_price,
           {sql.FUNNEL_COLUMNS}
    FROM banded b LEFT JOIN interactions USING (item_id) GROUP BY b.category, band
)"""


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag items with no catalog entry, no events, or a category or price mismatch."""
    return catalog.audit_catalog(
        read_history(spark, data_dir), read_catalog(spark, data_dir)
    )


CATALOG_AUDIT_SQL = """
WITH items AS (
    SELECT item_id, count(c.item_id) > 0 AS listed, count(i.item_id) AS events,
           count(*) FILTER (i.category <> c.category) AS category_mismatches,
           count(*) FILTER (i.price_usd <> c.price_usd) AS price_mismatches
    FROM interactions i FULL JOIN item_catalog c USING (item_id)
    WHERE item_id IS NOT NULL GROUP BY item_id
)
SELECT item_id,
       CASE WHEN NOT listed THEN 'unlisted' WHEN events = 0 THEN 'unseen'
            WHEN category_mismatches + price_mismatches > 0 THEN 'mismatch' ELSE 'ok' END AS status,
       events, category_mismatches, price_mismatches
FROM items"""


def items_chosen_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top five co-occurring items across users' cart adds and purchases."""
    return co_choice.top_co_occurring_items(read_history(spark, data_dir))


ITEMS_CHOSEN_TOGETHER_SQL = """
WITH choices AS (
    SELECT user_id, item_id, count(*) OVER (PARTITION BY item_id) AS users FROM interactions
    WHERE interaction_type IN ('add_to_cart', 'purchase')
      AND user_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY user_id, item_id
)
SELECT a.item_id,
       row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id)::INT AS rank,
       b.item_id AS other_item_id, count(*) AS shared_users,
       count(*) * (SELECT count(DISTINCT user_id) FROM choices) / (a.users * b.users) AS lift
FROM choices a JOIN choices b ON a.user_id = b.user_id AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id, a.users, b.users HAVING count(*) >= 2 QUALIFY rank <= 5"""


def item_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of item-to-item browsing transitions."""
    return browsing.item_page_rank(read_history(spark, data_dir))


def item_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items connected by frequent browsing transitions."""
    return browsing.cluster_items(read_history(spark, data_dir))


ITEM_FAMILIES_SQL = f"""
WITH RECURSIVE {sql.HISTORY}, views AS (
    SELECT DISTINCT user_id, t, item_id FROM e
    WHERE interaction_type = 'view'
      AND user_id IS NOT NULL AND t IS NOT NULL AND item_id IS NOT NULL
), moves AS (
    SELECT lag(item_id) OVER timeline AS a, item_id AS b FROM views
    WINDOW timeline AS (PARTITION BY user_id ORDER BY t, item_id)
    QUALIFY a <> b AND t - lag(t) OVER timeline <= {30 * sql.MINUTE}
), pairs AS (
    SELECT a, b, count(*) AS n, sum(count(*)) OVER (PARTITION BY a) AS of_a,
           sum(count(*)) OVER (PARTITION BY b) AS of_b
    FROM (SELECT a, b FROM moves UNION ALL SELECT b, a FROM moves) GROUP BY a, b
), relatives(item_id, relative) AS (
    SELECT a, a FROM pairs
    UNION
    SELECT item_id, b FROM relatives JOIN pairs ON a = relative
    WHERE n >= 2 AND 20 * n >= greatest(of_a, of_b)
)
SELECT item_id, min(relative) AS family_id, count(*) AS family_size
FROM relatives GROUP BY item_id"""
