"""Evaluate the models on the last week of history, which is held out from training."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from clicktide.functions.time import timestamp_literal
from clicktide.models.forecast import forecast_week
from clicktide.models.holdout import before, last_week_start
from clicktide.models.recommendations import recommend_items
from clicktide.operators.ranking import top_n_per_group
from clicktide.plans import learning, sql
from clicktide.schema import STAGES
from clicktide.sources.tables import read_history
from tests.comparing import (
    assert_rows_equal,
    connect_duckdb,
    sort_rows,
    collect_sorted_rows,
)
from tests.made_up import at, event, create_dataframe, write_tables
from tests.sessions import settings

CUTOFF_CTE = f"""
WITH {sql.HISTORY},
cut AS (SELECT {sql.floor_to(sql.DAY, "max(arrived)")} - 6 * {sql.DAY} AS cutoff FROM e),
timed AS (FROM e, cut WHERE t IS NOT NULL)"""


def query_expected_rows(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return sort_rows(connection.sql(f"{CUTOFF_CTE} {query}").fetchall())


def test_purchase_propensity(spark, data_dir, shop_dir):
    rows = collect_sorted_rows(learning.purchase_propensity(spark, data_dir))
    assert [row[:2] for row in rows] == query_expected_rows(
        data_dir,
        """SELECT session_id, count_if(interaction_type = 'purchase') > 0 FROM timed
           WHERE session_id IS NOT NULL GROUP BY session_id, cutoff
           HAVING min(t) FILTER (interaction_type = 'view') >= cutoff""",
    )
    assert all(0 <= row[2] <= 1 for row in rows)
    if data_dir == shop_dir:
        scored_pdf = pd.DataFrame(rows, columns=["session_id", "purchased", "score"])
        num_positives = scored_pdf.purchased.sum()
        num_negatives = (~scored_pdf.purchased).sum()
        mean_rank = scored_pdf.score.rank()[scored_pdf.purchased].mean()
        roc_auc = (mean_rank - (num_positives + 1) / 2) / num_negatives
        assert roc_auc >= 0.62
        assert 1 / 1.5 <= scored_pdf.score.mean() / scored_pdf.purchased.mean() <= 1.5


def test_propensity_score_has_no_leakage_after_first_view(spark, tmp_path):
    holdout_time = 20 * 86400
    history = [event(i, user=f"u{i % 2}", session=f"s{i}") for i in range(40)]
    history += [event(99, "purchase", "u0", session=f"s{i}") for i in range(0, 30, 2)]
    history += [
        event(holdout_time, user="u0", session=name) for name in ("buys", "leaves")
    ]
    history += [event(holdout_time + 1, "purchase", "u0", session="buys")]
    history += [
        event(holdout_time, user="unseen", item="unseen", session="new", category=None)
    ]
    scored_df = learning.purchase_propensity(spark, write_tables(tmp_path, history))
    scores = {session: score for session, _, score in collect_sorted_rows(scored_df)}
    assert scores["buys"] == scores["leaves"]
    assert 0 <= scores["new"] <= 1


def test_item_recommendations(spark, data_dir, shop_dir):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for user, item, is_train in query_expected_rows(
        data_dir, "SELECT user_id, item_id, t < cutoff FROM timed"
    ):
        if user is not None and item is not None:
            (train_items if is_train else holdout_items)[user].add(item)
    known_items = set().union(*train_items.values())
    recs_by_user = defaultdict(list)
    for user, *rec in sorted(
        collect_sorted_rows(learning.item_recommendations(spark, data_dir))
    ):
        recs_by_user[user].append(rec)

    assert recs_by_user.keys() <= train_items.keys()
    hits, all_recommended = [], set()
    for user, seen_items in train_items.items():
        ranks, recommended, scores = (
            [rec[n] for rec in recs_by_user[user]] for n in range(3)
        )
        assert ranks == list(range(1, min(10, len(known_items - seen_items)) + 1))
        assert len(set(recommended) & (known_items - seen_items)) == len(recommended)
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
        all_recommended.update(recommended)
        if holdout_items[user] & (known_items - seen_items):
            hits.append(bool(holdout_items[user] & set(recommended)))
    if data_dir == shop_dir:
        assert np.mean(hits) >= 0.3
        assert len(all_recommended) >= 100


def test_candidate_pruning_preserves_top_scores(spark, shop_dir):
    events_df = read_history(spark, shop_dir).where("batch_no = 0")
    all_scored_df = recommend_items(
        events_df, n=events_df.select("item_id").distinct().count()
    )
    expected_df = all_scored_df.where("rank <= 3").drop("item_id")
    assert_rows_equal(
        recommend_items(events_df, n=3).drop("item_id"),
        collect_sorted_rows(expected_df),
    )


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_candidate_count_per_task_is_bounded(spark, monkeypatch, broadcast_threshold):
    events = [event(n, user=f"u{n // 3}", item=f"i{n}") for n in range(1200)]
    events += [event(3600 * n, user="robot", item=f"i{n}") for n in range(1, 1200, 3)]
    partition_sizes = []

    def record_sizes_and_rank(scored_df, *args):
        partition_sizes.extend(
            row[1] for row in scored_df.groupBy(spark_partition_id()).count().collect()
        )
        return top_n_per_group(scored_df, *args)

    monkeypatch.setattr("clicktide.operators.skew._ROWS_PER_TASK", 300, raising=False)
    monkeypatch.setattr(
        "clicktide.models.recommendations.top_n_per_group", record_sizes_and_rank
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        recommendations = sorted(
            collect_sorted_rows(recommend_items(create_dataframe(spark, events)))
        )

    assert max(partition_sizes) <= 450
    assert len(recommendations) == 401 * 10
    # User "robot" has 400 of the category's 1,600 views, and all its unseen items tie on score.
    expected_score = pytest.approx((400 + 10) / 1600)
    unseen_items = sorted(f"i{n}" for n in range(1200) if n % 3 != 1)
    assert recommendations[:10] == [
        ("robot", n + 1, unseen_items[n], expected_score) for n in range(10)
    ]


def test_user_segments(spark, data_dir, shop_dir):
    users_pdf = learning.user_segments(spark, data_dir).toPandas()
    counts = query_expected_rows(
        data_dir, f"SELECT user_id, {sql.FUNNEL_COLUMNS} FROM e GROUP BY user_id"
    )
    assert sort_rows(users_pdf.drop(columns="segment").itertuples(index=False)) == [
        row[:5] for row in counts if row[0] is not None
    ]
    assert users_pdf.segment.between(0, 4).all()
    assert (users_pdf.groupby(list(STAGES)).segment.nunique() == 1).all()
    if data_dir == shop_dir:
        features = np.log1p(users_pdf[list(STAGES)])
        centroids = features.groupby(users_pdf.segment).mean().to_numpy()
        sq_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[
            np.arange(len(users_pdf)), users_pdf.segment
        ]
        assert len(centroids) == 5
        assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.95
        assert (
            assigned_sq_distances.sum()
            <= 0.25 * ((features - features.mean()) ** 2).to_numpy().sum()
        )


def test_fewer_distinct_feature_vectors_than_segments(spark, tmp_path):
    data_dir = write_tables(tmp_path, [event(user="a"), event(user="b")])
    assert_rows_equal(
        learning.user_segments(spark, data_dir),
        [(user, 1, 0, 0, 0, 0) for user in "ab"],
    )


def test_traffic_forecast(spark, data_dir, shop_dir):
    hour_expr = f"({sql.floor_to(sql.HOUR)} - cutoff) // {sql.HOUR}"
    counts = dict(
        query_expected_rows(
            data_dir, f"SELECT {hour_expr}, count(*) FROM timed GROUP BY 1"
        )
    )
    forecast_pdf = (
        learning.traffic_forecast(spark, data_dir).orderBy("hour_start").toPandas()
    )
    assert list(forecast_pdf.events) == [
        counts.get(hour, 0) for hour in range(168 if counts else 0)
    ]
    assert (forecast_pdf.forecast >= 0).all() and np.isfinite(
        list(forecast_pdf.forecast)
    ).all()
    if data_dir == shop_dir:
        baseline = np.mean([counts.get(hour, 0) for hour in range(-504, 0)])
        baseline_mae = (forecast_pdf.events - baseline).abs().mean()
        assert (
            forecast_pdf.forecast - forecast_pdf.events
        ).abs().mean() <= 0.85 * baseline_mae


def test_forecast_has_no_leakage_from_holdout_week(spark, shop_dir):
    history_df = read_history(spark, shop_dir)
    cutoff = last_week_start(history_df)
    train_df = before(history_df, cutoff).where(
        col("event_time") >= timestamp_literal(cutoff - timedelta(21))
    )
    expected_df = forecast_week(train_df, cutoff).drop("events")
    assert_rows_equal(
        forecast_week(history_df, cutoff).drop("events"),
        collect_sorted_rows(expected_df),
    )


@pytest.mark.parametrize(
    "last_arrival, days", [(86400 * 9 - 0.000001, 2), (86400 * 9, 3)]
)
def test_holdout_week_starts_at_midnight_utc(spark, tmp_path, last_arrival, days):
    history_df = read_history(spark, write_tables(tmp_path, [event(last_arrival)]))
    assert last_week_start(history_df) == at(86400 * days)
