"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from clicktide.operators import kpis
from clicktide.operators.codec import decode_events, parse_and_validate_messages
from clicktide.operators.graph import page_rank
from clicktide.operators.ranking import top_n_per_group
from clicktide.plans import history_kpis, ingest, traffic
from clicktide.sources.tables import read_history, read_messages
from clicktide.workspace import materialize


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    "plan, columns, shuffles",
    [
        (history_kpis.item_throughput, "item_id event_time", 2),
        (history_kpis.user_totals, "user_id", 1),
        (history_kpis.item_funnel, "item_id interaction_type", 1),
        (history_kpis.active_users_approx, "user_id event_time", 1),
        (history_kpis.revenue_per_minute, "price_usd interaction_type event_time", 1),
        (history_kpis.category_sales, "category price_usd interaction_type", 1),
        (history_kpis.event_rate, "event_time", 1),
    ],
)
def test_kpi_prunes_columns_and_partially_aggregates_before_each_shuffle(
    spark, shop_dir, explain, plan, columns, shuffles
):
    plan_text = explain(plan(spark, shop_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) == shuffles
    assert len(re.findall(r"Functions \[\d+\]: \[partial_", plan_text)) == shuffles


@pytest.mark.parametrize(
    "plan, condition",
    [
        (history_kpis.category_sales, "EqualTo(interaction_type,purchase)"),
        (traffic.last_day_timeline, "GreaterThanOrEqual(event_time"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, shop_dir, explain, plan, condition):
    assert (
        condition in re.search(r"PushedFilters: .*", explain(plan(spark, shop_dir)))[0]
    )


def test_payload_is_parsed_once_despite_downstream_filters(spark, shop_dir, explain):
    messages_df = read_messages(spark, shop_dir)
    assert (
        explain(kpis.revenue_by_window(decode_events(messages_df))).count("from_json")
        == 1
    )
    assert (
        explain(parse_and_validate_messages(messages_df).filter("fault is null")).count(
            "from_json"
        )
        == 1
    )


def test_deduplication_partially_aggregates_before_shuffle(spark, shop_dir, explain):
    plan_text = explain(ingest.deduplicate_events(spark, shop_dir))
    assert "partial_min" in plan_text and "Window" not in plan_text


def test_peak_throughput_avoids_sort_aggregate(spark, shop_dir, explain, monkeypatch):
    monkeypatch.setattr("clicktide.operators.traffic.materialize", lambda df: df)
    assert "SortAggregate" not in explain(traffic.peak_throughput(spark, shop_dir))


def test_top_n_per_group_applies_limit_before_shuffle(spark, shop_dir, explain):
    top_df = top_n_per_group(
        read_history(spark, shop_dir), ["category"], "item_id", "price_usd", 3
    )
    assert re.search(r"row_number\(\), 3, Partial", explain(top_df))


def test_page_rank_iterations_do_not_broadcast_ranks(spark, explain, monkeypatch):
    iteration_plans = []

    def record_plan_and_materialize(df):
        if "rank" in df.columns:
            iteration_plans.append(explain(df))
        return materialize(df)

    monkeypatch.setattr(
        "clicktide.operators.graph.materialize", record_plan_and_materialize
    )
    cycle_df = spark.range(4).selectExpr(
        "id as source", "(id + 1) % 4 as target", "1 as weight"
    )
    assert dict(page_rank(cycle_df).collect()) == pytest.approx(
        dict.fromkeys(range(4), 0.25)
    )
    assert iteration_plans and not any("Broadcast" in plan for plan in iteration_plans)
