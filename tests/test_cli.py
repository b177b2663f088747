"""Tests for the command-line interface."""

from datetime import timedelta

import pytest

from clicktide import cli
from clicktide.plans.index import discover_plans
from clicktide.sinks.results import KPI_RESULTS, USER
from clicktide.sinks.store import ResultStore
from tests.comparing import assert_rows_equal
from tests.made_up import GOLDEN_EVENTS, message, write_tables

USER_TOTALS = [("u1", 6), ("u2", 2), ("u3", 3), ("u4", 1)]


@pytest.fixture
def run(spark, few_partitions, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def tables(tmp_path):
    messages = [message(row, offset) for offset, row in enumerate(GOLDEN_EVENTS)]
    return write_tables(tmp_path / "tables", GOLDEN_EVENTS, messages)


def parse_service_settings(env, *flags):
    args = cli.build_parser(env).parse_args(["serve", "--checkpoint-root=c", *flags])
    return cli.build_service_settings(args)


def test_default_service_settings():
    settings = parse_service_settings({"KAFKA_TOPIC": ""})
    assert (settings.source, settings.topic) == (
        "kafka://localhost:9092",
        "rt_interactions",
    )
    assert (settings.target, settings.start) == ("http://localhost:9200", "latest")
    assert (settings.kpis.results, settings.kpis.lateness) == (
        KPI_RESULTS,
        timedelta(seconds=60),
    )


def test_flags_override_environment_variables():
    env = {"KAFKA_BROKER": "b:1", "KAFKA_TOPIC": "t", "ELASTICSEARCH_HOST": "search:9"}
    settings = parse_service_settings(env, "--topic=flag", "--revenue-window=0.5")
    assert (settings.source, settings.topic) == ("kafka://b:1", "flag")
    assert settings.target == "http://search:9"
    assert settings.kpis.revenue_window == timedelta(milliseconds=500)


def test_blank_topic_exits_with_status_1_before_spark_starts(monkeypatch, capsys):
    monkeypatch.setenv("KAFKA_TOPIC", "  ")
    monkeypatch.delattr(cli, "build_session")
    assert cli.main(["serve", "--checkpoint-root", "unused"]) == 1
    assert "topic name is blank" in capsys.readouterr().err


def test_packages_and_conf_are_passed_to_spark_session(
    spark, tables, tmp_path, monkeypatch
):
    captured_conf = {}
    monkeypatch.setattr(
        cli, "build_session", lambda settings: captured_conf.update(settings) or spark
    )
    flags = ["--packages=a:b:1,c:d:2", "--conf", "spark.master=yarn"]
    assert cli.main([*flags, "publish", tables, "--to", str(tmp_path / "lines")]) == 0
    assert captured_conf == {
        "spark.jars.packages": "a:b:1,c:d:2",
        "spark.master": "yarn",
    }


def test_serve(spark, run, tables, tmp_path):
    source_args = [
        "--source",
        tables,
        "--topic=topic_messages",
        "--start=earliest",
        "--once",
    ]
    output_args = [
        "--target",
        tmp_path / "results",
        "--checkpoint-root",
        tmp_path / "checkpoints",
    ]
    assert run("serve", *source_args, *output_args, "--kpis", "user") == 0
    assert_rows_equal(
        ResultStore(spark, str(tmp_path / "results")).read(USER), USER_TOTALS
    )


def test_backfill_then_dashboard(run, tables, tmp_path, capsys):
    assert run("backfill", tables, tmp_path / "results") == 0
    assert (
        run(
            "dashboard",
            tmp_path / "results",
            tmp_path / "out",
            "--now=2024-01-01T01:00",
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert all(
        panel in stdout
        for panel in ("engagement", "peak", "categories", "active_users")
    )


def test_publish(spark, run, tables, tmp_path):
    assert run("publish", tables, "--to", tmp_path / "lines") == 0
    assert spark.read.json(str(tmp_path / "lines")).count() == len(GOLDEN_EVENTS)


def test_run_plan(spark, run, tables, tmp_path, capsys):
    assert run("run", "user_totals", tables, "--output", tmp_path / "report") == 0
    assert_rows_equal(spark.read.parquet(str(tmp_path / "report")), USER_TOTALS)
    assert run("run", "user_totals", tables, "--work-dir", tmp_path) == 1
    assert "user_totals takes no work_dir" in capsys.readouterr().err


def test_list_describes_every_plan(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_plans()
    )
