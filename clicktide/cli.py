"""CLI to run the service, publish events, refresh the dashboard, or run a plan by name."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.time import DAY
from clicktide.maintenance.backfill import backfill
from clicktide.maintenance.dashboard import PANELS, refresh_dashboard
from clicktide.plans.index import discover_plans
from clicktide.session import build_session
from clicktide.sinks.publish import publish_to_folder, publish_to_topic
from clicktide.sinks.results import KPI_RESULTS
from clicktide.sinks.search_index import DEFAULT_NODES
from clicktide.sinks.store import SUPERSEDED_RETENTION, ResultStore
from clicktide.sinks.targets import open_store
from clicktide.sources.tables import read_history
from clicktide.sources.topics import (
    DEFAULT_BROKERS,
    DEFAULT_TOPIC,
    EARLIEST,
    KAFKA_SCHEME,
    LATEST,
    open_topic,
)
from clicktide.streaming.kpis import BATCH, CUMULATIVE, KpiSettings
from clicktide.streaming.progress import progress_log
from clicktide.streaming.service import ServiceSettings, run_service, seed_service

_RESULTS = {result.name: result for result in KPI_RESULTS}
_DURATIONS = {
    "lateness": "how far behind the latest event windows close",
    "max_clock_lead": "keep events out of windows if dated further than this after their arrival",
    "item_window": "width of the windows of item throughput",
    "active_users_window": "width of the windows of active users",
    "revenue_window": "width of the windows of revenue",
    "event_rate_window": "width of the windows of the event rate",
}


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser(environment: Mapping[str, str]) -> argparse.ArgumentParser:
    """Build the argument parser, with connection and partition defaults from ``environment``."""
    broker = KAFKA_SCHEME + environment.get("KAFKA_BROKER", DEFAULT_BROKERS)
    topic = environment.get("KAFKA_TOPIC") or DEFAULT_TOPIC
    search_url = environment.get("ELASTICSEARCH_HOST", DEFAULT_NODES)
    search_url = search_url if "://" in search_url else f"http://{search_url}"
    kv_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    duration_kwargs = {"type": _parse_seconds, "metavar": "SECONDS"}

    parser = argparse.ArgumentParser(prog="clicktide", description=__doc__)
    partitions = environment.get("SPARK_PARTITIONS")
    parser.add_argument(
        "--partitions", type=int, default=partitions, help="of each shuffle"
    )
    parser.add_argument(
        "--packages", help="comma-separated Maven coordinates of the connectors"
    )
    parser.add_argument(
        "--conf", help="any Spark setting, such as spark.master=yarn", **kv_kwargs
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    serve = add_command("serve", _serve)
    serve.add_argument(
        "--checkpoint-root", required=True, help="durable folder to resume from"
    )
    serve.add_argument(
        "--source", default=broker, help="kafka://host:port or a folder of tables"
    )
    serve.add_argument("--topic", default=topic)
    serve.add_argument(
        "--target", default=search_url, help="http(s):// search cluster or a folder"
    )
    serve.add_argument(
        "--start", choices=(LATEST, EARLIEST), default=LATEST, help="of a first run"
    )
    serve.add_argument(
        "--interval", default=timedelta(0), help="between batches", **duration_kwargs
    )
    serve.add_argument(
        "--once", action="store_true", help="work off the backlog and finish"
    )
    serve.add_argument(
        "--no-catch-up", action="store_true", help="close windows in a backlog too"
    )
    serve.add_argument(
        "--seed-from", metavar="DATA_DIR", help="carry on from the event history"
    )
    serve.add_argument("--kpis", nargs="+", choices=_RESULTS, default=list(_RESULTS))
    serve.add_argument("--scope", choices=(CUMULATIVE, BATCH), default=CUMULATIVE)
    for name, help_text in _DURATIONS.items():
        flag = "--" + name.replace("_", "-")
        serve.add_argument(
            flag, default=getattr(KpiSettings, name), help=help_text, **duration_kwargs
        )
    serve.add_argument("--landing", help="folder that also gets every decoded event")
    serve.add_argument(
        "--deduplicate-within", help="drop redelivered events", **duration_kwargs
    )
    serve.add_argument(
        "--stamp", action="store_true", help="add the write time to stored rows"
    )
    serve.add_argument(
        "--keep-superseded",
        default=SUPERSEDED_RETENTION,
        help="for readers",
        **duration_kwargs,
    )
    serve.add_argument(
        "--source-option", help="such as maxOffsetsPerTrigger=500000", **kv_kwargs
    )
    serve.add_argument("--target-option", help="such as es.net.ssl=true", **kv_kwargs)

    publish = add_command("publish", _publish)
    publish.add_argument("data_dir", help="folder of the tables")
    publish.add_argument(
        "--to", default=broker, help="kafka://host:port or a new folder"
    )
    publish.add_argument("--topic", default=topic)
    publish.add_argument(
        "--producer-option", help="such as kafka.linger.ms=50", **kv_kwargs
    )

    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument("data_dir", help="folder of the tables")
    backfill_parser.add_argument("store", help="folder of the results")
    backfill_parser.add_argument(
        "--kpis", nargs="+", choices=_RESULTS, default=list(_RESULTS)
    )

    dashboard = add_command("dashboard", _dashboard)
    dashboard.add_argument(
        "store", help="http(s):// search cluster or folder of the results"
    )
    dashboard.add_argument("output", help="folder that gets the result 'panels'")
    dashboard.add_argument(
        "--now", type=_parse_timestamp, help="ISO-8601 end of the time range"
    )
    dashboard.add_argument("--lookback", default=DAY, **duration_kwargs)
    dashboard.add_argument(
        "--store-option", help="such as es.net.ssl=true", **kv_kwargs
    )

    run = add_command("run", _run_plan)
    run.add_argument(
        "plan", choices=discover_plans(), metavar="plan", help="a name from 'list'"
    )
    run.add_argument("data_dir", help="folder of the tables")
    run.add_argument(
        "--work-dir", help="where the plan keeps its results; reuse it to resume"
    )
    run.add_argument("--option", help="another argument of the plan", **kv_kwargs)
    run.add_argument(
        "--output", help="new folder for the whole report; else its start is shown"
    )

    add_command("list", _list_plans)
    return parser


def build_service_settings(arguments: argparse.Namespace) -> ServiceSettings:
    """Build the service settings from the parsed ``serve`` arguments."""
    kpi_settings = KpiSettings(
        results=tuple(_RESULTS[name] for name in arguments.kpis),
        scope=arguments.scope,
        **{name: getattr(arguments, name) for name in _DURATIONS},
    )
    return ServiceSettings(
        checkpoint_root=arguments.checkpoint_root,
        source=arguments.source,
        topic=arguments.topic,
        target=arguments.target,
        start=arguments.start,
        interval=None if arguments.once else arguments.interval,
        catch_up=not arguments.no_catch_up,
        kpis=kpi_settings,
        landing=arguments.landing,
        deduplicate_within=arguments.deduplicate_within,
        stamp=arguments.stamp,
        keep_superseded=arguments.keep_superseded,
        source_options=dict(arguments.source_option),
        target_options=dict(arguments.target_option),
    )


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    flags = {
        "spark.sql.shuffle.partitions": arguments.partitions,
        "spark.jars.packages": arguments.packages,
    }
    overrides = {key: str(value) for key, value in flags.items() if value}
    return build_session(settings=overrides | dict(arguments.conf))


def _show_report(report_df: DataFrame) -> None:
    report_df.show(100, truncate=60)


def _serve(arguments: argparse.Namespace) -> None:
    """Run the streaming service that updates the KPIs from the event topic."""
    settings = build_service_settings(arguments)
    spark = _create_session(arguments)
    if arguments.seed_from:
        seed_service(read_history(spark, arguments.seed_from), settings)
    with progress_log(spark):
        run_service(spark, settings)


def _publish(arguments: argparse.Namespace) -> None:
    """Publish the event history as JSON messages."""
    history_df = read_history(_create_session(arguments), arguments.data_dir)
    if arguments.to.startswith(KAFKA_SCHEME):
        topic = open_topic(
            arguments.to, arguments.topic, dict(arguments.producer_option)
        )
        publish_to_topic(history_df, topic)
    else:
        publish_to_folder(history_df, arguments.to)


def _backfill(arguments: argparse.Namespace) -> None:
    """Rebuild stored KPIs from the event history."""
    spark = _create_session(arguments)
    results = [_RESULTS[name] for name in dict.fromkeys(arguments.kpis)]
    backfill(
        read_history(spark, arguments.data_dir),
        ResultStore(spark, arguments.store),
        results,
    )


def _dashboard(arguments: argparse.Namespace) -> None:
    """Compute, store and show the dashboard panels from stored KPIs."""
    spark = _create_session(arguments)
    panels_table = ResultStore(spark, arguments.output).table(PANELS)
    now = arguments.now or datetime.now(timezone.utc)
    store = open_store(spark, arguments.store, dict(arguments.store_option))
    refresh_dashboard(store, panels_table, now, arguments.lookback)
    _show_report(panels_table.read().orderBy("panel", "position"))


def _run_plan(arguments: argparse.Namespace) -> None:
    """Run a single plan on a directory of tables."""
    plan = discover_plans()[arguments.plan]
    options = dict(arguments.option)
    if arguments.work_dir:
        options["work_dir"] = arguments.work_dir
    if unknown_options := options.keys() - list(inspect.signature(plan).parameters)[2:]:
        raise ValueError(
            f"{arguments.plan} takes no {', '.join(sorted(unknown_options))}"
        )
    report_df = plan(_create_session(arguments), arguments.data_dir, **options)
    if arguments.output:
        report_df.write.parquet(arguments.output)
    else:
        _show_report(report_df)


def _list_plans(arguments: argparse.Namespace) -> None:
    """List the available plans."""
    for name, plan in discover_plans().items():
        print(f"{name:30} {plan.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 1 for an invalid setting or a missing input or connector."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clicktide").setLevel(logging.INFO)
    arguments = build_parser(os.environ).parse_args(argv)
    try:
        arguments.action(arguments)
    except (ValueError, AnalysisException) as error:
        print(f"clicktide: {error}", file=sys.stderr)
        return 1
    return 0
