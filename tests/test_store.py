"""Tests for the Parquet result store: upserts, appends, retries, compaction and name patterns."""

import re
from datetime import timedelta
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from clicktide.files import Folder
from clicktide.session import run_concurrently
from clicktide.sinks.results import EVENT_RATE, Result
from clicktide.sinks.store import ResultStore
from clicktide.workspace import (
    materialize,
    release,
    get_shared_folder,
    temporary_scratch,
)
from tests.comparing import assert_rows_equal
from tests.made_up import at

KEYED_RESULT = Result("keyed", "key string, value bigint", ("key",))
APPEND_ONLY_RESULT = Result("log", KEYED_RESULT.columns)


@pytest.fixture
def store(spark, tmp_path):
    return ResultStore(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(f"VALUES {values}").toDF("key", "value")


def test_upsert_replaces_whole_rows_and_drops_null_keys(store, rows):
    store.table(KEYED_RESULT).write(rows("('a', 1), ('b', 2), ('', 3), (null, 4)"))
    store.table(KEYED_RESULT).write(rows("('a', null), ('c', 5)"))
    assert_rows_equal(
        store.read(KEYED_RESULT), [("a", None), ("b", 2), ("", 3), ("c", 5)]
    )


def test_tagged_write_is_idempotent_even_after_compaction(store, rows):
    table = store.table(APPEND_ONLY_RESULT)
    table.write(rows("('a', 1)"), "first")
    table.write(rows("('a', 1)"), "second")
    table.compact()
    table.write(rows("('a', 1)"), "first")
    assert_rows_equal(table.read(), [("a", 1), ("a", 1)])
    assert_rows_equal(table.read(before="second"), [("a", 1)])


def test_writes_are_visible_across_table_instances(store, rows):
    first = store.table(KEYED_RESULT)
    second = store.table(KEYED_RESULT)
    first.write(rows("('a', 1)"))
    second.write(rows("('a', 2), ('b', 2)"))
    first.write(rows("('b', 3)"))
    assert_rows_equal(first.read(), [("a", 2), ("b", 3)])
    assert_rows_equal(second.read(), [("a", 2), ("b", 3)])


def test_write_without_valid_rows_creates_no_files(store, rows, tmp_path):
    store.table(KEYED_RESULT).write(rows("(null, 1)"))
    assert not list(tmp_path.iterdir())
    assert store.read(KEYED_RESULT).dtypes == [("key", "string"), ("value", "bigint")]
    assert store.read(KEYED_RESULT).isEmpty()


def test_failed_compaction_leaves_table_readable(store, rows):
    table = store.table(KEYED_RESULT)
    table.write(rows("('a', 1)"))
    with pytest.raises(PySparkException, match="made-up outage"):
        table.compact(lambda df: df.withColumn("value", raise_error("made-up outage")))
    assert_rows_equal(table.read(), [("a", 1)])
    table.write(rows("('b', 2)"))
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


def test_compaction_deletes_only_versions_from_current_run(spark, rows, tmp_path):
    ResultStore(spark, str(tmp_path)).table(KEYED_RESULT).write(
        rows("('earlier run', 0)")
    )
    (earlier_run_path,) = (tmp_path / KEYED_RESULT.name).iterdir()
    reader = ResultStore(spark, str(tmp_path)).table(KEYED_RESULT)
    assert reader.read().count() == 1
    table = ResultStore(spark, str(tmp_path), 3, keep_superseded=timedelta(0)).table(
        KEYED_RESULT
    )
    for i in range(6):
        table.write(rows(f"('{i % 2}', {i})"))
    assert_rows_equal(table.read(), [("earlier run", 0), ("0", 4), ("1", 5)])
    assert len(table.live_paths()) == 1
    # Expect the earlier run's version, plus the last compaction's three inputs and its output.
    assert len(list((tmp_path / KEYED_RESULT.name).iterdir())) == 5
    assert earlier_run_path.exists()
    assert reader.read().count() == 3


def test_small_upserts_do_not_rewrite_large_base_version(spark, rows, tmp_path):
    table = ResultStore(spark, str(tmp_path), compact_every=2).table(KEYED_RESULT)
    large_df = spark.range(20_000).selectExpr("md5(string(id)) as key", "id as value")
    table.replace(large_df)
    (base_path,) = table.live_paths()
    for i in range(4):
        table.write(rows(f"('a', {i}), ('b{i}', 0)"))
        assert table.live_paths()[:-1] == [base_path]
    assert (
        table.read().filter("key = 'a'").first().value == 3
        and table.read().count() == 20_005
    )
    table.write(large_df.filter("value < 5000"))
    assert len(table.live_paths()) == 1


def test_repeated_appends_keep_live_versions_bounded_and_snapshot_readable(store, rows):
    table = store.table(APPEND_ONLY_RESULT)
    table.write(rows("('a', 0)"))
    snapshot_df = table.read()
    for i in range(1, 101):
        table.write(rows(f"('a', {i})"), count=1)
        assert len(table.live_paths()) < 16
    assert_rows_equal(snapshot_df, [("a", 0)])
    assert_rows_equal(store.read(APPEND_ONLY_RESULT), [("a", i) for i in range(101)])


def test_time_series_read_prunes_date_partitions(store, rows, capsys):
    def make_event_rate_df(values):
        return rows(values).selectExpr(
            "timestamp(key || 'Z') as window_start", "value as rps"
        )

    table = store.table(EVENT_RATE)
    table.replace(
        make_event_rate_df("('2023-12-31 23:59:59', 1), ('2024-01-01 00:00:00', 1)")
    )
    table.write(
        make_event_rate_df("('2024-01-01 00:00:00', 2), ('2024-01-02 00:00:00', 2)")
    )
    first_day_df = store.read(EVENT_RATE, at(0).date(), at(86400).date())
    first_day_df.explain("formatted")
    assert re.search("PartitionFilters: .*>= 2024-01-01", capsys.readouterr().out)
    assert_rows_equal(first_day_df, [(at(0), 2)])
    assert store.scan("rp*", like=EVENT_RATE).filter("result = 'rps'").count() == 3


def test_read_for_filters_keys_before_merging_versions(store, rows, capsys):
    table = store.table(KEYED_RESULT)
    table.write(rows("('a', 1), ('b', 1)"))
    table.write(rows("('a', 2), ('c', 2)"))
    matched_df = table.read_for(rows("('a', 0), ('new', 0)"), ["key"])
    matched_df.explain()
    assert (
        "LeftSemi" in capsys.readouterr().out.partition("Exchange hashpartitioning")[2]
    )
    assert_rows_equal(matched_df, [("a", 2)])


def test_scan_returns_latest_rows_of_each_matching_result(store, rows):
    store.table(KEYED_RESULT, "item_a").write(rows("('k', 1)"))
    store.table(KEYED_RESULT, "item_a").write(rows("('k', 2)"))
    store.table(KEYED_RESULT, "item_b").write(rows("('replaced', 3)"))
    store.table(KEYED_RESULT, "user").write(rows("('k', 4)"))
    store.replace_each(
        rows("('k', 5)").withColumn("result", lit("item_b")), like=KEYED_RESULT
    )
    assert store.names() == ["item_a", "item_b", "user"]
    assert_rows_equal(
        store.scan("item*", like=KEYED_RESULT), [("item_a", "k", 2), ("item_b", "k", 5)]
    )
    assert_rows_equal(store.scan("nothing*", like=KEYED_RESULT), [])


@pytest.mark.parametrize("name", ["../outside", "a/b", "_hidden", "a*"])
def test_rejects_unsafe_table_names(store, name):
    with pytest.raises(ValueError):
        store.table(KEYED_RESULT, name)


def test_marker_file_creation_is_thread_safe(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for i in range(20):
        run_concurrently(spark, [partial(folder.touch, f"{i}/marker")] * 8)
    assert len(folder.glob("*/marker")) == 20


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    files = materialize(rows("('a', 1)")).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_only_materialized_tables_are_released(spark, store, rows):
    store.table(KEYED_RESULT).write(rows("('a', 1)"))
    stored_df = store.read(KEYED_RESULT)
    materialized_df = materialize(rows("('a', 1)"))
    release(stored_df, materialized_df, materialized_df)
    assert_rows_equal(stored_df, [("a", 1)])
    with temporary_scratch(spark):
        temporary_df = materialize(stored_df)
    for released_df in (materialized_df, temporary_df):
        with pytest.raises(Exception, match="FILE_NOT_EXIST"):
            released_df.collect()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
