"""Tests for URL canonicalisation and filtering. All URLs are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from clicktide.llm.bloom import BlockedBloomFilter
from clicktide.llm.urls import ALLOW, BLOCK, Rule, canonical_url, filter_urls
from tests.llm.corpora import INTERNAL_COLUMN_NAMES, assert_rows_equal, create_dataframe


def create_url_dataframe(spark, urls):
    return create_dataframe(
        spark, [(url,) for url in urls], pa.schema({"url": pa.string()})
    )


def test_url_variants_normalise_to_canonical_form(spark):
    expected = {
        "HTTPS://user@WWW.Shop.test.:443/A/b/?utm_source=x&b=2&&a=1#top": "shop.test/A/b?a=1&b=2",
        "http://shop.test:8080?gclid=1": "shop.test:8080",
        "http://wwwshop.test/#a?b=1": "wwwshop.test",
        "http:///path": None,
        "shop.test/a": None,
        "": None,
        None: None,
    }
    assert_rows_equal(
        create_url_dataframe(spark, expected).select("url", canonical_url(col("url"))),
        expected.items(),
    )


def test_longest_matching_rule_applies_and_overrides_blocklist(spark):
    rules = [
        Rule(ALLOW, "test"),
        Rule(BLOCK, "shop.test", "/en/"),
        Rule(ALLOW, "a.shop.test", "/en/"),
    ]
    expected = [
        ("http://Shop.TEST/en/1", "shop.test", "/en/1", "shop.test/en/", BLOCK),
        (
            "http://b.a.shop.test/en/?q",
            "b.a.shop.test",
            "/en/",
            "a.shop.test/en/",
            ALLOW,
        ),
        ("http://myshop.test/en/1", "myshop.test", "/en/1", "test/", ALLOW),
        ("http://shop.test/EN/1#x", "shop.test", "/EN/1", "test/", ALLOW),
        ("http://bad.test/", "bad.test", "/", "test/", ALLOW),
        ("http://bad.test", "bad.test", "", None, BLOCK),
        ("x?y=://Ä\nB/c://d", "Ä\nb", "/c://d", None, ALLOW),
        ("shop.test/en/1", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = create_url_dataframe(spark, [row[0] for row in expected])
    result_df = filter_urls(
        pages_df,
        create_url_dataframe(spark, ["https://www.bad.test/", None, "junk"]),
        rules,
    )
    assert_rows_equal(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )


@pytest.mark.parametrize("filter_bytes", [64, 2**20])
def test_verdicts_are_exact_even_when_bloom_filter_is_saturated(
    spark, as_if_large, filter_bytes
):
    blocklist = [f"https://www.h{i}.test/p/" for i in range(0, 3000, 3)] * 2
    host_ids = [*range(1000), *[3] * 500]
    pages_df = create_url_dataframe(
        spark,
        [f"http://h{i}.test/p" for i in host_ids] + ["http://a.test/" + "x" * 10**6],
    )
    result_df = filter_urls(
        pages_df, create_url_dataframe(spark, blocklist), max_filter_bytes=filter_bytes
    )
    expected = [(f"h{i}.test", ALLOW if i % 3 else BLOCK) for i in host_ids] + [
        ("a.test", ALLOW)
    ]
    assert_rows_equal(result_df.select("host", "verdict"), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(20_000), col("id"))
    candidates_df = bloom.probe(spark.range(120_000), col("id"), "possible").filter(
        "possible"
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 1000


def test_handles_empty_inputs_and_column_name_collisions(spark):
    extra_columns = [*INTERNAL_COLUMN_NAMES, "input0", "a.b"]
    pages_df = create_url_dataframe(spark, ["http://a.test"]).withColumns(
        {n: lit(n) for n in [*extra_columns, "HOST"]}
    )
    row = filter_urls(pages_df, pages_df.limit(0)).first()
    assert [row[name] for name in extra_columns] == extra_columns and (
        row.host,
        row.verdict,
    ) == ("a.test", ALLOW)
    assert filter_urls(pages_df.limit(0), pages_df).collect() == []
