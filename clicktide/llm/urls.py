"""URL filtering with a small set of host and path rules and a blocklist of any size."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from clicktide.llm.bloom import MAX_BYTES, BlockedBloomFilter
from clicktide.llm.expressions import quoted_col, prevent_inlining
from clicktide.operators.skew import Lookup
from clicktide.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|fbclid|gclid|msclkid)(=|\z)"
_ADDED_COLUMNS = ("host", "path", "canonical_url", "rule", "listed", "verdict")


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing ASCII."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, ``www.``, ports 80 and 443, trailing dot or slash, fragment and
    tracking parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    base_url = concat(host, rtrim(url_path(url), lit("/")))
    return when(host != "", concat_ws("?", base_url, query))


def filter_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[Rule] = (),
    max_filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add a ``verdict`` for each page's ``url``: the matching rule's, otherwise block if ``listed``.

    The matching rule with the longest name takes precedence, with ties going to the first. Also adds
    ``host``, ``path``, ``canonical_url`` and the matched ``rule``, overwriting existing columns.

    A page is listed if its canonical URL matches that of a ``url`` in ``block_list``. A Bloom filter
    of at most ``max_filter_bytes`` rules out most pages without a shuffle. Only candidate matches
    are shuffled for an exact hash join with the blocklist, with skewed URLs salted.

    A URL that is null or has no ``://`` has an empty host and path, is never listed, and is allowed.
    Duplicate pages are kept, duplicate blocklist entries are ignored, and either input may be empty.
    """
    url = col("url").cast("string")
    blocked_urls_df = block_list.select(
        prevent_inlining(canonical_url(url)).alias("canonical_url")
    )
    blocked_urls_df = materialize(blocked_urls_df.dropna().distinct())
    bloom = BlockedBloomFilter.of(
        blocked_urls_df, col("canonical_url"), max_bytes=max_filter_bytes
    )

    # Alias the input columns by position to avoid name collisions with intermediate columns.
    input_cols = [name for name in pages.columns if name.lower() not in _ADDED_COLUMNS]
    alias_to_name = {f"input{index}": name for index, name in enumerate(input_cols)}
    parsed_df = pages.select(
        *(quoted_col(name).alias(alias) for alias, name in alias_to_name.items()),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        prevent_inlining(canonical_url(url)).alias("canonical_url"),
    )
    probed_df = bloom.probe(parsed_df, col("canonical_url"), "listed")
    candidates_df = probed_df.filter("listed").drop("listed")
    lookup = Lookup.shuffled(candidates_df, ["canonical_url"], "shuffle_hash")
    joined_df = lookup.join(
        candidates_df, blocked_urls_df.withColumn("listed", lit(True))
    )

    rule = _best_matching_rule(rules)
    verdict = coalesce(rule["verdict"], when(col("listed"), BLOCK).otherwise(ALLOW))
    return (
        probed_df.filter(~col("listed"))
        .unionByName(joined_df.fillna(False, "listed"))
        .withColumns({"rule": rule["name"], "verdict": verdict})
        .select(
            *(col(alias).alias(name) for alias, name in alias_to_name.items()),
            *_ADDED_COLUMNS,
        )
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    dot_prefixed_host = concat(lit("."), "host")
    best_match = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"the verdict of {rule.name} must be {ALLOW} or {BLOCK}")
        is_match = dot_prefixed_host.endswith(f".{rule.host}") & col("path").startswith(
            rule.path
        )
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(is_match, rule_struct)
    return best_match
