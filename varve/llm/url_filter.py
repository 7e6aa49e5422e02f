"""Filter URLs with allowlist/blocklist rules, falling back to association rules mined from labelled URLs.

The host is the text after the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased. The
path is the text after the host up to ``?`` or ``#``. A URL that is null or has no ``://`` has an empty host,
an empty path and no tokens, so it matches no rule. No Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from varve.llm.rows import ascii_lower, sanitize_text
from varve.operators.skew import lookup_join, one_per
from varve.sources.scratch import ScratchFolder, materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_COUNT_COLUMNS = ("n_urls", "n_blocked")


class ListedRule(NamedTuple):
    """An allowlist or blocklist entry matching the prefix ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class MiningConfig:
    """Support and confidence thresholds for turning a token itemset into a rule.

    The blocked URLs containing an itemset must number at least ``min_urls`` and make up at least
    ``min_support`` of all labelled URLs. At least ``min_confidence`` of the labelled URLs containing it
    must be blocked.
    """

    min_support: float = 0.005
    min_urls: int = 10
    min_confidence: float = 0.95


def tokenize_url() -> Column:
    """Split the ``url`` column into distinct tokens, prefixed by URL part, with digit runs normalized to 0."""

    def tokenize_part(part_name: str, part: Column) -> Column:
        normalized = regexp_replace(ascii_lower(part), "[0-9]+", "0")
        tokens = regexp_extract_all(normalized, lit(r"\p{L}+|0"), 0)
        return transform(tokens, lambda token: concat(lit(f"{part_name}:"), token))

    parts = [
        tokenize_part(name, _extract_url_part(group))
        for group, name in enumerate(("host", "path", "query"), 1)
    ]
    return sort_array(array_distinct(concat(*parts)))


def mine_rules(
    labelled_df: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine block rules from the ``url`` and ``blocked`` columns with FP-growth.

    Each rule has ``tokens``, ``confidence``, ``support`` and an ``anchor``: its rarest token, used as the
    join key when matching. Redundant rules that only add a token to another rule are pruned. All tokens
    of every URL are used. Rows with a null are dropped, duplicate rows count once, and the result is
    empty if there are too few labels.
    """
    with ScratchFolder(labelled_df.sparkSession, "url-rules") as scratch:
        examples_df = scratch.keep(
            labelled_df.select("url", col("blocked").cast("boolean"))
            .dropna()
            .distinct()
            .groupBy(tokenize_url().alias("tokens"))
            .agg(count("*").alias("n_urls"), count_if("blocked").alias("n_blocked"))
            .withColumn("example", monotonically_increasing_id())
        )
        n_examples = examples_df.agg(F.sum("n_urls")).first()[0] or 0
        min_count = max(config.min_urls, math.ceil(config.min_support * n_examples), 1)
        occurrences_df = examples_df.select(
            "example", *_COUNT_COLUMNS, explode("tokens").alias("token")
        )
        frequent_df = scratch.keep(
            _sum_counts(occurrences_df, "token").filter(col("n_blocked") >= min_count)
        )
        rules_df = _grow_rules(
            occurrences_df, frequent_df, min_count, config.min_confidence, scratch
        ).select(
            sort_array("tokens").alias("tokens"),
            _confidence().alias("confidence"),
            (col("n_blocked") / n_examples).alias("support"),
        )
        rule_tokens_df = rules_df.withColumn("token", explode("tokens")).join(
            frequent_df, "token"
        )
        rarest_token = min_by("token", struct("n_urls", "token"))
        return materialize(
            rule_tokens_df.groupBy(*rules_df.columns).agg(rarest_token.alias("anchor"))
        )


def match_listed_rule(rules: Sequence[ListedRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest rule matching the ``url`` column, or null.

    Ties are broken by longest host, then by list order.
    """
    host = concat(lit("."), ascii_lower(_extract_url_part(1)))
    path = _extract_url_part(2)
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    )
    match_exprs = [
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages_df: DataFrame,
    mined_rules_df: DataFrame,
    listed_rules: Sequence[ListedRule] = (),
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, listed ``rule`` and ``verdict``.

    If no listed rule matches, a URL is blocked if it contains all tokens of a mined rule, and allowed
    otherwise. The matching mined rule with the highest confidence, then support, is returned as
    ``mined_rule`` with its ``confidence``. Long URLs are not truncated. Duplicate rows are preserved, IDs
    may be null, other columns are ignored, and empty input produces empty output.
    """
    urls_df = pages_df.select(
        "page_id",
        ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
        match_listed_rule(listed_rules).alias("listed"),
        tokenize_url().alias("url_tokens"),
    )
    # Pages of a large site share few distinct token sets, so deduplicate them before the join.
    matches_df = (
        urls_df.select("url_tokens")
        .distinct()
        .withColumn("anchor", explode("url_tokens"))
        .join(
            mined_rules_df.select("anchor", "tokens", "confidence", "support"), "anchor"
        )
        .filter(size(array_except("tokens", "url_tokens")) == 0)
    )
    best_matches_df = one_per(
        matches_df, ["url_tokens"], ["confidence", "support", "tokens"]
    )
    mined_verdict = when(col("tokens").isNull(), ALLOW).otherwise(BLOCK)
    return lookup_join(urls_df, best_matches_df, ["url_tokens"], "left").select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        coalesce("listed.verdict", mined_verdict).alias("verdict"),
        array_join("tokens", " ").alias("mined_rule"),
        "confidence",
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract(sanitize_text("url"), _URL_PARTS_PATTERN, group)


def _confidence() -> Column:
    return col("n_blocked") / col("n_urls")


def _n_allowed() -> Column:
    return col("n_urls") - col("n_blocked")


def _sum_counts(df: DataFrame, *key: str) -> DataFrame:
    return df.groupBy(*key).agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])


def _grow_rules(
    occurrences_df: DataFrame,
    frequent_df: DataFrame,
    min_count: int,
    min_confidence: float,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return the ``tokens`` and counts of all rules, adding one token per pass from conditional pattern bases.

    Each path in a base represents the URLs containing its ``prefix``, with candidate extensions in ``rest``.
    Spark's built-in FP-growth would enumerate all 2**n itemsets of a URL template with n tokens. Here an
    itemset is extended only while each of its tokens excludes an allowed URL that the other tokens match.
    This pruning is lossless: removing a token that excludes no such URL leaves any superset at least as
    frequent and as confident.
    """
    is_confident = _confidence() >= min_confidence
    is_extendable = _n_allowed() > 0
    ranks_df = frequent_df.filter(is_extendable).select(
        "token", struct("n_urls", "token").alias("rank")
    )
    paths_df = (
        occurrences_df.join(ranks_df, "token")
        .groupBy("example", *_COUNT_COLUMNS)
        .agg(sort_array(collect_list("rank"))["token"].alias("rest"))
        .withColumn("prefix", array().cast("array<string>"))
    )
    itemsets_df = frequent_df.withColumn("tokens", array("token"))
    rule_dfs = [itemsets_df.filter(is_confident)]
    while not (extendable_df := itemsets_df.filter(is_extendable)).isEmpty():
        bases_df = scratch.keep(_build_conditional_bases(paths_df))
        itemsets_df = scratch.keep(
            _extend_frequent_itemsets(bases_df, extendable_df, min_count)
        )
        rule_dfs.append(
            itemsets_df.filter(
                is_confident & (col("shorter_confidence") < min_confidence)
            )
        )
        suffix_df = (
            itemsets_df.filter(is_extendable)
            .groupBy("prefix")
            .agg(collect_list("token").alias("useful"))
        )
        paths_df = lookup_join(bases_df, suffix_df, ["prefix"]).withColumn(
            "rest", array_intersect("rest", "useful")
        )
    return reduce(
        DataFrame.union, [df.select("tokens", *_COUNT_COLUMNS) for df in rule_dfs]
    )


def _build_conditional_bases(paths: DataFrame) -> DataFrame:
    """Extend ``prefix`` with each token of ``rest``, keep the more frequent tokens, and merge identical paths."""
    branches = paths.select(
        "prefix", "rest", *_COUNT_COLUMNS, posexplode("rest").alias("place", "token")
    ).select(
        array_append("prefix", col("token")).alias("prefix"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        *_COUNT_COLUMNS,
    )
    return _sum_counts(branches.filter(size("rest") > 0), "prefix", "rest")


def _extend_frequent_itemsets(
    bases_df: DataFrame, extendable_df: DataFrame, min_count: int
) -> DataFrame:
    """Return frequent itemsets whose immediate subsets are all in ``extendable_df`` and match more allowed URLs.

    ``shorter_confidence`` is the highest confidence among those subsets.
    """
    candidates_df = (
        _sum_counts(
            bases_df.select("prefix", *_COUNT_COLUMNS, explode("rest").alias("token")),
            "prefix",
            "token",
        )
        .filter(col("n_blocked") >= min_count)
        .withColumn("tokens", array_append("prefix", col("token")))
    )
    subset_stats_df = extendable_df.select(
        col("tokens").alias("shorter"),
        _n_allowed().alias("n_allowed"),
        _confidence().alias("confidence"),
    )
    subsets = transform("tokens", lambda token: array_remove("tokens", token))
    return (
        candidates_df.withColumn("shorter", explode(subsets))
        .join(subset_stats_df, "shorter")
        .filter(col("n_allowed") > _n_allowed())
        .groupBy(*candidates_df.columns)
        .agg(
            count("*").alias("n_shorter"),
            F.max("confidence").alias("shorter_confidence"),
        )
        .filter(col("n_shorter") == size("tokens"))
    )
