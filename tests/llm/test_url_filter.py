"""All URLs in this module are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import count_rows, table, words
from varve.llm.queries import LISTED_RULES
from varve.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    MiningConfig,
    classify_urls,
    mine_rules,
    tokenize_url,
)


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string())


def make_labelled_df(spark, rows):
    return table(spark, rows, url=pa.string(), blocked=pa.bool_())


def make_labelled_urls(seed, n):
    """Yield ``(url, blocked)`` pairs, blocking URLs with host ``spam`` or with both ``free`` and ``bonus``."""
    rng = random.Random(seed)
    for i in range(n):
        host = rng.choice(["free", "news", "shop", "spam"])
        section = rng.choice(["bonus", "maps", "help"])
        url = f"https://{host}.{rng.choice(['test', 'example'])}/{section}/{seed}{i}"
        yield url, host == "spam" or (host, section) == ("free", "bonus")


@pytest.fixture(scope="module")
def mined(spark):
    return mine_rules(
        make_labelled_df(
            spark,
            [
                *make_labelled_urls(1, 400),
                *make_labelled_urls(1, 9),
                (None, True),
                ("x://y", None),
            ],
        )
    )


@pytest.fixture(scope="module")
def no_rules(spark):
    return mine_rules(make_labelled_df(spark, []))


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(2)
    labelled_df = make_labelled_df(
        spark,
        [
            (url, blocked ^ (rng.random() < 0.1))
            for url, blocked in make_labelled_urls(2, 300)
        ],
    )
    samples = [
        (set(tokens), blocked)
        for tokens, blocked in labelled_df.select(tokenize_url(), "blocked").collect()
    ]
    strong_rules = {}
    for rule in {
        rule
        for tokens, _ in samples
        for n in range(1, 5)
        for rule in combinations(sorted(tokens), n)
    }:
        labels = [blocked for tokens, blocked in samples if tokens.issuperset(rule)]
        if sum(labels) >= 10 and sum(labels) / len(labels) >= 0.9:
            strong_rules[rule] = sum(labels) / len(labels)
    redundant_rules = {
        rule
        for rule in strong_rules
        if strong_rules.keys() & combinations(rule, len(rule) - 1)
    }
    expected = {
        rule: strong_rules[rule] for rule in strong_rules.keys() - redundant_rules
    }
    results = mine_rules(labelled_df, MiningConfig(min_confidence=0.9)).collect()
    assert expected and {
        tuple(rule.tokens): rule.confidence for rule in results
    } == pytest.approx(expected)


def test_classifies_held_out_urls_by_token_combinations(
    spark, mined, without_broadcasts
):
    urls, expected_blocked = zip(*make_labelled_urls(3, 200))
    results = sorted(
        classify_urls(make_pages_df(spark, enumerate(urls)), mined).collect()
    )
    assert tuple(row.verdict == BLOCK for row in results) == expected_blocked
    assert {row.mined_rule for row in results} == {
        None,
        "host:spam",
        "host:free path:bonus",
    }


def test_listed_rule_overrides_mined_rule(spark, mined):
    pages_df = make_pages_df(
        spark,
        [
            (1, "http://spam.test/a"),
            (1, "http://spam.test/a"),
            (None, "http://spam.test/b"),
        ],
    )
    result_df = classify_urls(pages_df, mined, [ListedRule(ALLOW, "spam.test", "/a")])
    expected = {(1, "spam.test/a", ALLOW): 2, (None, None, BLOCK): 1}
    assert count_rows(result_df, "page_id", "rule", "verdict") == expected


def test_parses_urls_and_applies_longest_matching_rule(spark, no_rules):
    cases = {
        "HTTP://WWW.Example.COM/en/A?x=/y#z": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://a.b.example.com/en/#x?y": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "https://example.com?u=http://a.net/es/": ("example.com", "", None, ALLOW),
        "://net/fr/\n": ("net", "/fr/\n", "net/fr/", BLOCK),
        "x://É.NET:80/es/": ("É.net:80", "/es/", None, ALLOW),
        "x://a.net/es/"
        + "b/" * 200_000: ("a.net", "/es/" + "b/" * 200_000, "net/es/", BLOCK),
        **dict.fromkeys(["example.net/es/", "", None], ("", "", None, ALLOW)),
    }
    results = sorted(
        classify_urls(
            make_pages_df(spark, enumerate(cases)), no_rules, LISTED_RULES
        ).collect()
    )
    assert [row[1:5] for row in results] == list(cases.values())


def test_mines_frequent_url_with_many_tokens_in_bounded_time(spark):
    long_url = "https://long.test/" + "/".join(words(1, 300))
    rules_df = mine_rules(
        make_labelled_df(
            spark,
            [
                *[(f"{long_url}/{i}", True) for i in range(50)],
                *make_labelled_urls(4, 100),
            ],
        )
    )
    assert (
        classify_urls(make_pages_df(spark, [(1, long_url)]), rules_df).first().verdict
        == BLOCK
    )


def test_mined_rules_for_long_urls_match_brute_force(spark):
    template = "/".join("abcdefghijkl")
    sections = {
        f"free/bonus/{template}": (20, 0),
        f"news/{template}": (20, 5),
        "free/maps": (0, 40),
        "news/bonus": (0, 40),
        "shop/cart": (12, 0),
        f"shop/cart/{template}": (0, 8),
    }
    urls = [
        (f"x://{section}#{i}", i < n_blocked)
        for section, (n_blocked, n_allowed) in sections.items()
        for i in range(n_blocked + n_allowed)
    ]
    labelled_df = make_labelled_df(spark, urls)
    n_urls = Counter()
    n_blocked = Counter()
    for tokens, blocked, n in (
        labelled_df.groupBy(tokenize_url(), "blocked").count().collect()
    ):
        for rule in (
            rule
            for size in range(len(tokens))
            for rule in combinations(tokens, size + 1)
        ):
            n_urls[rule] += n
            n_blocked[rule] += n * blocked
    strong_rules = {
        rule for rule, n in n_blocked.items() if n >= 10 and n / n_urls[rule] >= 0.95
    }
    rules_df = mine_rules(labelled_df)
    assert {
        tuple(rule.tokens): (rule.confidence, rule.support)
        for rule in rules_df.collect()
    } == {
        rule: (n_blocked[rule] / n_urls[rule], n_blocked[rule] / len(urls))
        for rule in strong_rules
        if strong_rules.isdisjoint(combinations(rule, len(rule) - 1))
    }
    result_df = classify_urls(
        make_pages_df(spark, [(1, "x://free/bonus"), (2, "x://shop/cart")]), rules_df
    )
    assert count_rows(result_df, "page_id", "verdict") == {(1, BLOCK): 1, (2, ALLOW): 1}


def test_mines_rule_when_long_template_tokens_also_occur_separately(spark):
    template = sorted(set(words(5, 60)))
    predictive_params = ["p", "q", "r", "s"]
    base_url = "x://site/" + "/".join(template)
    blocked_urls = [
        (f"{base_url}?{'&'.join(predictive_params)}#{i}", True) for i in range(10)
    ]
    partial_match_urls = [
        (f"{base_url}?{'&'.join(subset)}#{i}", False)
        for subset in combinations(predictive_params, 3)
        for i in range(5)
    ]
    isolated_token_urls = [
        (f"x://other/{word}?{name}", False)
        for word in template
        for name in predictive_params
    ]
    results = mine_rules(
        make_labelled_df(spark, blocked_urls + partial_match_urls + isolated_token_urls)
    ).collect()
    assert [(rule.tokens, rule.confidence) for rule in results] == [
        ([f"query:{name}" for name in predictive_params], 1)
    ]


def test_empty_input_returns_no_rows(spark, mined):
    assert classify_urls(make_pages_df(spark, []), mined).collect() == []
