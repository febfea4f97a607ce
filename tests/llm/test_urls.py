"""Tests for handwritten and mined URL rules. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from caseflow.llm.queries import SITE_RULES
from caseflow.llm.urls import MiningConfig, classify_urls, mine_rules
from tests.compare import assert_same_rows
from tests.llm.corpus import prose, with_conflicting_columns
from tests.made_up import make_df

LABELS_SCHEMA = "url string, is_bad boolean"


def labelled(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs labelled bad for a casino host or a path with both 'free' and 'pills', with 1/30 label noise."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host = rng.choice(
            ["big", "big", "big", "news", "shop", "blog", "wiki", "casino"]
        )
        path = rng.sample(["free", "pills", "books", "maps", "jobs", "cars", "art"], 2)
        is_bad = host == "casino" or set(path) == {"free", "pills"}
        rows.append(
            (
                f"https://{host}.test/{'/'.join(path)}/{rng.randrange(99)}",
                is_bad != (rng.random() < 1 / 30),
            )
        )
    return rows


@pytest.fixture(scope="module")
def rules(spark):
    rows_with_nulls = [(None, True), ("https://casino.test/", None)]
    return mine_rules(
        with_conflicting_columns(
            make_df(spark, LABELS_SCHEMA, labelled(0, 3_000) + rows_with_nulls)
        ),
        MiningConfig(min_count=10),
    )


def brute_force_minimal_rules(
    rows: list[tuple[str, bool]],
) -> list[tuple[list[str], int, float]]:
    """Enumerate itemsets and return (items, support, confidence) for each minimal confident rule with support >= 10."""
    total_counts, bad_counts = Counter(), Counter()
    for url, is_bad in rows:
        words = re.findall("[a-z]+", url)[1:]
        tokens = sorted(
            [f"host:{word}" for word in words[:2]]
            + [f"path:{word}" for word in words[2:]]
        )
        for items in (
            items for length in (1, 2, 3) for items in combinations(tokens, length)
        ):
            total_counts[items] += 1
            bad_counts[items] += is_bad
    confident = [
        items
        for items in total_counts
        if bad_counts[items] >= 10 and 10 * bad_counts[items] >= 7 * total_counts[items]
    ]
    minimal = [
        items
        for items in confident
        if not any(set(other) < set(items) for other in confident)
    ]
    return [
        (list(items), bad_counts[items], bad_counts[items] / total_counts[items])
        for items in sorted(minimal)
    ]


def test_mined_rules_are_minimal_confident_itemsets(rules):
    expected = brute_force_minimal_rules(labelled(0, 3_000))
    assert [rule[0] for rule in expected] == [
        ["host:casino"],
        ["path:free", "path:pills"],
    ]
    assert_same_rows(rules.drop("index_token"), expected)


def test_mining_finds_all_rules_in_long_urls(spark):
    rng, rows = random.Random(0), []
    for _ in range(1_200):
        path = rng.sample("abcdefghijklmnopqrst", rng.choice([2, 3, 4, 11, 12]))
        rows.append(
            (
                f"https://big.test/{'/'.join(path)}",
                set("ab") <= set(path) or set("rst") <= set(path),
            )
        )
    # 'u' and 'v' reach minimum support only across short and long URLs combined, and are their least predictive tokens.
    rows += [
        ("https://big.test/u/v", True),
        (f"https://big.test/{'/'.join('cdefghijklmnouv')}", True),
    ] * 5
    rows += [("https://big.test/u", False), ("https://big.test/v", False)] * 200
    expected = brute_force_minimal_rules(rows)
    assert all(
        [f"path:{word}" for word in words] in [rule[0] for rule in expected]
        for words in ("ab", "rst", "uv")
    )

    very_long_url = f"x://disputed?{prose('disputed', 5_000).replace(' ', '&')}"
    rules_df = mine_rules(
        make_df(
            spark,
            LABELS_SCHEMA,
            rows + [(very_long_url, True), (very_long_url, False)] * 10,
        ),
        MiningConfig(min_count=10),
    )
    assert_same_rows(rules_df.drop("index_token"), expected)


def test_classifies_holdout_urls_accurately(spark, rules):
    predictions = classify_urls(
        make_df(spark, LABELS_SCHEMA, labelled(1, 2_000)), rules
    ).collect()
    assert len(predictions) == 2_000
    assert sum(
        row.is_bad == (row.verdict == "block") for row in predictions
    ) > 0.95 * len(predictions)


def test_longest_site_rule_takes_precedence_over_mined_rules(spark, rules):
    long_path = "/" + prose("long", 20_000).replace(" ", "/")
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("casino.net/en/", "", "", None, "allow"),
        (
            "http://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        (
            "http://casino.example.net/en/",
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=http://x.org/fr/", "example.net", "", None, "allow"),
        ("x://É.planet/", "É.planet", "/", None, "allow"),
        ("http://example.com/de/#", "example.com", "/de/", "example.com/de/", "block"),
        ("http://org/fr/free/pills", "org", "/fr/free/pills", "org/fr/", "allow"),
        *[("http://a.org/Pills-4-FREE", "a.org", "/Pills-4-FREE", None, "block")] * 2,
        (f"http://casino.org{long_path}", "casino.org", long_path, None, "block"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "url string, verdict int", [(row[0], 0) for row in expected])
    )
    assert_same_rows(
        classify_urls(pages_df, rules, SITE_RULES).select(
            "url", "host", "path", "rule", "verdict"
        ),
        expected,
    )
    assert classify_urls(pages_df.limit(0), rules, SITE_RULES).isEmpty()


def test_duplicate_long_urls_do_not_cause_combinatorial_explosion(strained_spark):
    rows = [(f"http://{prose('spam', 60).replace(' ', '.')}/", True)] * 100 + [
        ("http://fine.test/", False)
    ] * 200
    assert {
        len(rule["items"])
        for rule in mine_rules(make_df(strained_spark, LABELS_SCHEMA, rows)).collect()
    } == {1}


def test_mines_no_rules_without_bad_urls(spark, rules):
    empty_rules_df = mine_rules(
        make_df(spark, LABELS_SCHEMA, [("http://fine.test/", False)])
    )
    assert empty_rules_df.isEmpty() and empty_rules_df.dtypes == rules.dtypes
