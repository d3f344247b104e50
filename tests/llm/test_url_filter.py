import random
import re
from collections import Counter
from itertools import combinations

import pytest

from catchment.llm.queries import URL_RULES
from catchment.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    mine_rules,
    create_rule_table,
)
from catchment.plans.local import create_local_df
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def labelled(spark, rows):
    return create_local_df(spark, rows, "url string, verdict string")


def pages(spark, rows):
    return create_local_df(spark, rows, "page_id bigint, url string")


@pytest.fixture(scope="module")
def mined(spark):
    """Mine rules from synthetic URLs that are blocked only when `free` and `pills` co-occur."""
    hosts = {
        "free-pills": BLOCK,
        "free-maps": ALLOW,
        "pills-guide": ALLOW,
        "maps-guide": ALLOW,
    }
    rows = [
        (f"http://{host}.test/{i}", verdict)
        for host, verdict in hosts.items()
        for i in range(20)
    ]
    return mine_rules(
        labelled(spark, [*rows, (None, BLOCK), ("http://free-pills.test/", None)])
    )


def test_longest_matching_explicit_rule_takes_precedence(either_spark):
    cases = [
        (
            "https://Shop.EXAMPLE.com/en/1?x=/#y",
            "shop.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("x://net/fr/é\n?u=http://com/", "net", "/fr/é\n", "net/fr/", BLOCK),
        ("http://É.com?/en/", "É.com", "", None, ALLOW),
        ("http://me@a.net:80/es/", "me@a.net:80", "/es/", None, ALLOW),
        ("://#", "", "", None, ALLOW),
        ("example.net/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (
            "http://" + "a." * 50_000 + "net/es/",
            "a." * 50_000 + "net",
            "/es/",
            "net/es/",
            BLOCK,
        ),
    ]
    pages_df = pages(
        either_spark, [(page_id, case[0]) for page_id, case in enumerate(cases)]
    )
    classified_df = classify_urls(
        pages_df,
        create_rule_table(either_spark, URL_RULES),
        mine_rules(labelled(either_spark, [])),
    )
    assert [row[1:6] for row in collect_sorted_rows(classified_df)] == cases


def test_falls_back_to_mined_rules_when_no_explicit_rule_matches(spark, mined):
    urls = [
        "x://pills.new.FREE.test/",
        "x://free.test/pills",
        "x://free-pills.example.com/",
        "x://a.free-pills.test",
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [*enumerate(urls), (0, urls[0]), (None, urls[0])]), "verdict"
    )
    classified_df = classify_urls(pages_df, create_rule_table(spark, URL_RULES), mined)
    expected_rule = "host:free host:pills"
    assert collect_sorted_rows(
        classified_df.select("page_id", "verdict", "mined_rule")
    ) == [
        (None, BLOCK, expected_rule),
        (0, BLOCK, expected_rule),
        (0, BLOCK, expected_rule),
        (1, ALLOW, None),
        (2, ALLOW, expected_rule),
        (3, BLOCK, expected_rule),
    ]
    assert set(CONFLICTING_COLUMN_NAMES) < set(classified_df.columns)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(classified_df)
    )


@pytest.mark.parametrize("tree_tokens", [10, 3])
def test_mined_rules_match_brute_force(either_spark, tree_tokens):
    rng = random.Random(0)
    baskets = [
        tuple(sorted(rng.sample("abcdefg", rng.randrange(5)))) for _ in range(300)
    ]
    verdicts = [
        BLOCK if {"a", "b"} <= set(basket) or rng.random() < 0.15 else ALLOW
        for basket in baskets
    ]
    itemset_counts, rule_counts = Counter(), Counter()
    for basket, verdict in zip(baskets, verdicts):
        itemsets = [
            itemset for size in range(1, 5) for itemset in combinations(basket, size)
        ]
        itemset_counts.update(itemsets)
        rule_counts.update((itemset, verdict) for itemset in itemsets)
    strong_rules = {
        rule: n / itemset_counts[rule[0]]
        for rule, n in rule_counts.items()
        if n >= 6 and n / itemset_counts[rule[0]] >= 0.75
    }
    expected = [
        (
            [f"path:{token}" for token in tokens],
            verdict,
            confidence,
            rule_counts[tokens, verdict] / 300,
        )
        for (tokens, verdict), confidence in strong_rules.items()
        if all(
            strong_rules.get((subset, verdict), 0) < confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    ]
    labelled_df = labelled(
        either_spark, zip(("x:///" + "/".join(basket) for basket in baskets), verdicts)
    )
    rules_df = mine_rules(
        labelled_df,
        min_support=0.02,
        min_count=1,
        min_confidence=0.75,
        tree_tokens=tree_tokens,
    )
    assert_same_rows(collect_sorted_rows(rules_df.drop("anchor")), expected)


@pytest.mark.parametrize("tree_tokens", [0, 3, 10, 20])
def test_short_and_long_urls_are_counted_together(spark, tree_tokens):
    # Synthetic URLs. Only the long ones show that `free` and `pills` are allowed individually,
    # and that `cheap`, `loans` and `now`, which always co-occur, appear with both verdicts.
    long_path = "/".join("abcdefghi")
    verdicts = {
        "http://free-pills.test/": BLOCK,
        "http://maps.test/": ALLOW,
        f"http://free-maps.test/{long_path}": ALLOW,
        f"http://pills-guide.test/{long_path}": ALLOW,
        "http://cheap-loans-now.test/": BLOCK,
        f"http://cheap-loans-now.test/{long_path}": ALLOW,
    }
    rules_df = mine_rules(
        labelled(spark, [*verdicts.items()] * 20), tree_tokens=tree_tokens
    )
    expected = [
        (["host:free", "host:pills"], BLOCK, 1.0, 20 / 120),
        (["host:guide"], ALLOW, 1.0, 20 / 120),
        (["host:maps"], ALLOW, 1.0, 40 / 120),
        *(([f"path:{token}"], ALLOW, 1.0, 60 / 120) for token in "abcdefghi"),
    ]
    assert_same_rows(collect_sorted_rows(rules_df.drop("anchor")), expected)


@pytest.mark.parametrize("tree_tokens", [0, 5, 10])
def test_rule_length_is_not_capped(spark, tree_tokens):
    # Synthetic URLs that are blocked only if they contain all six tokens.
    blocked_url = "x:///a/b/c/d/e/f"
    verdicts = [
        (blocked_url, BLOCK),
        *((blocked_url.replace(token, ""), ALLOW) for token in "abcdef"),
    ]
    rules_df = mine_rules(labelled(spark, verdicts * 20), tree_tokens=tree_tokens)
    block_rules_df = rules_df.filter(rules_df.verdict == BLOCK).select(
        "tokens", "confidence"
    )
    assert collect_sorted_rows(block_rules_df) == [
        ([f"path:{token}" for token in "abcdef"], 1.0)
    ]
    classified_df = classify_urls(
        pages(spark, enumerate(url for url, _ in verdicts)),
        create_rule_table(spark, []),
        rules_df,
    )
    assert_same_rows(
        collect_sorted_rows(classified_df.select("url", "verdict")), verdicts
    )


def test_frequent_long_url_yields_only_single_token_rules(spark):
    long_url = "http://long.test/" + "/".join(map(str, range(200)))
    rules_df = mine_rules(
        labelled(
            spark,
            [(long_url, BLOCK), ("http://fine.test/", ALLOW)] * 19
            + [(long_url, ALLOW)],
        )
    )
    block_rules = [
        ([token], BLOCK, 0.95)
        for token in ["host:long", *(f"path:{i}" for i in range(200))]
    ]
    assert_same_rows(
        collect_sorted_rows(rules_df.select("tokens", "verdict", "confidence")),
        [*block_rules, (["host:fine"], ALLOW, 1.0)],
    )
    assert (
        classify_urls(
            pages(spark, [(1, long_url)]), create_rule_table(spark, []), rules_df
        )
        .first()
        .verdict
        == BLOCK
    )
