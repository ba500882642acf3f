import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest

from lapsewatch.frames import create_local_dataframe
from lapsewatch.llm.queries import SITE_RULES
from lapsewatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_block_rules,
)
from tests.llm.corpus import (
    colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)
from tests.plans import get_plan_text


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate synthetic URLs, labelled as blocked for one host or when two otherwise benign tokens co-occur."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host = rng.choice(["casino", "free", "news", "shop"])
        section = rng.choice(["bonus", "sport", "help"])
        url = f"https://{host}.example.net/{section}/{rng.randrange(99)}?{rng.choice(['ref', 'page'])}=1"
        rows.append((url, host == "casino" or (host, section) == ("free", "bonus")))
    return rows


def tokenize_url(url: str) -> list[str]:
    parts = zip(
        ("host", "path", "query"), re.search(r"://([^/]*)([^?]*)(.*)", url).groups()
    )
    return sorted(
        {
            f"{name}:{word}"
            for name, part in parts
            for word in re.findall("[a-z]+", part)
        }
    )


def labelled(spark, rows):
    return create_local_dataframe(spark, rows, "url string, blocked boolean")


@pytest.fixture(scope="module")
def mined(spark):
    return mine_block_rules(
        labelled(
            spark,
            [
                *generate_labelled_urls(0, 600),
                (None, True),
                ("https://casino.x/", None),
            ],
        )
    )


def collect_rule_supports(rules) -> dict[tuple[str, ...], int]:
    return {tuple(rule.tokens): rule.support for rule in rules.collect()}


def brute_force_rule_supports(
    urls: list[tuple[str, bool]],
) -> dict[tuple[str, ...], int]:
    total_counts = Counter()
    blocked_counts = Counter()
    stack = [((), [(tokenize_url(url), is_blocked) for url, is_blocked in urls])]
    while stack:
        itemset, matches = stack.pop()
        total_counts[itemset], blocked_counts[itemset] = len(matches), sum(
            is_blocked for _, is_blocked in matches
        )
        if blocked_counts[itemset] >= 3:
            extensions = {
                token
                for tokens, _ in matches
                for token in tokens
                if (token,) > itemset[-1:]
            }
            stack += [
                ((*itemset, token), [row for row in matches if token in row[0]])
                for token in extensions
            ]
    del total_counts[()]
    confident_itemsets = {
        tokens
        for tokens in total_counts
        if blocked_counts[tokens] >= max(3, 0.95 * total_counts[tokens])
    }
    return {
        tokens: blocked_counts[tokens]
        for tokens in confident_itemsets
        if confident_itemsets.isdisjoint(
            subset
            for size in range(1, len(tokens))
            for subset in combinations(tokens, size)
        )
    }


def test_mined_rules_match_brute_force(mined):
    assert collect_rule_supports(mined) == brute_force_rule_supports(
        generate_labelled_urls(0, 600)
    )
    assert sorted(collect_rule_supports(mined)) == [
        ("host:casino",),
        ("host:free", "path:bonus"),
    ]


def test_finds_all_rules_in_urls_with_many_tokens(spark):
    rng = random.Random(0)
    paths = [
        "/".join(rng.sample(string.ascii_lowercase, rng.choice([3, 6, 8, 14, 20])))
        for _ in range(60)
    ]
    urls = [(f"http://a.net/{path}", rng.random() < 0.5) for path in paths]
    rules = mine_block_rules(labelled(spark, urls))
    expected = brute_force_rule_supports(urls)
    assert collect_rule_supports(rules) == expected
    assert rules.count() == len(expected) > 10


def test_finds_rule_among_least_predictive_tokens_of_long_url(spark):
    base_url = "http://a.net/" + "/".join("bcdefghijklm")
    urls = [(f"{base_url}/free/bonus", True)] * 10 + [
        (f"{base_url}/free", False),
        (f"{base_url}/bonus", False),
    ]
    urls += [("http://a.net/free", False), ("http://a.net/bonus", False)] * 50
    assert collect_rule_supports(mine_block_rules(labelled(spark, urls))) == {
        ("path:bonus", "path:free"): 10
    }


@pytest.mark.parametrize("filler", ["", "bcdefghijklm"], ids=["short", "long"])
def test_finds_five_token_rule(spark, filler):
    # Synthetic URLs that are labelled as blocked only when all five words co-occur.
    words = ("big", "cash", "free", "now", "win")
    base_url = "/".join(["http://a.net", *filler])
    urls = [("/".join([base_url, *words]), True)] * 5
    urls += [
        ("/".join([base_url, *subset]), False) for subset in combinations(words, 4)
    ]
    assert collect_rule_supports(mine_block_rules(labelled(spark, urls))) == {
        tuple(f"path:{word}" for word in words): 5
    }


def test_classifies_unseen_urls_correctly_without_python_udfs(spark, mined):
    classified_df = classify_urls(
        labelled(spark, generate_labelled_urls(1, 300)), [], mined
    )
    assert all((row.verdict == BLOCK) == row.blocked for row in classified_df.collect())
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_plan_text(classified_df)
    )


def test_longest_site_rule_takes_precedence(spark, mined):
    cases = {
        "http://Casino.EXAMPLE.org/en/2?x#y": (
            "casino.example.org",
            "/en/2",
            "org/",
            ALLOW,
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://casino.org?next=/es/": ("casino.org", "", None, BLOCK),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, ALLOW),
        "a://com/de/\nx://org/": ("com", "/de/\nx://org/", "com/de/", BLOCK),
        "https://a.com/DE/": ("a.com", "/DE/", None, ALLOW),
        "casino.com/de/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = create_local_dataframe(
        spark,
        [(url, 1, 1) for url in cases] * 2,
        "url string, host int, confidence int",
    )
    rows = classify_urls(with_colliding_columns(pages), SITE_RULES, mined).collect()
    result_counts = Counter(
        (row.url, (row.host, row.path, row.rule, row.verdict)) for row in rows
    )
    assert result_counts == dict.fromkeys(cases.items(), 2)
    assert colliding_columns_preserved(rows)


def test_block_rule_overrides_allow_rule_of_equal_length(spark, mined):
    rules = [SiteRule(ALLOW, "a.net", "/"), SiteRule(BLOCK, "net", "/x/")]
    assert (
        classify_urls(labelled(spark, [("http://a.net/x/", None)]), rules, mined)
        .first()
        .verdict
        == BLOCK
    )


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    url = "http://spam.net/" + generate_text(0, 300).replace(" ", "/")
    pages = labelled(spark, [(url, True)] * 50 + [("http://fine.net/", False)] * 50)
    classified_df = classify_urls(pages, [], mine_block_rules(pages))
    assert all((row.verdict == BLOCK) == row.blocked for row in classified_df.collect())


def test_many_cooccurring_uninformative_tokens_produce_no_rules(spark):
    url = "http://mixed.net/" + generate_text(0, 200).replace(" ", "/")
    assert (
        mine_block_rules(
            labelled(spark, [(url, True), (url, False)] * 50), max_tokens=5
        ).collect()
        == []
    )


def test_empty_input_returns_no_rules_or_verdicts(spark):
    rules = mine_block_rules(labelled(spark, []))
    assert (
        rules.collect()
        == classify_urls(labelled(spark, []), SITE_RULES, rules).collect()
        == []
    )
