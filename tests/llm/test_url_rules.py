"""Tests that the sweep algorithm selects the same rule for each URL as a brute-force search."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from linehouse.llm import queries, sql
from linehouse.llm.url_rules import apply_url_rules
from linehouse.operators.joins import BROADCAST_LIMIT_CONF_KEY
from tests.building import collect_multiset
from tests.comparing import assert_matches_sql


def run_url_rules(spark, urls, rules, **options):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    return apply_url_rules(
        pages_df,
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        **options,
    )


def test_deeply_nested_rules_across_range_partitions(spark, settings, capsys):
    settings(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    settings({BROADCAST_LIMIT_CONF_KEY: "-1"})
    rng = Random(0)

    def generate_location(max_depth: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "a", "aa", "a-", "é", ""], k=rng.randint(1, max_depth))
        )
        return (
            host,
            ("/" + "".join(rng.choices("xx/.\U0010ffff", k=4)))[
                : rng.randint(0, max_depth + 1)
            ],
        )

    rules = [
        (*generate_location(3), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    locations = [generate_location(4) for _ in range(600)] + [("a.a", "/xx")] * 300

    def find_longest_match(host: str, path: str) -> tuple:
        matching_rules = [
            (h, p, v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        ranked_rules = [(len(h + p), len(h), h + p, v) for h, p, v in matching_rules]
        return max(ranked_rules)[2:] if ranked_rules else (None, "block")

    result_df = run_url_rules(
        spark,
        [f"https://{host}{path}?q=/x" for host, path in locations],
        rules,
        default="block",
    )
    assert collect_multiset(result_df, "host", "path", "rule", "verdict") == Counter(
        location + find_longest_match(*location) for location in locations
    )
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_url_and_rule_edge_cases(spark):
    rules = [
        ("Example.ORG", None, "allow"),
        ("org", "/a/", "block"),
        ("org", "/a/", "allow"),
        (None, "", "block"),
    ]
    expected = {
        "HTTP://WWW.Example.Org/A/#x?y": (
            "www.example.org",
            "/A/",
            "example.org",
            "allow",
        ),
        "x://badexample.org/a/b?next=http://c/": (
            "badexample.org",
            "/a/b",
            "org/a/",
            "block",
        ),
        "://example.org?/a/": ("example.org", "", "example.org", "allow"),
        "http://É.org:80/a/\n": ("É.org:80", "/a/\n", None, "allow"),
        "example.org/a/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert collect_multiset(run_url_rules(spark, expected, rules)) == {
        (url, *result): 1 for url, result in expected.items()
    }


def test_empty_rules_use_default_and_unknown_verdict_raises(spark):
    assert collect_multiset(
        run_url_rules(spark, ["http://a.org/"], []), "rule", "verdict"
    ) == {(None, "allow"): 1}
    with pytest.raises(Exception, match="not maybe"):
        run_url_rules(spark, ["http://a.org/"], [("org", "/", "maybe")])


def test_url_verdicts_query_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_tables), sql.URL_VERDICTS, sample_tables
    )
