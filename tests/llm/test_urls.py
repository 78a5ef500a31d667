"""Tests for URL classification. All hosts and paths are synthetic."""

import re
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from routeledger.llm import queries, urls
from tests.llm.corpus import VOCABULARY, collect_sorted, with_conflicting_columns

LABELLED_SCHEMA = "page_id bigint, url string, is_bad boolean"


def pages(spark, rows):
    return spark.createDataFrame(
        [(page_id, *row) for page_id, row in enumerate(rows)], LABELLED_SCHEMA
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.COM/en/X?q=/a#b": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "https://example.com/en": ("example.com", "/en", "com/", "allow"),
        "https://example.com?x=/en/": ("example.com", "", None, "allow"),
        "x://net/fr/a\nb://c#d": ("net", "/fr/a\nb://c", "net/fr/", "block"),
        "http://É.net/ES/": ("É.net", "/ES/", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        f"http://a.net/es/{'a/' * 5000}": (
            "a.net",
            f"/es/{'a/' * 5000}",
            "net/es/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        pages(spark, [(url, None) for url in cases] * 2),
        "host",
        "template",
        "segment",
        "pages",
    )
    tree = urls.learn_templates(pages_df)
    rows = collect_sorted(
        urls.classify_urls(pages_df, tree, queries.URL_RULES), "page_id"
    )
    assert [
        tuple(row[name] for name in ("host", "path", "rule", "verdict")) for row in rows
    ] == [*cases.values()] * 2
    assert {(row["segment"], row["pages"], row["odd.name"]) for row in rows} == {
        ("clutter",) * 3
    }
    assert urls.classify_urls(pages_df.limit(0), tree).isEmpty()


def test_classifies_unseen_urls_by_template(spark):
    rng = Random(1)

    def sample_page():
        word = rng.choice(VOCABULARY)
        number = rng.randrange(10**6)
        url, bad_prob = rng.choice(
            [
                (f"http://mixed.example/tag/{word}", 0.95),
                (
                    f"http://mixed.example/{rng.choice(['news', 'sport', 'arts'])}/{number}/{word}.html",
                    0.03,
                ),
                (f"http://shop.example/{word}/item-{number}", 0.03),
                (f"http://shop.example/{word}/{rng.getrandbits(64):016x}0/", 0.95),
                (f"http://clean.example/tag/{word}", 0.03),
                (f"http://farm.example/{word}", 0.95),
            ]
        )
        return url, rng.random() < bad_prob, bad_prob > 0.5

    tree = urls.learn_templates(pages(spark, [sample_page()[:2] for _ in range(1200)]))
    assert {row[:2] for row in tree.templates.collect()} == {
        ("mixed.example", "/tag/*"),
        ("mixed.example", "/arts|.../*/*"),
        ("shop.example", "/*/{id}"),
        ("shop.example", "/*/item-{n}"),
        ("clean.example", "/*/*"),
        ("farm.example", "/*"),
    }
    held_out = [sample_page()[::2] for _ in range(500)]
    held_out += [
        ("http://farm.example/a/b/c/d/e/f/g/h", True),
        ("http://unknown.example/tag/a", False),
    ]
    rows = urls.classify_urls(pages(spark, held_out), tree).collect()
    assert Counter((row.verdict == "block") == row.is_bad for row in rows) == {
        True: len(held_out)
    }


def test_purity_smoothing_prevents_blocking_on_a_single_bad_page(spark):
    labelled_rows = [
        ("http://once.example/a", True),
        *[("http://often.example/a", True)] * 20,
        *[("http://fine.example/", False)] * 87,
    ]
    rule = urls.Rule("allow", "often.example", "/b")
    test_df = pages(
        spark,
        [
            (f"http://{host_path}", None)
            for host_path in ("once.example/a", "often.example/a", "often.example/b")
        ],
    )
    rows = collect_sorted(
        urls.classify_urls(
            test_df, urls.learn_templates(pages(spark, labelled_rows)), [rule]
        ),
        "page_id",
    )
    assert [row["verdict"] for row in rows] == ["allow", "block", "allow"]
    assert rows[0]["purity"] == pytest.approx((1 + 5 * (1 + 5 * 0.2) / 6) / 6)


def test_classifies_every_page_without_python_udfs(spark, sample_data, capsys):
    result = queries.filter_urls(spark, sample_data)
    result.explain()
    assert not re.search("Python|Arrow|Pandas|html", capsys.readouterr().out)
    table = pq.read_table(f"{sample_data}/pages.parquet").sort_by("page_id")
    for row, url in zip(
        collect_sorted(result, "page_id"), table["url"].to_pylist(), strict=True
    ):
        host, path = re.match(r"\w+://([^/]*)([^?#]*)", url).groups()
        matching_rules = [
            rule
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        expected = (
            (rule.host + rule.path, rule.verdict)
            if rule
            else (None, "block" if row["purity"] >= 0.7 else "allow")
        )
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (
            host,
            path,
            *expected,
        )
