"""Tests for URL filtering. All URLs here are synthetic."""

import pytest
from pyspark.sql.functions import col

from halfspace.llm import queries
from halfspace.llm.url_filter import TreeSettings, classify_urls, learn_templates
from tests.llm.corpus import WORDS, uses_python_udf, with_conflicting_columns
from tests.rows import make_df, values


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, is_bad boolean", rows)
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?q=/x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.org?x=/": ("a.org", "", None, "allow"),
        "http://a.org:80/": ("a.org:80", "/", None, "allow"),
        "://com/de/://b.org/": ("com", "/de/://b.org/", "com/de/", "block"),
        "x://É.Com/fr/\n"
        + "é" * 100_000: ("É.com", "/fr/\n" + "é" * 100_000, "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_pages_df(
        spark,
        [
            *((n, url, None) for n, url in enumerate(cases)),
            (None, None, None),
            (None, None, None),
        ],
    )
    classified_df = classify_urls(
        pages_df, learn_templates(pages_df, rules=queries.URL_RULES), queries.URL_RULES
    )
    actual = values(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == [*cases.values(), cases[None], cases[None]]
    assert not uses_python_udf(classified_df)


@pytest.mark.usefixtures("many_partitions")
def test_templates_generalize_merge_and_block_by_smoothed_purity(spark):
    labelled_urls = [
        *(
            (f"http://a.net/tag/{word}/feed", n % 3 == 0 or None)
            for n, word in enumerate(WORDS[:60])
        ),
        *((f"http://a.net/news/{n}.html", False) for n in range(60)),
        *(
            (f"http://b.net/{section}/{n}", n < 9)
            for section in ("red", "blue")
            for n in range(10)
        ),
        ("http://c.net/0123456789abcdef0123/x", True),
        ("http://d.net/a/b/c/d/e", None),
    ]
    pages_df = make_pages_df(
        spark, [(n, *labelled_url) for n, labelled_url in enumerate(labelled_urls)]
    )
    templates = learn_templates(
        pages_df, col("is_bad"), settings=TreeSettings(max_depth=3)
    )
    classified_df = classify_urls(
        pages_df.union(make_pages_df(spark, [(-1, "http://new.net/", None)])), templates
    )
    assert values(
        classified_df.groupBy("host", "template", "verdict").count(),
        "host",
        "template",
        "verdict",
        "count",
    ) == [
        ("a.net", "/news/{n}.html", "allow", 60),
        ("a.net", "/tag/*/feed", "block", 60),
        ("b.net", "/*/{n}", "block", 20),
        ("c.net", "/{id}/x", "allow", 1),
        ("d.net", "/a/b/c/**", "allow", 1),
        ("new.net", None, "allow", 1),
    ]


def test_empty_input_returns_no_rows(spark):
    pages_df = make_pages_df(spark, [])
    assert classify_urls(pages_df, learn_templates(pages_df)).collect() == []


def test_query_classifies_every_page_and_blocks_spam_by_template(spark, data_dir):
    dataset_dir = data_dir / "sf0.1"
    classified_df = queries.url_verdicts(spark, dataset_dir)
    assert values(classified_df, "page_id") == values(
        queries.read_table(spark, dataset_dir, "pages"), "page_id"
    )
    blocked_hosts = set(
        values(classified_df.filter("rule IS NULL AND verdict = 'block'"), "host")
    )
    assert blocked_hosts and all(
        any(word in host for word in queries.SPAM_WORDS) for host in blocked_hosts
    )
