"""Test the sweep-based URL filter against brute-force matching of every rule to every URL."""

import random
import re

from peerlake.llm.url_filter import apply_url_rules
from tests.llm.support import ascii_lower, sort_rows, with_conflicting_columns

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.net", "/en/private", "block"),
]


def collect_verdicts(spark, urls, rules, **options) -> list[tuple]:
    pages_df = spark.createDataFrame(urls, "page_id long, url string")
    rules_df = spark.createDataFrame(rules, "host string, path string, verdict string")
    return sort_rows(
        apply_url_rules(
            with_conflicting_columns(pages_df, "host", "point"), rules_df, **options
        ).collect()
    )


def reference_verdict(url: str | None, rules) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = ascii_lower(host)
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for domain, prefix, verdict in rules
        if (not domain or f".{host}".endswith(f".{domain}")) and path.startswith(prefix)
    ]
    return host, path, *(max(matching_rules)[3:] if matching_rules else (None, "allow"))


def test_known_examples_and_edge_case_urls(spark):
    english_rule = "example.net/en/"
    private_rule = "example.net/en/private"
    cases = {
        "https://Blog.EXAMPLE.net/en/a?x=/": (
            "blog.example.net",
            "/en/a",
            english_rule,
            "allow",
        ),
        "http://example.net/en/private": (
            "example.net",
            "/en/private",
            private_rule,
            "block",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://a.net/EN/\n#/en/": ("a.net", "/EN/\n", "net/", "block"),
        "http://a.net?/": ("a.net", "", None, "allow"),
        "http://É.net.org/r/http://a.net/": (
            "É.net.org",
            "/r/http://a.net/",
            None,
            "allow",
        ),
        "://a.net/" + "x" * 100_000: ("a.net", "/" + "x" * 100_000, "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = [(page_id, url) for url in cases for page_id in (1, 1, None)]

    assert collect_verdicts(spark, urls, RULES) == sort_rows(
        (page_id, *cases[url]) for page_id, url in urls
    )


def test_many_nested_and_conflicting_rules_with_a_hot_url(spark):
    rng = random.Random(3)

    def generate_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    rules += [("", "/yyy", "block"), ("b.b", "", "block")]
    urls = [
        (n, "http://" + ("".join(generate_host_and_path()) if n % 3 else "a.b/x"))
        for n in range(1500)
    ]

    expected = sort_rows(
        (page_id, *reference_verdict(url, rules)) for page_id, url in urls
    )
    assert collect_verdicts(spark, urls, rules) == expected


def test_handles_null_rule_fields_and_empty_inputs(spark):
    urls = [(1, "http://a.net/"), (2, "http://b.org")]
    rules = [(None, "/", "allow"), ("net", "/", None), ("ORG", None, "allow")]

    assert collect_verdicts(spark, urls, rules, default="block") == [
        (1, "a.net", "/", None, "block"),
        (2, "b.org", "", "org", "allow"),
    ]
    assert [row[3:] for row in collect_verdicts(spark, urls, [])] == [
        (None, "allow")
    ] * 2
    assert collect_verdicts(spark, [], RULES) == []
