import re

import numpy as np
import pytest

from tests.llm.corpora import table
from tests.support import assert_same_rows, written_plans
from tillwise.llm.queries import URL_RULES
from tillwise.llm.url_filter import filter_urls, propagate_trust

# All URLs and pages are synthetic test data.
PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_longest_matching_rule_takes_precedence(spark, scattered):
    cases = {
        "https://WWW.Example.com/en/a?x=/y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/#top": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://É.net/fr/\nb://c": ("É.net", "/fr/\nb://c", "net/fr/", "block"),
        "http://other.net/fr": ("other.net", "/fr", None, "allow"),
        "http://bare.com?q=/": ("bare.com", "", None, "allow"),
        "http://port.com:80/": ("port.com:80", "/", None, "allow"),
        f"http://{'a.' * 20_000}net/es/": (
            f"{'a.' * 20_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = table(
        spark,
        [(page_id, url, None) for url in cases for page_id in (None, 1, 1)],
        PAGES_SCHEMA,
    )
    rules = table(
        spark,
        [
            *URL_RULES,
            ("net", "/fr/", "allow"),
            (None, "/", "block"),
            ("com", "/", None),
        ],
        RULES_SCHEMA,
    )
    expected = [
        (page_id, *fields) for fields in cases.values() for page_id in (None, 1, 1)
    ]
    assert_same_rows(filter_urls(pages, rules).drop("trust", "distrust"), expected)


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    html = {
        "good.edu": '<a href="https://vouched.org/x">',
        "vouched.org": "<A class=x HREF='//two.spam'>",
        "farm.org": '<a href="http://ONE.spam/"><a href=http://two.spam><a href="/own"><a href="//farm.org">',
        "feeder.org": '<a\nhref = "http://farm.org?x">',
        "one.spam": '<a href="http://victim.org">',
        "victim.org": '<!-- <a href="//one.spam"> --><script>"<a href=//one.spam>"</script>'
        + "<a " * 50_000,
    }
    pages = table(
        spark,
        [(i, f"http://{host}/", page) for i, (host, page) in enumerate(html.items())],
        PAGES_SCHEMA,
    )
    result_df = filter_urls(
        pages,
        table(spark, [("edu", "/", "allow"), ("spam", None, "block")], RULES_SCHEMA),
    )
    blocked_hosts = {"one.spam", "farm.org", "feeder.org"}
    expected = [(host, "block" if host in blocked_hosts else "allow") for host in html]
    assert_same_rows(result_df.select("host", "verdict"), expected)


@pytest.mark.parametrize("slice_edges", [100_000, 3])
def test_trust_scores_match_dense_linear_solve(spark, scattered, slice_edges):
    rng = np.random.default_rng(2)
    weights = rng.integers(1, 9, (40, 40)) * (rng.random((40, 40)) < 0.06)
    weights[5:25, 0] = 3
    seeds = rng.random((40, 2)) * (rng.random((40, 2)) < 0.2)
    edges = [
        (str(src), str(dst), int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    seed_rows = [(str(host), *row) for host, row in enumerate(seeds)]
    result_df = propagate_trust(
        table(spark, edges, "source string, target string, weight long"),
        table(spark, seed_rows, "host string, trust double, distrust double"),
        damping=0.5,
        slice_edges=slice_edges,
    )
    scores = np.zeros((40, 2))
    for host, *host_scores in result_df.collect():
        scores[int(host)] = host_scores
    for kind, adjacency in enumerate([weights, weights.T]):
        transitions = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        assert scores[:, kind] == pytest.approx(
            np.linalg.solve(np.eye(40) - 0.5 * transitions.T, seeds[:, kind]), abs=3e-4
        )


def test_later_iterations_shuffle_scores_but_not_edges(spark, scattered):
    edges = table(
        spark,
        [("a", "b", 1), ("b", "c", 1)],
        "source string, target string, weight long",
    )
    with written_plans() as plans:
        propagate_trust(
            edges,
            table(
                spark, [("a", 1.0, 0.0)], "host string, trust double, distrust double"
            ),
        )
    last_plan = [plan for plan in plans if "InMemoryTableScan" in plan][-1]
    assert (
        len(
            re.findall(
                r"hashpartitioning\(kind#\d+, host#\d+, slice#.*ENSURE_REQUIREMENTS",
                last_plan,
            )
        )
        == 1
    )


def test_handles_empty_pages_or_rules(spark):
    assert filter_urls(
        table(spark, [], PAGES_SCHEMA), table(spark, URL_RULES, RULES_SCHEMA)
    ).isEmpty()
    result_df = filter_urls(
        table(spark, [(1, "http://a.org/", "")], PAGES_SCHEMA),
        table(spark, [], RULES_SCHEMA),
    )
    assert_same_rows(result_df, [(1, "a.org", "/", None, "allow", 0.0, 0.0)])
