"""Test URL rules against hand-written cases and reputation against exact PageRank. All hosts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from mandilake.llm.queries import URL_RULES
from mandilake.llm.url_filter import ReputationSettings, filter_urls
from tests.llm.corpora import assert_extra_columns_preserved, table


def pages(spark, rows):
    return table(spark, rows, url=pa.string(), html=pa.string())


def test_rule_matching_and_edge_case_urls(spark):
    expected = {
        "https://A.Example.ORG/en/12?x#y": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://É.com/de/?next=ftp://x.org/": ("É.com", "/de/", "com/de/", "block"),
        "http://x.com/DE/": ("x.com", "/DE/", None, "allow"),
        "http://bare.org#/": ("bare.org", "", None, "allow"),
        "http://big-casino.net/"
        + "a" * 50_000: ("big-casino.net", "/" + "a" * 50_000, None, "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = filter_urls(
        pages(spark, [(url, None) for url in expected] * 2), URL_RULES
    ).collect()
    assert len(result) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in result
    } == expected
    assert_extra_columns_preserved(result)


def test_trust_propagates_forward_and_distrust_backward(spark):
    links = {
        "good.org": ["friend.net"],
        "friend.net": ["good.org", "listed.net", "friend.net"],
        "farm.net": ["listed.net", "listed.net"],
        "feeder.net": ["farm.net"],
        "listed.net": ["victim.net"],
        "victim.net": [],
    }
    html = {
        host: "".join(f"<A id=x HREF='//{dst.upper()}/p'>" for dst in targets)
        for host, targets in links.items()
    }
    pages_df = pages(
        spark,
        [
            (f"https://{host}/", body + '<a href="/home">')
            for host, body in html.items()
        ],
    )
    seeds = table(
        spark, [("listed.net", "block")], host=pa.string(), verdict=pa.string()
    )
    settings = ReputationSettings(damping=0.5, tolerance=0.02)
    rows_by_host = {
        row.host: row
        for row in filter_urls(pages_df, URL_RULES, seeds, settings).collect()
    }

    edges = np.array(
        [
            [dst in targets and dst != host for dst in links]
            for host, targets in links.items()
        ]
    )
    for score_column, seed, adjacency in (
        ("trust", "good.org", edges),
        ("distrust", "listed.net", edges.T),
    ):
        transitions = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(len(links)) - 0.5 * transitions.T, [host == seed for host in links]
        )
        assert [rows_by_host[host][score_column] for host in links] == pytest.approx(
            expected, abs=0.02
        )
    assert {host for host, row in rows_by_host.items() if row.verdict == "block"} == {
        "listed.net",
        "farm.net",
        "feeder.net",
    }
