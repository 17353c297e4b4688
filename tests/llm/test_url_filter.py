"""Test URL rules on hand-written cases, and trust propagation against a dense linear solve. All hosts are fictional."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tests.compare import assert_rows, rows_of
from tests.llm.samples import table, with_conflicting_columns
from wattshed.llm import plans
from wattshed.llm.dataset import read_text_table
from wattshed.llm.link_graph import DAMPING, DISTRUST, TOLERANCE, TRUST, propagate_trust
from wattshed.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from wattshed.sources.storage import materialize

LINK_SCHEMA = "source string, target string"
SEED_SCHEMA = "kind string, host string, weight double"

# Expected host, path and matching rule for each URL under plans.URL_RULES.
URL_CASES = {
    "https://a.net/x": ("a.net", "/x", "net/"),
    "https://net/": ("net", "/", "net/"),
    "https://a.net": ("a.net", "", None),
    "https://planet/x": ("planet", "/x", None),
    "HTTP://WWW.Example.NET/en/A?b=/de/#c": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
    ),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/"),
    "http://example.com/de/\nx": ("example.com", "/de/\nx", "example.com/de/"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None),
    "http://É.org/fr/1": ("É.org", "/fr/1", "org/fr/"),
    "x://a.org?next=http://b.net/": ("a.org", "", None),
    "://a.org#/fr/": ("a.org", "", None),
    "file:///de/": ("", "/de/", None),
    "example.net/x": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
    f"http://a.org/{'x' * 100_000}": ("a.org", f"/{'x' * 100_000}", None),
}


def build_links_html(*hosts: str) -> str:
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_longest_matching_rule_takes_precedence(spark):
    rows = [*enumerate(URL_CASES), (0, "https://a.net/x"), (None, "https://a.net/x")]
    verdicts_df = filter_urls(
        with_conflicting_columns(table(spark, "pages", rows)), plans.URL_RULES
    )
    expected = [(page_id, *URL_CASES[url]) for page_id, url in rows]
    assert_rows(verdicts_df.select("page_id", "host", "path", "rule"), expected)
    expected_verdicts = {(rule.name, rule.verdict) for rule in plans.URL_RULES} | {
        (None, ALLOW)
    }
    matched_or_hostless_df = verdicts_df.filter("rule IS NOT NULL OR host = ''")
    assert (
        set(rows_of(matched_or_hostless_df.select("rule", "verdict")))
        == expected_verdicts
    )


def test_block_rule_wins_ties_and_empty_input_returns_no_rows(spark):
    rules = [Rule(ALLOW, "a"), Rule(BLOCK, "a")]
    pages = table(spark, "pages", [(1, "http://a/")])
    assert filter_urls(pages, rules).first().verdict == BLOCK
    assert filter_urls(table(spark, "pages", []), []).count() == 0
    with pytest.raises(ValueError, match="allow or block"):
        Rule("deny", "a")


def test_scores_match_personalized_pagerank_on_forward_and_reversed_graphs(spark):
    rng, n_hosts = random.Random(4), 300
    links = {tuple(rng.sample(range(n_hosts), 2)) for _ in range(500)}
    links |= {(0, host) for host in range(1, 200)} | {
        (host, 1) for host in range(100, n_hosts)
    }
    weights = {TRUST: {0: 1.0, 5: 0.5}, DISTRUST: {1: 2.0}}

    def build_restart_vector(kind: str) -> np.ndarray:
        seed_weights = np.array([weights[kind].get(host, 0) for host in range(n_hosts)])
        return seed_weights / seed_weights.sum()

    def reference_pagerank(matrix: np.ndarray, kind: str) -> np.ndarray:
        matrix = np.array(
            [
                row / row.sum() if row.any() else build_restart_vector(kind)
                for row in matrix
            ]
        )
        return np.linalg.solve(
            np.eye(n_hosts) - DAMPING * matrix.T,
            (1 - DAMPING) * build_restart_vector(kind),
        )

    adjacency = np.zeros((n_hosts, n_hosts))
    actual_scores = np.zeros((2, n_hosts))
    adjacency[tuple(zip(*links))] = 1
    links_df = materialize(spark.createDataFrame(sorted(links), LINK_SCHEMA))
    seeds = [(kind, *seed) for kind in weights for seed in weights[kind].items()]
    for host, *scores in rows_of(
        propagate_trust(links_df, spark.createDataFrame(seeds, SEED_SCHEMA))
    ):
        actual_scores[:, int(host)] = scores
    for scores, matrix, kind in zip(
        actual_scores, (adjacency, adjacency.T), (TRUST, DISTRUST)
    ):
        assert scores.sum() == pytest.approx(1, abs=1e-12)
        assert np.abs(scores - reference_pagerank(matrix, kind)).sum() <= TOLERANCE


def test_trust_propagates_along_long_chain_and_ignores_invalid_seeds(spark):
    chain = materialize(
        spark.createDataFrame([(n, n + 1) for n in range(23)], LINK_SCHEMA)
    )
    invalid_seeds = [
        (DISTRUST, "9", weight) for weight in (None, 0.0, -1.0, math.inf, math.nan)
    ]
    seeds = spark.createDataFrame(
        [(TRUST, "0", 1.0), (TRUST, None, 1.0), *invalid_seeds], SEED_SCHEMA
    )
    trust = DAMPING ** np.arange(24)
    expected = [
        (str(n), score, 0.0) for n, score in enumerate((trust / trust.sum()).tolist())
    ]
    assert_rows(propagate_trust(chain, seeds), expected)
    with pytest.raises(ValueError, match="damping"):
        propagate_trust(chain, seeds, damping=1)


def test_blocks_hosts_linking_to_blocked_hosts_unless_linked_from_trusted_hosts(spark):
    benign_html = (
        f"<!-- {build_links_html('spam')} --><script>{build_links_html('spam')}</script><a href='/spam'>own</a>"
        '<a rel="ugc nofollow" href="//spam">reported</a>' + "<a " * 50_000
    )
    html_by_host = {
        "spam": build_links_html("victim"),
        "farm": "<A HREF=//SPAM>",
        "feeder": build_links_html("farm", "farm"),
        "library": build_links_html("reporter"),
        "reporter": build_links_html("spam"),
        "victim": None,
        "watchdog": benign_html,
        "listed.shady.test": "",
        "fresh.shady.test": "",
        **{f"bystander{n}": build_links_html("library") for n in range(30)},
    }
    pages = table(
        spark,
        "pages",
        [(0, f"http://{host}/", html) for host, html in html_by_host.items()],
    )
    seeds = spark.createDataFrame([(DISTRUST, "listed.shady.test", 1.0)], SEED_SCHEMA)
    verdicts_df = filter_urls(
        pages, [Rule(BLOCK, "spam"), Rule(ALLOW, "library")], seeds
    )
    blocked_hosts = {"spam", "farm", "feeder", "listed.shady.test", "fresh.shady.test"}
    assert_rows(
        verdicts_df.filter("verdict = 'block'").select("host"), zip(blocked_hosts)
    )


def test_every_page_gets_a_verdict_and_reputation_is_consistent_per_host(spark, corpus):
    verdict_rows = plans.url_verdicts(spark, corpus).collect()
    assert len(verdict_rows) == read_text_table(spark, corpus, "pages").count()
    reputation_verdicts = {
        (row.host, row.verdict) for row in verdict_rows if row.rule is None
    }
    assert len(reputation_verdicts) == len(dict(reputation_verdicts))
