"""URL filtering with allow and block rules, falling back to host reputation."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from wattshed.llm.frames import text_or_empty
from wattshed.llm.link_graph import DISTRUST, TOLERANCE, TRUST, propagate_trust
from wattshed.operators.filters import union_labelled
from wattshed.operators.skew import find_hot_keys, salted_join
from wattshed.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Captures the host of each link not marked nofollow, sponsored or ugc. Comments and scripts match
# with an empty host, so that links inside them are skipped.
_LINKED_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"|a(?=\s)(?![^<>]*\srel\s*=\s*[\"']?[\w ]*\b(?:nofollow|sponsored|ugc)\b)"
    r"[^<>]*?\shref\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s<>]+))"
)

# Captures a host's registered domain, such as example.org or example.co.uk.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*))(?::\d+)?$"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @classmethod
    def named(cls, verdict: str, name: str) -> Rule:
        """Parse a rule from a name such as ``example.org/news/``."""
        host, _, path = name.partition("/")
        return cls(verdict, host, f"/{path}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    min_distrust: float = 1.0,
    distrust_ratio: float = 2.0,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, trust, distrust`` for every row of ``pages``.

    The longest rule matching a ``url`` takes precedence; ties go to the longer host, then to a
    block rule. Each host is seeded with trust and distrust by the fraction of its pages that rules
    allow and block, in addition to any ``seeds`` (``kind, host, weight``). Both scores propagate
    over the links in ``html``, and between each host and its domain, until they converge to within
    ``tolerance``. They are reported as multiples of the per-host average. A page matching no rule
    is blocked if its host's distrust is at least ``min_distrust`` and more than ``distrust_ratio``
    times its trust.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and
    is allowed. A page with null ``html`` has no links. Duplicate rows are preserved, while links
    are deduplicated. Other columns are ignored.
    """
    parsed = materialize(_parse_pages(pages, rules))
    rule_verdict = col("ruling.verdict")
    hosts = materialize(
        parsed.groupBy("host").agg(
            count("*").alias("n_rows"),
            (count_if(rule_verdict == ALLOW) / count("*")).alias(TRUST),
            (count_if(rule_verdict == BLOCK) / count("*")).alias(DISTRUST),
        )
    )
    rule_seeds = {
        kind: hosts.select("host", col(kind).alias("weight"))
        for kind in (TRUST, DISTRUST)
    }
    all_seeds = union_labelled("kind", rule_seeds)
    if seeds is not None:
        all_seeds = all_seeds.unionByName(seeds.select(*all_seeds.columns))
    all_seeds = all_seeds.filter(col("host") != "")
    scores = propagate_trust(
        materialize(_build_host_links(parsed)), all_seeds, tolerance=tolerance
    )

    n_hosts = hosts.count()
    relative_scores = [
        F.round(zeroifnull(kind) * n_hosts, 6).alias(kind) for kind in (TRUST, DISTRUST)
    ]
    host_scores = (
        hosts.select("host")
        .join(scores, "host", "left")
        .select("host", *relative_scores)
    )
    scored_pages = salted_join(
        parsed.drop("linked"), host_scores, find_hot_keys(hosts, "host")
    )

    trust, distrust = col(TRUST), col(DISTRUST)
    is_distrusted = (distrust >= min_distrust) & (distrust > distrust_ratio * trust)
    verdict = coalesce(rule_verdict, when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
        "verdict"
    )
    return scored_pages.select(
        "page_id", "host", "path", "ruling.rule", verdict, trust, distrust
    )


def _parse_pages(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Extract each page's host, path, matching rule and linked hosts."""
    url = text_or_empty("url")
    linked_hosts = regexp_extract_all(
        text_or_empty("html"), lit(_LINKED_HOST_PATTERN), 1
    )
    parsed = pages.select(
        "page_id",
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        array_distinct(transform(array_remove(linked_hosts, ""), _lower_ascii)).alias(
            "linked"
        ),
    )

    def match_rule(rule: Rule) -> Column:
        result = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(rule.fits(col("host"), col("path")), result)

    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.name), -len(r.host), r.verdict != BLOCK)
    )
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return parsed.withColumn(
        "ruling", coalesce(*map(match_rule, sorted_rules), no_match)
    )


def _build_host_links(parsed: DataFrame) -> DataFrame:
    """Return the distinct edges of the host graph.

    A new subdomain has no links yet, so each host is also linked to and from its registered domain.
    """
    html_links = parsed.select("host", explode("linked"))
    domain_links = (
        parsed.select("host")
        .distinct()
        .select("host", regexp_extract("host", _DOMAIN_PATTERN, 1))
    )
    domain_links = domain_links.toDF("source", "target")
    links = domain_links.union(domain_links.select("target", "source")).union(
        html_links
    )
    return links.filter("source != '' AND target != '' AND source != target").distinct()


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
