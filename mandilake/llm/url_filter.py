"""URL filtering by explicit rules and by reputation propagated over the host graph, using only DataFrame operations.

Trust propagates from trusted seed hosts along links, as in TrustRank. Distrust propagates from blocked seeds along
reversed links, to the hosts that link to them. Both are personalised PageRank and are computed in the same jobs.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from mandilake.llm.corpus import enrich_by_key, with_derived_columns
from mandilake.operators.reshape import prepare_for_skew_join, union_by_name
from mandilake.sources.scratch import materialize, stored_result

ALLOW, BLOCK = "allow", "block"

# Hostname keywords for the usual blocklist categories: adult content, gambling, drugs, spam and adverts.
BLOCKED_WORDS = (
    "adult",
    "porn",
    "xxx",
    "bets",
    "betting",
    "casino",
    "gambling",
    "pills",
    "spam",
    "ads",
    "adserver",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class ReputationSettings:
    """Settings for reputation propagation.

    Each host propagates a ``damping`` fraction of its incoming weight, until less than ``tolerance`` of the seed
    weight remains. Scores are relative to the weight of a single seed, so they are comparable across graph sizes.
    A host is blocked if its distrust is at least ``min_distrust`` and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    min_distrust: float = 0.1
    blocked_words: tuple[str, ...] = BLOCKED_WORDS


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust`` to every page.

    The longest rule matching ``url`` applies, with block rules winning ties. Unmatched pages get their host's verdict
    from ``host_reputation``. A null URL, or one without ``://``, has an empty host and path, has no reputation and is
    allowed. Null ``html`` has no links. Duplicate rows each get a verdict.
    """
    pages_with_rule = _with_matching_rule(pages, rules)

    def build_output_columns(match: Column) -> dict[str, Column]:
        scores = {
            name: coalesce(match[name], lit(0.0)) for name in ("trust", "distrust")
        }
        return {"verdict": coalesce("verdict", match["verdict"], lit(ALLOW))} | scores

    hosts = host_reputation(pages, rules, seeds, settings)
    return enrich_by_key(
        pages_with_rule,
        col("host"),
        hosts.withColumnRenamed("host", "key"),
        build_output_columns,
    )


@stored_result
def host_reputation(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Return ``host``, ``trust``, ``distrust`` and ``verdict`` for every host reachable from a seed.

    A host is a seed if the rules allow, or block, more than half of its pages, if its name contains a blocked word,
    or if it is listed in ``seeds`` (``host``, ``verdict``). Blocking takes precedence when these conflict, and a
    blocked seed is always blocked. Links between hosts are deduplicated, and links within a host are ignored.
    """
    pages_with_rule = _with_matching_rule(pages.select("url", "html"), rules).filter(
        "host != ''"
    )
    linked_host = explode_outer(
        array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)))
    )
    edges = materialize(
        pages_with_rule.select("host", linked_host.alias("target"))
        .select("host", _lower_ascii(col("target")).alias("target"))
        .filter("host != target")
        .distinct()
    )
    seed_hosts = materialize(
        _select_seed_hosts(pages_with_rule, edges, seeds, settings.blocked_words)
    )
    weights = {
        verdict: when(col("flow") == verdict, col("weight")).otherwise(0)
        for verdict in (ALLOW, BLOCK)
    }
    scores = (
        _propagate_reputation(seed_hosts, edges, settings)
        .groupBy("host")
        .agg(
            F.sum(weights[ALLOW]).alias("trust"),
            F.sum(weights[BLOCK]).alias("distrust"),
            bool_or((col("flow") == BLOCK) & (col("hop") == 0)).alias("listed"),
        )
    )
    is_blocked = col("listed") | (col("distrust") >= settings.min_distrust) & (
        col("distrust") > col("trust")
    )
    return scores.select(
        "host",
        "trust",
        "distrust",
        when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"),
    )


def _with_matching_rule(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    url = coalesce("url", lit(""))
    parsed = pages.withColumns(
        {
            "host": _lower_ascii(regexp_extract(url, _URL_PATTERN, 1)),
            "path": regexp_extract(url, _URL_PATTERN, 2),
        }
    )

    def match_rule(rule: UrlRule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        result = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), result)

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    best_match = coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
    return with_derived_columns(
        parsed,
        best_match,
        lambda match: {"rule": match["rule"], "verdict": match["verdict"]},
    )


def _select_seed_hosts(
    pages: DataFrame,
    edges: DataFrame,
    seeds: DataFrame | None,
    blocked_words: Sequence[str],
) -> DataFrame:
    """Return one row per seed ``host``, with the verdict it propagates in ``flow``."""
    majority_verdicts = [
        when(2 * count_if(col("verdict") == verdict) > count("*"), verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    candidates = [
        pages.groupBy("host").agg(coalesce(*majority_verdicts).alias("verdict")),
        edges.select(
            col("target").alias("host"), lit(None).cast("string").alias("verdict")
        ),
    ]
    if seeds is not None:
        candidates.append(
            seeds.select(_lower_ascii(col("host")).alias("host"), "verdict").filter(
                "host != ''"
            )
        )
    has_blocked_word = (
        col("host").rlike(
            rf"(^|[.-])({'|'.join(map(re.escape, blocked_words))})($|[.:-])"
        )
        if blocked_words
        else lit(False)
    )
    flow = when(has_blocked_word | bool_or(col("verdict") == BLOCK), BLOCK).when(
        bool_or(col("verdict") == ALLOW), ALLOW
    )
    return (
        union_by_name(candidates)
        .groupBy("host")
        .agg(flow.alias("flow"))
        .filter("flow IS NOT NULL")
    )


def _propagate_reputation(
    seeds: DataFrame, edges: DataFrame, settings: ReputationSettings
) -> DataFrame:
    """Return the propagated ``weight`` per ``flow``, ``host`` and ``hop``. Summing over the hops gives PageRank."""
    transitions = edges.select(lit(ALLOW).alias("flow"), "host", "target").union(
        edges.select(lit(BLOCK), "target", "host")
    )
    edge_weights = transitions.groupBy("flow", "host").agg(
        (settings.damping / count("*")).alias("share")
    )
    transitions = materialize(
        transitions.join(prepare_for_skew_join(edge_weights), ["flow", "host"])
    )
    frontiers = [seeds.select("flow", "host", lit(1.0).alias("weight"))]
    for _ in range(ceil(log(settings.tolerance) / log(settings.damping))):
        contributions = (
            frontiers[-1]
            .join(transitions, ["flow", "host"])
            .groupBy("flow", col("target").alias("host"))
        )
        frontier = materialize(
            contributions.agg(F.sum(col("weight") * col("share")).alias("weight"))
        )
        if frontier.isEmpty():
            break
        frontiers.append(frontier)
    return union_by_name(
        frontier.withColumn("hop", lit(hop)) for hop, frontier in enumerate(frontiers)
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
