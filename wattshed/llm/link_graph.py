"""Propagate trust and distrust scores from seed hosts over the host link graph.

Good sites seldom link to bad ones. Trust therefore propagates forward from trusted seeds, as
personalised PageRank (Gyongyi et al., "Combating Web Spam with TrustRank", 2004), and distrust
backward from blocked seeds (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from wattshed.llm.frames import store_bucketed
from wattshed.operators.filters import union_labelled
from wattshed.operators.skew import replicate_hot_keys, add_salt, find_hot_keys
from wattshed.session import shuffle_partitions
from wattshed.sources.storage import materialize

TRUST, DISTRUST = "trust", "distrust"

DAMPING = 0.85
TOLERANCE = 1e-4

# Checkpointing the scores bounds the query plan size and the recomputation after an executor loss.
_STEPS_PER_CHECKPOINT = 4

_NODE_KEY = ["kind", "host"]
_SALTED_NODE_KEY = [*_NODE_KEY, "slice"]


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``host, trust, distrust``, iterated to convergence. Omitted hosts score 0 on both.

    ``links`` is a materialised table of distinct ``source, target`` pairs, and ``seeds`` one of
    ``kind, host, weight``. Seeds without a host or a positive, finite weight are skipped. Each
    score sums to 1 over all hosts, or is 0 everywhere if it has no seeds. This final normalisation
    is equivalent to redistributing the score of dangling nodes to the seeds. The L1 error over all
    hosts is at most ``tolerance``. It shrinks by a factor of ``damping`` with every step, so no
    iteration limit is needed.
    """
    if not (0 <= damping < 1 and tolerance >= 1e-12):
        raise ValueError(
            "damping must be from 0 to below 1, and tolerance at least 1e-12"
        )
    restarts = seeds.select(
        *_NODE_KEY, col("weight").cast("double").alias("score")
    ).dropna()
    restarts = restarts.filter((col("score") > 0) & (col("score") < math.inf))
    walk = _RandomWalk(links, restarts, damping)

    scores = walk.advance(restarts)
    for n_checkpoints in count(1):
        totals, error = walk.measure(scores)
        if error <= tolerance:
            break
        # Extrapolate at the second checkpoint, once the initial transient from the seeds has
        # decayed and the slowly converging components dominate.
        scores = walk.advance(
            walk.extrapolate(scores) if n_checkpoints == 2 else scores
        )

    def normalize_score(kind: str) -> Column:
        host_score = F.sum(when(col("kind") == kind, col("score")))
        return zeroifnull(host_score / totals.get(kind, 1)).alias(kind)

    return scores.groupBy("host").agg(normalize_score(TRUST), normalize_score(DISTRUST))


class _RandomWalk:
    """Power iteration over edges salted and bucketed once, so each step shuffles only scores."""

    def __init__(self, links: DataFrame, restarts: DataFrame, damping: float):
        forward = links.select(col("source").alias("host"), col("target").alias("next"))
        backward = links.select(
            col("target").alias("host"), col("source").alias("next")
        )
        edges = union_labelled("kind", {TRUST: forward, DISTRUST: backward})
        degrees = materialize(
            edges.groupBy(*_NODE_KEY).agg(F.count("*").alias("n_rows"))
        )

        self.hubs = find_hot_keys(degrees, *_NODE_KEY)
        transitions = add_salt(edges, self.hubs).join(
            replicate_hot_keys(degrees, self.hubs), _SALTED_NODE_KEY
        )
        transitions = transitions.select(
            *_SALTED_NODE_KEY, "next", (damping / col("n_rows")).alias("share")
        )
        n_buckets = shuffle_partitions(links.sparkSession)
        self.shares = store_bucketed(
            transitions.repartition(*_SALTED_NODE_KEY), _SALTED_NODE_KEY, n_buckets
        )
        self.restarts = restarts
        self.decay = damping**_STEPS_PER_CHECKPOINT

    def advance(self, scores: DataFrame) -> DataFrame:
        """Run one checkpoint interval and materialise each node's ``score`` and its delta, ``gain``."""
        previous_scores = scores.select(*_NODE_KEY, col("score").alias("before"))
        total = zeroifnull(F.sum("score"))
        for _ in range(_STEPS_PER_CHECKPOINT - 1):
            scores = (
                self._arrivals(scores).groupBy(*_NODE_KEY).agg(total.alias("score"))
            )
        combined = self._arrivals(scores).unionByName(
            previous_scores, allowMissingColumns=True
        )
        gain = (total - zeroifnull(F.sum("before"))).alias("gain")
        return materialize(combined.groupBy(*_NODE_KEY).agg(total.alias("score"), gain))

    def measure(self, scores: DataFrame) -> tuple[dict[str, float], float]:
        """Return the total score per kind and an error bound for the normalised scores."""
        sums = (
            scores.groupBy("kind").agg(F.sum("score"), F.sum(F.abs("gain"))).collect()
        )
        relative_change = max((gain / total for _, total, gain in sums), default=0)
        return {
            kind: total for kind, total, _ in sums
        }, 2 * relative_change * self.decay / (1 - self.decay)

    def extrapolate(self, scores: DataFrame) -> DataFrame:
        """Add all remaining gains, assuming they form a geometric series with ratio ``decay``.

        This holds within groups of hosts with no outgoing links, which are the slowest to converge
        (Haveliwala et al., "Computing PageRank using Power Extrapolation", 2003). Elsewhere it
        overshoots, and later iterations correct the error.
        """
        remaining_gain = col("gain") * self.decay / (1 - self.decay)
        return scores.withColumn("score", col("score") + remaining_gain)

    def _arrivals(self, scores: DataFrame) -> DataFrame:
        contributions = self.shares.join(
            replicate_hot_keys(scores, self.hubs), _SALTED_NODE_KEY
        ).select(
            "kind",
            col("next").alias("host"),
            (col("score") * col("share")).alias("score"),
        )
        return contributions.unionByName(self.restarts)
