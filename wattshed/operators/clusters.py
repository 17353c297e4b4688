"""Clustering of meters by normalized daily load profile.

Implements k-means with k-means++ initialization as DataFrame aggregations. Unlike MLlib, it
updates all restarts in one scan per iteration and derives its randomness from hashes of the meter
ids, so the result does not depend on input partitioning.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    from_json,
    lit,
    log,
    map_from_entries,
    max_by,
    pmod,
    posexplode,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zip_with,
)

from wattshed.operators.base_load import HOURS, collect_hourly_cells, sum_over_cells
from wattshed.sources.storage import materialize

Centroids = list[list[float]]

MIN_HOURS = 12
MAX_ITERATIONS = 1000

# A run has converged when an iteration lowers its cost by less than this fraction.
TOLERANCE = 1e-4


@dataclass
class KMeansRun:
    """State of one k-means run: the last assignment's centroids and the resulting cluster means."""

    centres: Centroids
    means: Centroids
    cost: float = math.inf
    gain: float = math.inf

    def is_improving(self) -> bool:
        return self.gain > TOLERANCE * self.cost


def load_profiles(readings: DataFrame) -> DataFrame:
    """Return each meter's 24 hourly means normalized by their mean ``level``.

    Missing hours are filled with 1. Meters with data for fewer than half of the hours, or without
    a positive level, are excluded.
    """
    level = col("level")
    meters = collect_hourly_cells(readings).select(
        "meter_id",
        size("cells").alias("n_hours"),
        (sum_over_cells(lambda cell: cell["avg_power"]) / size("cells")).alias("level"),
        map_from_entries("cells").alias("means"),
    )
    # Round so that identical profiles compare equal regardless of floating-point summation order.
    profile = transform(
        lit(list(HOURS)),
        lambda hour: coalesce(
            F.round(try_element_at("means", hour) / level, 12), lit(1.0)
        ),
    )
    is_valid = (col("n_hours") >= MIN_HOURS) & (level > 0) & (level < math.inf)
    return meters.filter(is_valid).select(
        "meter_id", "n_hours", "level", profile.alias("profile")
    )


def load_profile_clusters(
    readings: DataFrame, k: int = 4, restarts: int = 10
) -> DataFrame:
    """Return each meter's cluster and its distance from that cluster's mean profile.

    Clusters are numbered in order of the peak hour of their mean profile.
    """
    profiles = materialize(load_profiles(readings))
    best_run = fit_clusters(profiles, k, restarts)
    by_peak_hour = sorted(
        range(k), key=lambda n: (_peak_hour(best_run.means[n]), best_run.means[n])
    )
    nearest = col("nearest")
    return (
        _assign_clusters(
            profiles.withColumn("centres", _nested_literal(best_run.centres, 2))
        )
        .withColumn("mean", _nested_literal(best_run.means, 2)[nearest])
        .select(
            "meter_id",
            "n_hours",
            "level",
            lit([by_peak_hour.index(n) for n in range(k)])[nearest].alias("cluster"),
            sqrt(_squared_distance(col("mean"))).alias("distance"),
        )
    )


def fit_clusters(profiles: DataFrame, k: int, restarts: int) -> KMeansRun:
    """Run Lloyd's algorithm to convergence ``restarts`` times and return the lowest-cost run."""
    runs = [
        KMeansRun(centroids, centroids)
        for centroids in _init_centroids(profiles, k, restarts)
    ]
    mean_profile = array(*[avg(col("profile")[hour]) for hour in HOURS])
    active_runs = runs
    for _ in range(MAX_ITERATIONS):
        # Only k rows per run are collected to the driver.
        clusters = (
            _assign_clusters(
                _explode_runs(profiles, [run.means for run in active_runs])
            )
            .groupBy("attempt", "nearest")
            .agg(mean_profile.alias("mean"), F.sum("cost").alias("cost"))
            .collect()
        )
        for run_index, run in enumerate(active_runs):
            run_clusters = {
                row.nearest: row for row in clusters if row.attempt == run_index
            }
            cost = math.fsum(row.cost for row in run_clusters.values())
            run.centres, run.cost, run.gain = run.means, cost, run.cost - cost
            run.means = [
                run_clusters[n].mean if n in run_clusters else run.centres[n]
                for n in range(k)
            ]
        active_runs = [run for run in active_runs if run.is_improving()]
        if not active_runs:
            # Runs with the same clusters differ only by floating-point error; pick the first.
            return min(runs, key=lambda run: float(f"{run.cost:.9e}"))
    raise RuntimeError(f"k-means did not converge in {MAX_ITERATIONS} iterations")


def _init_centroids(profiles: DataFrame, k: int, restarts: int) -> list[Centroids]:
    """Sample ``k`` initial centroids per restart using k-means++.

    Each profile is weighted by its squared distance to the nearest centroid chosen so far. Taking
    the row with the largest weight divided by an exponential variate gives that weighted sample.
    """
    centroids_by_run: list[Centroids] = [[] for _ in range(restarts)]
    for n_sampled in range(k):
        candidates = _explode_runs(profiles, centroids_by_run)
        weight = lit(1.0)
        if n_sampled:
            candidates = _assign_clusters(candidates)
            weight = col("cost")
        uniform = (
            pmod(xxhash64("meter_id", "attempt", lit(n_sampled)), 2**52) + 0.5
        ) / 2**52
        priority = struct(weight / -log(uniform), "meter_id")
        sampled = dict(
            candidates.groupBy("attempt").agg(max_by("profile", priority)).collect()
        )
        for run_index, centroids in enumerate(centroids_by_run):
            centroids.append(sampled.get(run_index, [1.0 for _ in HOURS]))
    return centroids_by_run


def _explode_runs(profiles: DataFrame, centroids_by_run: list[Centroids]) -> DataFrame:
    runs = posexplode(_nested_literal(centroids_by_run, 3)).alias("attempt", "centres")
    return profiles.select("*", runs)


def _assign_clusters(profiles: DataFrame) -> DataFrame:
    """Add the index of the ``nearest`` of ``centres``, and its squared distance as ``cost``."""
    candidates = transform(
        "centres",
        lambda centroid, n: struct(
            _squared_distance(centroid).alias("cost"), n.alias("nearest")
        ),
    )
    return profiles.withColumn("choice", array_min(candidates)).select("*", "choice.*")


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _nested_literal(values: list, depth: int) -> Column:
    return from_json(lit(json.dumps(values)), "array<" * depth + "double" + ">" * depth)


def _peak_hour(profile: list[float]) -> int:
    return max(HOURS, key=lambda hour: round(profile[hour], 9))
