"""Workload segmentation with k-means.

All restarts are fitted together on the full dataset: one aggregation samples the next k-means++ centroid for every
restart (Arthur and Vassilvitskii, 2007), and one aggregation runs an iteration of every unconverged restart.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame

from caseflow.functions.sql import literal, named_columns
from caseflow.operators.scaling import z_score_columns
from caseflow.schema import SEED

CLUSTER_MEASURES = ("resolution_time_hrs", "total_handoffs", "total_wait_hours")
SCALED_COLUMNS = tuple(f"z_{measure}" for measure in CLUSTER_MEASURES)

CLUSTERS = 3
STARTS = 10

# A restart has converged once at most this fraction of tickets changes cluster in an iteration.
CONVERGENCE_TOLERANCE = 0.001

Centres = list[list[float]]

# Pads restarts that have fewer than k centroids. It is never the nearest centroid to any point.
_SENTINEL_CENTRE = [float("inf")] * len(SCALED_COLUMNS)


def _distance(centroid: Sequence[str]) -> str:
    """Build SQL for a point's squared Euclidean distance to a centroid given as SQL expressions."""
    return " + ".join(
        f"({column} - {coord}) * ({column} - {coord})"
        for column, coord in zip(SCALED_COLUMNS, centroid)
    )


def _least(distances: Sequence[str]) -> str:
    return f"least({', '.join(distances)}, 1e100)"


def _argmin(distances: Sequence[str]) -> str:
    """Build SQL for the index of the minimum distance. Ties resolve to the lowest index."""
    return f"CASE {_least(distances)} {' '.join(f'WHEN {expr} THEN {index}' for index, expr in enumerate(distances))} END"


def _with_nearest_centres(
    points: DataFrame, k: int, **centroid_sets: dict[int, Centres]
) -> DataFrame:
    """Replicate each point per ``start``, adding ``<name>_cluster`` and ``<name>_distance`` for each centroid set.

    Centroids are inlined from a constant array, so the generated code does not depend on their values.
    """
    fields_by_start = {start: [f"{start} AS start"] for start in centroid_sets["now"]}
    distances = {}
    nearest_exprs = {}
    for name, centroids_by_start in centroid_sets.items():
        coord_columns = {
            f"{name}{n}": [f"{name}{n}_{column}" for column in SCALED_COLUMNS]
            for n in range(k)
        }
        for start, fields in fields_by_start.items():
            values = zip(
                chain(*centroids_by_start[start], *[_SENTINEL_CENTRE] * k),
                chain(*coord_columns.values()),
            )
            fields += [f"{literal(value)} AS {column}" for value, column in values]
        distances |= {
            column: _distance(centroid) for column, centroid in coord_columns.items()
        }
        nearest_exprs |= {
            f"{name}_cluster": _argmin(list(coord_columns)),
            f"{name}_distance": _least(list(coord_columns)),
        }
    rows = ", ".join(
        f"struct({', '.join(fields)})" for fields in fields_by_start.values()
    )
    replicated = points.selectExpr("*", f"inline(array({rows}))")
    return replicated.select("*", *named_columns(**distances)).select(
        "*", *named_columns(**nearest_exprs)
    )


def _seed_missing_centres(
    points: DataFrame, restarts: dict[int, Centres], k: int
) -> dict[int, Centres]:
    """Add centroids by k-means++ sampling until each restart has ``k`` or runs out of distinct points."""
    restarts, pending = dict(restarts), {
        start: centroids for start, centroids in restarts.items() if len(centroids) < k
    }
    while pending:
        step = min(map(len, pending.values()))
        sampling_key = f"-log((shiftrightunsigned(xxhash64(draw, start, {step}), 12) + 0.5D) / {2**52}) / now_distance"
        sampled = (
            _with_nearest_centres(points, k, now=pending)
            .filter("now_distance > 1e-22")
            .groupBy("start")
            .agg(
                *named_columns(
                    **{
                        column: f"min_by({column}, {sampling_key})"
                        for column in SCALED_COLUMNS
                    }
                )
            )
        )
        extended = {
            start: [*pending[start], point] for start, *point in sampled.collect()
        }
        restarts, pending = restarts | extended, {
            start: centroids
            for start, centroids in extended.items()
            if len(centroids) < k
        }
    return restarts


def _best_start(
    points: DataFrame, k: int, num_starts: int
) -> tuple[Centres, Centres] | None:
    """Return the centroids and cluster means of the lowest-cost restart, or None if there are no points."""
    previous = {start: [] for start in range(num_starts)}
    current = {
        start: centroids
        for start, centroids in _seed_missing_centres(points, previous, k).items()
        if centroids
    }
    converged = []
    # Round away floating-point differences caused by summation order, so reruns are deterministic.
    aggregates = named_columns(
        mean=f"array({', '.join(f'round(avg({column}), 12)' for column in SCALED_COLUMNS)})",
        tickets="count(*)",
        moved="count_if(now_cluster <> before_cluster)",
        cost="sum(now_distance)",
    )
    while current:
        assigned = _with_nearest_centres(points, k, now=current, before=previous)
        clusters_by_start, unconverged = defaultdict(list), {}
        for row in sorted(
            assigned.groupBy("start", "now_cluster").agg(*aggregates).collect()
        ):
            clusters_by_start[row.start].append(row)
        for start, clusters in clusters_by_start.items():
            ticket_count, moved_count, cost = (
                sum(row[name] for row in clusters)
                for name in ("tickets", "moved", "cost")
            )
            if previous[start] and moved_count <= CONVERGENCE_TOLERANCE * ticket_count:
                converged.append(
                    (
                        round(cost / ticket_count, 9),
                        start,
                        previous[start],
                        current[start],
                    )
                )
            else:
                unconverged[start] = [row.mean for row in clusters]
                previous[start] = (
                    current[start] if len(clusters) == len(current[start]) else []
                )
        to_reseed = {
            start: means for start, means in unconverged.items() if not previous[start]
        }
        current = unconverged | _seed_missing_centres(points, to_reseed, k)
    return min(converged)[2:] if converged else None


@dataclass(frozen=True)
class WorkloadClusters:
    """A fitted k-means model: feature scaling expressions, the centroids used for assignment, and cluster means."""

    axes: list[Column]
    centres: Centres
    means: Centres

    @classmethod
    def fit(
        cls,
        feature_store: DataFrame,
        k: int = CLUSTERS,
        seed: int = SEED,
        num_starts: int = STARTS,
    ) -> WorkloadClusters:
        """Fit the model on all tickets in ``feature_store``, which is scanned several times."""
        scaled_features = z_score_columns(feature_store, CLUSTER_MEASURES)
        points = feature_store.select(
            *scaled_features, *named_columns(draw=f"xxhash64({seed}L, number)")
        )
        origin = [[0.0] * len(SCALED_COLUMNS)]
        return cls(
            scaled_features, *(_best_start(points, k, num_starts) or (origin, origin))
        )

    def assign(self, tickets: DataFrame) -> DataFrame:
        """Add ``SCALED_COLUMNS``, ``workload_cluster`` and the ``squared_distance`` to the cluster mean."""
        centroid_distances, mean_distances = (
            [_distance(list(map(literal, point))) for point in points]
            for points in (self.centres, self.means)
        )
        return (
            tickets.select("*", *self.axes)
            .selectExpr("*", f"{_argmin(centroid_distances)} AS workload_cluster")
            .selectExpr(
                "*",
                f"array({', '.join(mean_distances)})[workload_cluster] AS squared_distance",
            )
        )


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and unscaled feature averages. Null times are excluded from the averages."""
    return clustered.groupBy("workload_cluster").agg(
        *named_columns(
            tickets="count(*)",
            timed_tickets="count(resolution_time_hrs)",
            avg_resolution_hrs="avg(resolution_time_hrs)",
            avg_handoffs="avg(total_handoffs)",
            avg_wait_hours="avg(total_wait_hours)",
        )
    )
