"""Ticket anomaly detection with an isolation forest. Tickets are flagged, never dropped.

Spark samples the tickets for each tree by hashing ticket numbers, fits each tree as a separate group,
scores all tickets in Arrow batches and computes the exact threshold. Results are independent of
partitioning, so task retries and reruns produce the same rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pandas_udf, struct

from caseflow.functions.numbers import as_fraction
from caseflow.functions.sql import flag, literal, named_columns
from caseflow.operators import kernels
from caseflow.operators.joins import LookupTable
from caseflow.operators.quantiles import exact_quantile
from caseflow.operators.scaling import MEASURES, OUTLIER_SHARE, zero_if_null
from caseflow.operators.traces import UPDATE_COLUMNS, steps
from caseflow.schema import SEED
from caseflow.storage.scratch import materialize

TREES = 100
TICKETS_PER_TREE = 256


def _grow_forest(
    features: DataFrame, ticket_count: int, trees: int, seed: int
) -> list[list[np.ndarray]]:
    """Fit the isolation trees and return them as arrays, each with at most ``TICKETS_PER_TREE`` leaves.

    Each tree samples the tickets with the smallest per-tree hashes. Only about twice the sample size is
    shuffled to each tree; the probability that this yields too few rows is below one in 10**30.
    """
    hash_range = 2**62
    hash_threshold = min(hash_range, hash_range * 2 * TICKETS_PER_TREE // ticket_count)
    feature_cols = list(MEASURES)

    def fit_tree(candidates: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(candidates["tree"].iloc[0])
        points = candidates.nsmallest(TICKETS_PER_TREE, "draw")[feature_cols].to_numpy()
        return pd.DataFrame(
            [
                (
                    tree_id,
                    *kernels.grow_tree(points, np.random.default_rng([seed, tree_id])),
                )
            ]
        )

    fitted_trees = (
        features.select(
            *named_columns(
                ticket=f"xxhash64({seed}L, number)",
                **{name: zero_if_null(name) for name in feature_cols},
            )
        )
        .selectExpr("*", f"explode(sequence(0, {trees - 1})) AS tree")
        .selectExpr(
            "tree",
            "shiftrightunsigned(xxhash64(ticket, tree), 2) AS draw",
            *feature_cols,
        )
        .where(f"draw <= {hash_threshold}")
        .repartition(
            min(trees, features.sparkSession.sparkContext.defaultParallelism), "tree"
        )
        .groupBy("tree")
        .applyInPandas(
            fit_tree,
            "tree int, columns array<int>, thresholds array<double>, lengths array<double>",
        )
    )
    return [
        [np.array(field) for field in tree[1:]]
        for tree in sorted(fitted_trees.collect())
    ]


def _anomaly_score(features: DataFrame, trees: int, seed: int) -> Column:
    """Fit an isolation forest on ``features`` and return the anomaly score expression."""
    ticket_count = features.count()
    if ticket_count < 2:
        return lit(0.5)
    forest = _grow_forest(features, ticket_count, trees, seed)
    expected_total_length = len(forest) * kernels.expected_depth(
        min(ticket_count, TICKETS_PER_TREE)
    )

    def sum_path_lengths(batch: pd.DataFrame) -> pd.Series:
        points = np.ascontiguousarray(batch.to_numpy())
        return pd.Series(sum(kernels.path_lengths(points, *tree) for tree in forest))

    feature_struct = struct(
        *named_columns(**{name: zero_if_null(name) for name in MEASURES})
    )
    return F.pow(
        0.5,
        pandas_udf(sum_path_lengths, "double")(feature_struct) / expected_total_length,
    )


def with_anomaly_flags(
    features: DataFrame,
    contamination: float = OUTLIER_SHARE,
    seed: int = SEED,
    trees: int = TREES,
) -> DataFrame:
    """Add ``anomaly_score``, and flag scores strictly above the ``1 - contamination`` quantile as ``is_pathological``.

    Splits are drawn uniformly from each feature's range, so standardizing the features does not
    change the scores. ``features`` is scanned multiple times.
    """
    scored = materialize(
        features.withColumn("anomaly_score", _anomaly_score(features, trees, seed)),
        "anomaly-scores",
    )
    threshold = exact_quantile(
        scored, "anomaly_score", "number", 1 - as_fraction(contamination)
    )
    return scored.selectExpr(
        "*", f"{flag(f'anomaly_score > {literal(threshold)}')} AS is_pathological"
    )


def outlier_contrast(flagged: DataFrame) -> DataFrame:
    """Compare the breach rate and resolution time of anomalous and normal tickets."""
    return flagged.groupBy("is_pathological").agg(
        *named_columns(
            tickets="count(*)",
            breached="sum(is_breached)",
            timed_tickets="count(resolution_time_hrs)",
            breach_rate="avg(is_breached)",
            avg_resolution_hrs="avg(resolution_time_hrs)",
        )
    )


def outlier_postmortem(flagged: DataFrame, log: DataFrame) -> DataFrame:
    """Return each anomalous ticket with its longest step, taking the earliest step on a tie."""
    outliers = flagged.where("is_pathological = 1")
    updates = LookupTable(outliers.select("number"), ["number"]).matching(
        log.select(*UPDATE_COLUMNS)
    )
    sort_key = "struct(-step_seconds, sys_updated_at, line_no, step_seconds, incident_state, assignment_group)"
    longest_steps = (
        steps(updates)
        .where("step_seconds IS NOT NULL")
        .groupBy("number")
        .agg(*named_columns(step=f"min({sort_key})"))
    )
    return outliers.join(longest_steps, "number", "left").selectExpr(
        "number",
        "anomaly_score",
        "is_breached",
        "resolution_time_hrs",
        "total_handoffs",
        "ping_pong_count",
        "total_wait_hours",
        "step.step_seconds / 3600 AS longest_step_hrs",
        "step.sys_updated_at AS longest_step_at",
        "step.incident_state AS longest_step_state",
        "step.assignment_group AS longest_step_group",
    )
