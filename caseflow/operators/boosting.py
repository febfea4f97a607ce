"""Gradient-boosted trees for multiple binary targets, trained together.

MLlib's boosting only supports binary classification and scans all rows for every level of every tree. Here rows are
randomly assigned to shards of bounded size. Tree splits are learned on the first shard, with one task per target.
The remaining shards then refit the leaf values for those splits in a single pass, and the values are averaged.
Every row therefore contributes to every tree, and results are independent of input partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from caseflow.errors import InvalidSettingError
from caseflow.functions.sql import named_columns
from caseflow.operators import kernels
from caseflow.operators.kernels import BoostedTrees


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for one target: boosting rounds, tree depth, learning rate and minimum rows per leaf."""

    rounds: int
    depth: int
    rate: float
    leaf_rows: int

    def __post_init__(self) -> None:
        if min(astuple(self)) <= 0:
            raise InvalidSettingError(
                "rounds, depth, rate and leaf size must be positive"
            )


def _fit_boosters(
    shard: DataFrame, plans: Sequence[tuple], starts: Sequence[float]
) -> list[BoostedTrees]:
    def fit_target(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        target = table["target"][0].as_py()
        (examples,) = kernels.iter_training_sets(table, [target])
        booster = kernels.grow_boosted_trees(*examples, starts[target], *plans[target])
        yield pa.record_batch(
            {
                name: [np.asarray(value, float).tolist()]
                for name, value in booster._asdict().items()
            }
        )

    replicated = shard.selectExpr(
        "*", f"explode(sequence(0, {len(plans) - 1})) AS target"
    )
    schema = "start double, " + ", ".join(
        f"{name} array<array<double>>" for name in BoostedTrees._fields[1:]
    )
    fitted = replicated.repartitionById(len(plans), "target").mapInArrow(
        fit_target, schema
    )
    return [BoostedTrees.of(*row) for row in fitted.collect()]


def _refit_leaf_values(
    other_shards: DataFrame,
    boosters: list[BoostedTrees],
    rates: Sequence[float],
    shards: int,
) -> list[BoostedTrees]:
    """Return the boosters with each leaf value set to its weighted average over the first shard and ``other_shards``."""

    def refit_shard(table: pa.Table) -> pa.Table:
        fitted = [
            kernels.refit_leaves(*examples, booster, rate)
            for examples, booster, rate in zip(
                kernels.iter_training_sets(table, range(len(boosters))), boosters, rates
            )
        ]
        weights = np.concatenate([booster.weights.ravel() for booster in fitted])
        values = np.concatenate([booster.values.ravel() for booster in fitted])
        return pa.table(
            {
                "leaf": np.arange(len(values)),
                "weight": weights,
                "pull": weights * values,
            }
        )

    # Sum as decimals so the result does not depend on summation order.
    sums = named_columns(
        **{
            name: f"double(sum(cast({name} AS decimal(28, 9))))"
            for name in ("weight", "pull")
        }
    )
    # Partition by shard ID: hash partitioning so few keys would give some tasks several shards and others none.
    partitioned = other_shards.repartitionById(shards, "shard")
    refitted = partitioned.groupBy("shard").applyInArrow(
        refit_shard, "leaf long, weight double, pull double"
    )
    totals = refitted.groupBy("leaf").agg(*sums).toArrow().sort_by("leaf")
    offsets = np.cumsum([booster.values.size for booster in boosters])
    averaged = []
    for booster, weight, weighted_sum in zip(
        boosters,
        *(np.split(totals[name].to_numpy(), offsets) for name in ("weight", "pull")),
    ):
        weights = booster.weights + weight.reshape(booster.values.shape)
        values = (
            booster.weights * booster.values
            + weighted_sum.reshape(booster.values.shape)
        ) / weights
        averaged.append(booster._replace(values=values, weights=weights))
    return averaged


def fit_boosters(
    examples: DataFrame,
    plans: Sequence[BoostingConfig],
    starts: Sequence[float],
    shards: int,
) -> list[BoostedTrees]:
    """Fit one booster per target, using ``starts`` as the initial log-odds.

    ``examples`` must be non-empty. Each row has a random ``draw``, per-target ``labels`` (1, 0, or -1 to exclude the row
    from that target), and binary ``inputs``: a one-byte bin index per feature and target, in feature-major order.
    With more than one shard, ``examples`` is scanned multiple times.
    """
    sharded = examples.selectExpr("*", f"int(pmod(draw, {shards})) AS shard")
    # Shard 0 is rarely empty, and finding a single row in it avoids a full scan.
    first_shard = (
        sharded.selectExpr("min(shard)").first()[0]
        if shards > 1 and sharded.filter("shard = 0").isEmpty()
        else 0
    )
    boosters = _fit_boosters(
        sharded.filter(f"shard = {first_shard}"), list(map(astuple, plans)), starts
    )
    rates = [config.rate for config in plans]
    return (
        _refit_leaf_values(
            sharded.filter(f"shard > {first_shard}"), boosters, rates, shards
        )
        if shards > 1
        else boosters
    )


def log_odds(boosters: list[BoostedTrees], inputs: str) -> Column:
    """Return an array column with each booster's predicted log-odds for the ``inputs`` expression."""

    def score_batch(batch: pa.Array) -> pa.Array:
        bins = kernels.unpack_bins(batch, len(boosters))
        scores = np.column_stack(
            [
                booster.log_odds(bins[:, :, target])
                for target, booster in enumerate(boosters)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(boosters), scores.ravel()
        )

    return arrow_udf(score_batch, "array<double>")(expr(inputs))
