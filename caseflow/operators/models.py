"""Intake models that predict a ticket's breach risk and recommend its assignment group.

Both are boosted trees that use only features available when a ticket is opened. Routing is one-vs-rest: each
group has a booster that predicts whether that group will resolve the ticket.

Text features are target encoded by comparing each value's outcome rate in the training data with the overall
rate. The encodings are stored in a lookup table, ``dictionary``, that is joined to the tickets, so cardinality is
unbounded and each value keeps its own signal. Training tickets use out-of-fold encodings to prevent target leakage.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caseflow.functions.numbers import total
from caseflow.functions.sql import array_of, identifier, literal, named_columns
from caseflow.functions.text import or_unknown
from caseflow.operators.boosting import BoostingConfig, fit_boosters, log_odds
from caseflow.operators.encoding import routing_label
from caseflow.operators.evaluation import with_breach_flag
from caseflow.operators.joins import LookupTable
from caseflow.operators.kernels import BINS, BoostedTrees
from caseflow.operators.scalars import collect_global_aggregates
from caseflow.operators.split import IS_TRAIN
from caseflow.schema import (
    INTAKE_FIELDS,
    INTAKE_NUMBERS,
    INTAKE_TEXT,
    SEED,
    require_columns,
)
from caseflow.storage import files

PREDICTIONS = ("predicted_breach_risk", "predicted_breach_flag", "recommended_group")
NULL_PREDICTIONS = tuple(
    f"{dtype}(NULL) AS {name}"
    for name, dtype in zip(PREDICTIONS, ("double", "int", "string"))
)
NULL_CANDIDATES = (
    "string(NULL) AS candidate_group",
    "double(NULL) AS group_probability",
    "int(NULL) AS candidate_rank",
)

# Target-encoded features. A subcategory's meaning can vary by category, so the pair is encoded as well.
_TEXT_FEATURE_EXPRS = {field: or_unknown(field) for field in INTAKE_TEXT}
_TEXT_FEATURE_EXPRS["topic"] = (
    f"to_json(array({_TEXT_FEATURE_EXPRS['category']}, {_TEXT_FEATURE_EXPRS['subcategory']}))"
)

# Training tickets are split into folds and encoded out-of-fold. New tickets use encodings from all folds.
_FOLDS, _NO_FOLD = 5, -1
_ENCODING_KEY = ["field_name", "field_value", "fold"]

# All labels are derived from these columns. ``route`` is the ``routing_label`` of the resolving group.
_LABEL_COLUMNS = ["is_breached", "route"]

# Pseudo-count of average tickets that shrinks each value's rate towards the overall rate.
_SMOOTHING = 10

# The middle bin, used for the overall rate and unseen values, and the number of bins per unit of log-odds.
_NEUTRAL_BIN, _BINS_PER_LOG_ODDS = BINS // 2, 6


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the breach and routing ensembles.

    Attributes:
        shard_tickets: Approximate number of tickets per training task. Splits are chosen on one random shard;
            target encodings and leaf values are computed from all tickets.
    """

    breach: BoostingConfig = BoostingConfig(
        rounds=150, depth=3, rate=0.08, leaf_rows=25
    )
    routing: BoostingConfig = BoostingConfig(
        rounds=100, depth=3, rate=0.1, leaf_rows=20
    )
    shard_tickets: int = 250_000


def _as_bin(number: str) -> str:
    """Return SQL that clamps an integer to the bin range, mapping null to bin 0."""
    return f"tinyint(least(greatest({number}, 0), {BINS - 1}))"


def _labels_expr(groups: Sequence[str]) -> str:
    """Return SQL for the label array ``fit_boosters`` expects. Routing labels come from a constant one-hot matrix."""
    routes = range(len(groups))
    label_matrix = [
        [-1] * len(groups),
        *([int(route == actual_route) for route in routes] for actual_route in routes),
    ]
    matrix_sql = ", ".join(
        f"array({', '.join(f'{label}Y' for label in row)})" for row in label_matrix
    )
    return f"concat(array(tinyint(coalesce(is_breached, -1))), array({matrix_sql})[coalesce(route + 1, 0)])"


def _build_target_encodings(
    train_df: DataFrame, labels: str, base_rates: Sequence[float]
) -> DataFrame:
    """Compute each text value's per-target ``bins``: out-of-fold for training, and over all folds for scoring."""
    count_exprs, bin_exprs = {}, []
    for target, rate in enumerate(base_rates):
        for name, label in ("yes", 1), ("no", 0):
            count_exprs[f"{name}{target}"] = (
                f"sum(if(labels[{target}] = {label}, tickets, 0))"
            )
        positives, negatives = (
            f"everywhere.{name}{target} - if(is_for_all, 0, {name}{target})"
            for name in ("yes", "no")
        )
        log_odds_ratio = f"log1p(({positives}) / {literal(_SMOOTHING * rate)}) - log1p(({negatives}) / {literal(_SMOOTHING * (1 - rate))})"
        bin_exprs.append(
            _as_bin(f"rint(({log_odds_ratio}) * {_BINS_PER_LOG_ODDS}) + {_NEUTRAL_BIN}")
        )
    stack_args = ", ".join(
        f"'{name}', {expr}" for name, expr in _TEXT_FEATURE_EXPRS.items()
    )
    value_window = "OVER (PARTITION BY field_name, field_value)"
    # Pre-aggregate tickets by outcome, so only the counts are expanded into per-target columns.
    return (
        train_df.selectExpr(
            "fold",
            *_LABEL_COLUMNS,
            f"stack({len(_TEXT_FEATURE_EXPRS)}, {stack_args}) AS (field_name, field_value)",
        )
        .groupBy(*_ENCODING_KEY, *_LABEL_COLUMNS)
        .agg(*named_columns(tickets="count(*)", labels=labels))
        .groupBy(*_ENCODING_KEY)
        .agg(*named_columns(**count_exprs))
        .selectExpr(
            "*",
            f"struct({', '.join(f'sum({name}) {value_window} AS {name}' for name in count_exprs)}) AS everywhere",
            f"fold = min(fold) {value_window} AS is_first",
        )
        .selectExpr(
            "*", "explode(array_distinct(array(false, is_first))) AS is_for_all"
        )
        .selectExpr(
            *_ENCODING_KEY[:2],
            f"if(is_for_all, {_NO_FOLD}, fold) AS fold",
            f"array({', '.join(bin_exprs)}) AS bins",
        )
    )


def _build_encoding_lookup(encodings_df: DataFrame) -> LookupTable:
    """Build a lookup with bins ``packed`` one per character. Unlike an array, a string is copied as one block."""
    return LookupTable(
        encodings_df.selectExpr(
            "*", "array_join(transform(bins, bin -> chr(bin)), '') AS packed"
        ),
        _ENCODING_KEY,
    )


def _with_encoded_features(
    tickets: DataFrame, encoding_lookup: LookupTable, fold: str, num_targets: int
) -> DataFrame:
    """Add the encoded features as ``_inputs``, in the binary format ``fit_boosters`` expects."""
    df = tickets.selectExpr("struct(*) AS ticket", f"{fold} AS fold", *INTAKE_FIELDS)
    for name, expr in _TEXT_FEATURE_EXPRS.items():
        keyed_df = df.selectExpr(
            "*", f"'{name}' AS field_name", f"{expr} AS field_value"
        )
        df = encoding_lookup.attach(keyed_df).selectExpr(
            *df.columns, f"packed AS {name}_bins"
        )
    text_exprs = [
        f"coalesce({name}_bins, repeat(chr({_NEUTRAL_BIN}), {num_targets}))"
        for name in _TEXT_FEATURE_EXPRS
    ]
    numeric_exprs = [
        f"repeat(chr({_as_bin(f'{field} + 1L')}), {num_targets})"
        for field in INTAKE_NUMBERS
    ]
    return df.selectExpr(
        "ticket.*",
        f"binary(concat({', '.join(text_exprs + numeric_exprs)})) AS _inputs",
    )


@dataclass(frozen=True)
class IntakeModels:
    """The trained models and their target encodings. The breach booster comes first, then one per group."""

    boosters: list[BoostedTrees]
    dictionary: LookupTable
    groups: list[str]

    @classmethod
    def train(
        cls,
        tickets: DataFrame,
        groups: Sequence[str],
        trees: TreeSettings = TreeSettings(),
        seed: int = SEED,
    ) -> IntakeModels:
        """Fit the models on the training split of ``tickets``, which is scanned several times.

        Routing trains only on tickets resolved by ``groups``. If there are none, only the breach model is fitted.
        """
        labels = [
            "is_breached",
            *(f"int(route = {label})" for label in range(len(groups))),
        ]
        route_expr = routing_label(groups) if groups else "int(NULL)"
        train_df = tickets.filter(IS_TRAIN).select(
            *INTAKE_FIELDS,
            "is_breached",
            *named_columns(
                route=route_expr,
                draw=f"xxhash64({seed}L, number)",
                fold=f"pmod(hash(draw), {_FOLDS})",
            ),
        )
        base_rates_sql = ", ".join(
            f"({total(label)} + 0.5D) / (count({label}) + 1)" for label in labels
        )
        ticket_count, base_rates = collect_global_aggregates(
            train_df, count="count(*)", rates=f"array({base_rates_sql})"
        )
        encoding_lookup = _build_encoding_lookup(
            _build_target_encodings(train_df, _labels_expr(groups), base_rates)
        )
        encoded_df = _with_encoded_features(
            train_df, encoding_lookup, "fold", len(labels)
        )
        boosters = fit_boosters(
            encoded_df.select(
                "draw", *named_columns(labels=_labels_expr(groups), inputs="_inputs")
            ),
            plans=[trees.breach] + [trees.routing] * len(groups),
            starts=[math.log(rate / (1 - rate)) for rate in base_rates],
            shards=math.ceil(ticket_count / trees.shard_tickets),
        )
        return cls(boosters, encoding_lookup, sorted(groups))

    def _with_chances(self, tickets: DataFrame) -> DataFrame:
        """Add ``predicted_breach_risk`` and ``_routes``, an array of each group's one-vs-rest probability."""
        require_columns(tickets, INTAKE_FIELDS, "the tickets to score")
        encoded_df = _with_encoded_features(
            tickets, self.dictionary, str(_NO_FOLD), len(self.boosters)
        )
        risk_expr, *route_exprs = (
            f"1 / (1 + exp(-_odds[{target}]))" for target in range(len(self.boosters))
        )
        return encoded_df.withColumn(
            "_odds", log_odds(self.boosters, "_inputs")
        ).selectExpr(
            *map(identifier, tickets.columns),
            f"{risk_expr} AS predicted_breach_risk",
            f"array({', '.join(route_exprs)}) AS _routes",
        )

    def risks(self, tickets: DataFrame) -> DataFrame:
        """Add ``predicted_breach_risk`` to rows with the intake fields."""
        return self._with_chances(tickets).drop("_routes")

    def score(self, tickets: DataFrame) -> DataFrame:
        """Add ``PREDICTIONS`` to rows with the intake fields. Ties between groups are broken by name."""
        top_group_expr = (
            f"{array_of(self.groups)}[array_position(_routes, array_max(_routes)) - 1]"
        )
        flagged_df = with_breach_flag(self._with_chances(tickets))
        return flagged_df.selectExpr(
            "* EXCEPT (_routes)", f"{top_group_expr} AS recommended_group"
        )

    def candidates(self, tickets: DataFrame) -> DataFrame:
        """Return one row per ticket and ``candidate_group``, with ``group_probability`` and ``candidate_rank``."""
        ranked_expr = f"""sort_array(zip_with(_routes, {array_of(self.groups)}, (chance, name) ->
            struct(-chance / aggregate(_routes, 0D, (sum, it) -> sum + it) AS doubt, name)))"""
        return (
            self._with_chances(tickets)
            .selectExpr("*", f"posexplode({ranked_expr}) AS (_place, _candidate)")
            .selectExpr(
                *map(identifier, tickets.columns),
                "_candidate.name AS candidate_group",
                "-_candidate.doubt AS group_probability",
                "_place + 1 AS candidate_rank",
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model artifacts that ``load`` needs to a new folder."""
        self.dictionary.table.filter(f"fold = {_NO_FOLD}").drop("packed").write.parquet(
            f"{folder}/dictionary"
        )
        payload = {
            "inputs": INTAKE_FIELDS,
            "groups": self.groups,
            "boosters": self.boosters,
        }
        files.publish_text(
            spark,
            f"{folder}/models.json",
            json.dumps(payload, default=lambda array: array.tolist()),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> IntakeModels:
        """Load models written by ``save``."""
        payload = json.loads(files.read_text(spark, f"{folder}/models.json"))
        encoding_lookup = _build_encoding_lookup(
            spark.read.parquet(f"{folder}/dictionary")
        )
        return cls(
            [BoostedTrees.of(*fields) for fields in payload["boosters"]],
            encoding_lookup,
            payload["groups"],
        )
