"""Association rule mining: interpretable IF-THEN rules that predict a target from one or two conditions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from caseflow.errors import InvalidSettingError
from caseflow.functions.numbers import (
    as_fraction,
    compare_ratio,
    ratio_or_zero,
    round_ratio,
    to_wide_decimal,
)
from caseflow.functions.sql import literal, named_columns, is_in
from caseflow.operators.ordering import most_frequent, top_k_rows
from caseflow.operators.scalars import collect_global_aggregates, with_global_aggregates
from caseflow.operators.split import IS_TEST, IS_TRAIN

# Feature store columns from which items are derived.
ITEM_SOURCE_COLUMNS = (
    "category",
    "priority",
    "total_handoffs",
    "total_wait_hours",
    "is_ping_pong",
    "is_breached",
)

# Item labels. Each band is keyed by its inclusive upper bound.
HANDOFF_BANDS = {1: "Handoffs: 0-1", 3: "Handoffs: 2-3", 100: "Handoffs: 4+"}
WAIT_HOUR_BANDS = {
    2: "Wait: Low (<2h)",
    24: "Wait: Med (2-24h)",
    10000: "Wait: High (>24h)",
}
OUT_OF_RANGE_LABEL = "nan"
CATEGORY_PREFIX = "Cat: "
OTHER_CATEGORY = "Other"
PRIORITY_PREFIX = "Priority: "
NO_PING_PONG = "PingPong: No"
PING_PONG = "PingPong: Yes"
SLA_MET = "Outcome: SLA Met"
SLA_BREACHED = "Outcome: SLA Breached"

# Number of most frequent categories encoded as separate items; the rest are grouped as "Other".
TOP_CATEGORY_COUNT = 8

RULE_COLUMNS = (
    "rule_order",
    "antecedent",
    "consequent",
    "support",
    "confidence",
    "lift",
    "frequency",
)
RULES_SCHEMA = (
    "rule_order int, antecedent string, consequent string, "
    "support double, confidence double, lift double, frequency bigint"
)


@dataclass(frozen=True)
class Target:
    """A rule consequent (``item`` in ``column``) and the features allowed in its antecedents."""

    column: str
    item: str
    conditions: tuple[str, ...]
    allow_pairs: bool = True

    @property
    def is_met(self) -> str:
        """SQL predicate that is true when a row contains the target item."""
        return f"{self.column} = {literal(self.item)}"

    @property
    def condition_sets(self) -> list[tuple[str, ...]]:
        """Feature combinations allowed in an antecedent, with single features before pairs."""
        lengths = (1, 2) if self.allow_pairs else (1,)
        return [
            features
            for length in lengths
            for features in combinations(self.conditions, length)
        ]


BREACH = Target(
    "outcome", SLA_BREACHED, ("category", "priority", "handoffs", "wait", "ping_pong")
)
REWORK = Target(
    "ping_pong_item", PING_PONG, ("category", "priority", "handoffs", "wait")
)


@dataclass(frozen=True)
class Thresholds:
    """Minimum thresholds for keeping a rule. The lift threshold is exclusive; the others are inclusive."""

    tickets: int = 50
    confidence: float = 0.60
    lift: float = 1.25
    support: float = 0.01

    def __post_init__(self) -> None:
        if self.support <= 0:
            raise InvalidSettingError(
                "the support threshold must be positive: it bounds the number of rules"
            )


def _band_expr(measure: str, bands: Mapping[int, str]) -> str:
    branches = " ".join(
        f"WHEN {measure} <= {upper_bound} THEN {literal(label)}"
        for upper_bound, label in bands.items()
    )
    return f"CASE {branches} ELSE {literal(OUT_OF_RANGE_LABEL)} END"


def case_items(
    feature_store: DataFrame,
    categories: Sequence[str] | None = None,
    handoff_bands: Mapping[int, str] = HANDOFF_BANDS,
    wait_hour_bands: Mapping[int, str] = WAIT_HOUR_BANDS,
) -> DataFrame:
    """Encode each ticket as five categorical items and an outcome.

    Categories not in ``categories`` become "Other". By default the most frequent ones are used,
    which takes an extra scan of ``feature_store``.
    """
    if categories is None:
        categories = most_frequent(feature_store, "category", TOP_CATEGORY_COUNT)
    category_expr = (
        f"if({is_in('category', categories)}, category, {literal(OTHER_CATEGORY)})"
    )
    return feature_store.select(
        "number",
        *named_columns(
            category_item=f"concat({literal(CATEGORY_PREFIX)}, {category_expr})",
            priority_item=f"concat({literal(PRIORITY_PREFIX)}, priority)",
            handoffs_item=_band_expr("total_handoffs", handoff_bands),
            wait_item=_band_expr("total_wait_hours", wait_hour_bands),
            ping_pong_item=f"if(is_ping_pong = 1, {literal(PING_PONG)}, {literal(NO_PING_PONG)})",
            outcome=f"if(is_breached = 1, {literal(SLA_BREACHED)}, {literal(SLA_MET)})",
        ),
    )


def _antecedent_counts(items: DataFrame, target: Target) -> DataFrame:
    """Count ``tickets`` and target matches (``hits``) for every observed item and item pair.

    Tickets with identical items are pre-aggregated, so only the aggregated rows are exploded per condition set.
    """
    antecedent_structs = [
        f"""struct(
            {index} AS set_order,
            '{"+".join(features)}' AS item_columns,
            {features[0]}_item AS first_item,
            {f"{features[1]}_item" if features[1:] else "''"} AS second_item)"""
        for index, features in enumerate(target.condition_sets)
    ]
    return (
        items.groupBy(*[f"{feature}_item" for feature in target.conditions])
        .agg(*named_columns(tickets="count(*)", hits=f"count_if({target.is_met})"))
        .selectExpr(
            "tickets", "hits", f"inline(array({', '.join(antecedent_structs)}))"
        )
        .groupBy("set_order", "item_columns", "first_item", "second_item")
        .agg(*named_columns(tickets="sum(tickets)", hits="sum(hits)"))
    )


def antecedent_stats(items: DataFrame) -> DataFrame:
    """Compute breach statistics for every antecedent, without applying thresholds."""
    counts = _antecedent_counts(items, BREACH)
    return with_global_aggregates(
        counts, items, all_tickets="count(*)", base_rate=f"avg(int({BREACH.is_met}))"
    ).select(
        "item_columns",
        "first_item",
        "second_item",
        "tickets",
        *named_columns(
            breached="hits",
            antecedent_support="tickets / all_tickets",
            support="hits / all_tickets",
            confidence="hits / tickets",
            lift=ratio_or_zero("hits / tickets", "base_rate"),
        ),
    )


def mine_rules(
    items: DataFrame, target: Target = BREACH, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rules that meet ``thresholds``, strongest first, as ``RULE_COLUMNS`` plus their antecedent items.

    Thresholds and rounding use exact ratios of counts. ``items`` is scanned twice.
    """
    total_tickets, total_hits = map(
        str,
        collect_global_aggregates(
            items, tickets="count(*)", hits=f"count_if({target.is_met})"
        ),
    )
    support = ("hits", total_tickets)
    confidence = ("hits", "tickets")
    lift = (
        f"{to_wide_decimal('hits')} * {total_tickets}",
        f"{to_wide_decimal('tickets')} * {total_hits}",
    )
    strong_rules = (
        _antecedent_counts(items, target)
        .filter(f"tickets >= {thresholds.tickets}")
        .filter(compare_ratio(*support, ">=", thresholds.support))
        .filter(compare_ratio(*confidence, ">=", thresholds.confidence))
        .filter(compare_ratio(*lift, ">", thresholds.lift))
        .select(
            "*",
            *named_columns(
                antecedent="concat_ws(' AND ', first_item, nullif(second_item, ''))",
                consequent=literal(target.item),
                support=round_ratio(*support, 4),
                confidence=round_ratio(*confidence, 4),
                lift=round_ratio(*lift, 2),
                frequency="hits",
            ),
        )
    )
    # Antecedents in a condition set cover disjoint tickets, so minimum support bounds the number of rules.
    max_rules = len(target.condition_sets) * int(1 / as_fraction(thresholds.support))
    ranked_rules = top_k_rows(
        strong_rules,
        ["-confidence", "-lift", "set_order", "first_item", "second_item"],
        max_rules,
        "rule_order",
    )
    return ranked_rules.select(
        *RULE_COLUMNS, "item_columns", "first_item", "second_item"
    )


def rule_holdout_check(
    tickets: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Mine breach rules on the feature store's training split and evaluate them on its test split."""
    train_df = tickets.filter(IS_TRAIN)
    categories = most_frequent(train_df, "category", TOP_CATEGORY_COUNT)
    test_items = case_items(tickets.filter(IS_TEST), categories)
    evaluated_rules = mine_rules(
        case_items(train_df, categories), BREACH, thresholds
    ).join(
        _antecedent_counts(test_items, BREACH),
        ["item_columns", "first_item", "second_item"],
        "left",
    )
    return with_global_aggregates(
        evaluated_rules, test_items, base_rate=f"avg(int({BREACH.is_met}))"
    ).select(
        "rule_order",
        "antecedent",
        *named_columns(
            train_confidence="confidence",
            train_lift="lift",
            test_tickets="coalesce(tickets, 0)",
            test_breached="coalesce(hits, 0)",
            test_confidence="hits / tickets",
            test_lift="try_divide(hits / tickets, base_rate)",
        ),
    )
