"""Derive a risk tier, recommended action and explanation from breach risk and the mined rules."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from caseflow.functions.numbers import format_fixed, to_percent, format_percent
from caseflow.functions.sql import literal, named_columns
from caseflow.functions.text import fill_template
from caseflow.operators.joins import LookupTable
from caseflow.operators.rules import CATEGORY_PREFIX
from caseflow.schema import UNKNOWN

# Risk tiers, most severe first, with their badges and colours.
TIERS = ("HIGH RISK", "MEDIUM", "LOW RISK")
BADGES = ("CRITICAL ALERT", "ELEVATED RISK", "NORMAL WORKLOAD")
COLORS = ("red", "amber", "emerald")

# Rules are indexed by every substring of their antecedent up to this length.
_SNIPPET_CHARS = 4

_CATEGORY_ITEM = f"concat({literal(CATEGORY_PREFIX)}, category)"


@dataclass(frozen=True)
class DecisionPolicy:
    """Thresholds and options for turning risk scores into decisions.

    Attributes:
        high_risk_from: Minimum risk for the 'HIGH RISK' tier.
        medium_risk_from: Minimum risk for the 'MEDIUM' tier.
        match_whole_category: Require a rule to match the ticket's category exactly. The default is a
            substring match on the antecedent, so 'Network 4' also matches 'Network 42'.
        order_by_severity: Sort 'MEDIUM' before 'LOW RISK' in the queue. By default tiers sort by name.
    """

    high_risk_from: float = 0.70
    medium_risk_from: float = 0.40
    match_whole_category: bool = False
    order_by_severity: bool = False

    def by_tier(self, choices: Iterable[str]) -> str:
        """Build a CASE on ``predicted_breach_risk`` that selects one of three SQL expressions, most severe first."""
        high, medium, low = choices
        return f"""CASE
            WHEN predicted_breach_risk >= {literal(self.high_risk_from)} THEN {high}
            WHEN predicted_breach_risk >= {literal(self.medium_risk_from)} THEN {medium}
            ELSE {low}
        END"""

    def text_by_tier(self, texts: Iterable[str]) -> str:
        """Apply ``by_tier`` to three string literals."""
        return self.by_tier(map(literal, texts))

    @property
    def rule_applies(self) -> str:
        """SQL predicate matching the ``candidate`` rule to a ticket's ``category``. Matching is literal."""
        if self.match_whole_category:
            return f"startswith(concat(candidate.antecedent, ' AND '), concat({_CATEGORY_ITEM}, ' AND '))"
        return "contains(candidate.antecedent, category)"


@dataclass(frozen=True)
class MessageTemplates:
    """Message templates for one output: an action per tier and three kinds of explanation."""

    actions: tuple[str, str, str]
    rule_reason: str
    high_risk_reason: str
    standard_reason: str
    unknown_group: str = UNKNOWN


# The exact messages shown in the queue, on request cards and in bulk scoring results.
QUEUE_MESSAGES = MessageTemplates(
    actions=(
        "URGENT: Bypass L1 -> Dispatch direct to <group>",
        "MONITOR: Route to <group> with 24h milestone alert",
        "STANDARD: Route to <group> (Fast-track)",
    ),
    rule_reason="Matches Rule: {<antecedent>} (Historical Confidence: <confidence>)",
    high_risk_reason="High risk pattern: <category> with <priority> priority.",
    standard_reason="Standard ticket characteristics.",
)
REQUEST_MESSAGES = MessageTemplates(
    actions=(
        "URGENT: Bypass Level 1 Triage -> Dispatch Directly to <group>",
        "MONITOR: Route to <group> with proactive 24h milestone reminder",
        "STANDARD: Route to <group> (Eligible for automated fast-track)",
    ),
    rule_reason="Matches Historical Rule: IF {<antecedent>} => SLA Breach",
    high_risk_reason="High-risk pattern: <category> combined with <priority> priority triggers historical delays.",
    standard_reason="Standard low-complexity ticket characteristics.",
    unknown_group="Level 1 Central Service Desk",
)
BULK_MESSAGES = MessageTemplates(
    actions=(
        "URGENT: Bypass Level 1 Triage -> Dispatch Directly to <group>",
        "MONITOR: Route to <group> with proactive 24h milestone reminder",
        "STANDARD: Route to <group> (Eligible for automated self-heal / Fast-Track)",
    ),
    rule_reason="Matches Rule: IF {<antecedent>} => SLA Breach (<confidence> confidence, <lift>x lift)",
    high_risk_reason="Historical risk pattern: <category> with <priority> priority triggers delays.",
    standard_reason="Standard low-complexity ticket characteristics.",
)


class RuleIndex:
    """A substring index that limits a category's candidate rules to those whose antecedent contains its suffix."""

    def __init__(self, rules: DataFrame):
        self.is_empty = rules.isEmpty()
        substrings = f"""array_distinct(flatten(transform(sequence(1, length(antecedent) + 1), start ->
            transform(sequence(0, {_SNIPPET_CHARS}), chars -> substr(antecedent, start, chars)))))"""
        self._index = rules.selectExpr(
            "struct(rule_order, * EXCEPT (rule_order)) AS candidate",
            f"explode({substrings}) AS snippet",
        )

    def attach(self, df: DataFrame, **conditions: str) -> DataFrame:
        """Add a column per named SQL condition, holding the top-ranked matching rule for the row's ``category``.

        Conditions refer to the rule as ``candidate``. Rules are matched once per distinct category.
        """
        categories = (
            df.select("category")
            .distinct()
            .selectExpr("*", f"right(category, {_SNIPPET_CHARS}) AS snippet")
        )
        top_rule_exprs = {
            name: f"min(candidate) FILTER (WHERE {condition})"
            for name, condition in conditions.items()
        }
        matches = (
            categories.join(self._index, "snippet")
            .groupBy("category")
            .agg(*named_columns(**top_rule_exprs))
        )
        return LookupTable(matches, ["category"]).attach(df)


def with_decisions(
    scored: DataFrame,
    rules: RuleIndex,
    policy: DecisionPolicy,
    templates: MessageTemplates,
) -> DataFrame:
    """Add ``risk_tier``, ``recommended_action``, ``explainable_reason`` and the matching ``rule``.

    A matching rule supplies the reason in any tier. If the index is empty, every ticket gets the standard reason.
    """
    template_args = {
        "group": f"if(recommended_group = {literal(UNKNOWN)}, {literal(templates.unknown_group)}, recommended_group)",
        "category": "category",
        "priority": "priority",
        "antecedent": "rule.antecedent",
        "confidence": format_percent("rule.confidence", 0),
        "lift": "string(rule.lift)",
    }
    standard_reason = literal(templates.standard_reason)
    high_risk_reason = (
        standard_reason
        if rules.is_empty
        else fill_template(templates.high_risk_reason, **template_args)
    )
    fallback_reason = policy.by_tier(
        [high_risk_reason, standard_reason, standard_reason]
    )
    return rules.attach(scored, rule=policy.rule_applies).select(
        "*",
        *named_columns(
            risk_tier=policy.text_by_tier(TIERS),
            recommended_action=policy.by_tier(
                fill_template(action, **template_args) for action in templates.actions
            ),
            explainable_reason=f"if(rule IS NULL, {fallback_reason}, {fill_template(templates.rule_reason, **template_args)})",
        ),
    )


def queue_entries(
    scored: DataFrame, rules: RuleIndex, policy: DecisionPolicy = DecisionPolicy()
) -> DataFrame:
    """Format scored tickets for the dispatch queue."""
    return with_decisions(scored, rules, policy, QUEUE_MESSAGES).selectExpr(
        "number AS ticket_id",
        "category",
        "priority",
        "predicted_breach_risk",
        "recommended_group",
        f"{format_percent('predicted_breach_risk', 1)} AS breach_risk",
        "risk_tier",
        "recommended_action",
        "explainable_reason",
    )


def request_cards(
    scored: DataFrame, rules: RuleIndex, policy: DecisionPolicy = DecisionPolicy()
) -> DataFrame:
    """Build a decision card for each scored intake request."""
    return with_decisions(scored, rules, policy, REQUEST_MESSAGES).selectExpr(
        "request_id",
        "category",
        "subcategory",
        f"double({to_percent('predicted_breach_risk', 1)}) AS breach_probability",
        "predicted_breach_risk AS breach_probability_raw",
        "risk_tier",
        f"{policy.text_by_tier(BADGES)} AS badge",
        f"{policy.text_by_tier(COLORS)} AS color",
        "recommended_group",
        "recommended_action",
        "explainable_reason",
        "rule IS NOT NULL AS rule_matched",
        f"{format_percent('rule.confidence', 1)} AS rule_confidence",
        f"concat({format_fixed('rule.lift', 2)}, 'x') AS rule_lift",
    )


def submission_cards(
    scored: DataFrame, rules: RuleIndex, policy: DecisionPolicy = DecisionPolicy()
) -> DataFrame:
    """Build a decision card for each ticket submitted for bulk scoring."""
    return with_decisions(scored, rules, policy, BULK_MESSAGES).selectExpr(
        "submission_id",
        "predicted_breach_risk AS breach_probability",
        "risk_tier",
        f"concat('[', {policy.text_by_tier(BADGES)}, ']') AS badge",
        "recommended_group",
        "recommended_action",
        "rule.rule_order",
        "explainable_reason",
    )


def category_rule_match(cases: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Return each category's top-ranked rule by substring match and by exact match.

    They can differ when one category is a substring of another, such as 'Network 4' and 'Network 42'.
    ``mined_rules`` is the output of ``mine_rules``, including each rule's items. Both inputs are scanned twice.
    """
    categories = cases.groupBy("category").agg(*named_columns(tickets="count(*)"))
    is_exact_match = f"candidate.first_item = {_CATEGORY_ITEM}"
    rule_columns = [
        f"rule.{name}" for name in ("rule_order", "antecedent", "confidence", "lift")
    ]
    matched = RuleIndex(mined_rules).attach(
        categories, rule=DecisionPolicy().rule_applies, own_rule=is_exact_match
    )
    return matched.selectExpr(
        "category", "tickets", *rule_columns, "own_rule.rule_order AS exact_rule_order"
    )
