"""Association rule mining for SLA breaches and ping-pong reassignments between groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import decisions, rules
from caseflow.operators.rules import ITEM_SOURCE_COLUMNS
from caseflow.operators.split import temporal_split
from caseflow.plans import dashboard, phases
from caseflow.queries import data
from caseflow.storage.scratch import keeps_only_result, materialize, scratch_scope
from caseflow.storage.workspace import Workspace


@keeps_only_result
def case_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each ticket as a transaction of five labelled items and an outcome for rule mining."""
    return rules.case_items(data.features(spark, data_dir, *ITEM_SOURCE_COLUMNS))


@keeps_only_result
def antecedent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute breach statistics for every one- and two-item antecedent, for tuning rule thresholds."""
    return rules.antecedent_stats(case_items(spark, data_dir))


@scratch_scope()
def root_cause_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine and store SLA breach rules with one- or two-item antecedents, strongest first."""
    return phases.store_rules(
        data.features(spark, data_dir, *ITEM_SOURCE_COLUMNS), Workspace.temporary(spark)
    )


@scratch_scope()
def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five strongest stored breach rules as a management summary."""
    workspace = Workspace.temporary(spark)
    phases.store_rules(data.features(spark, data_dir, *ITEM_SOURCE_COLUMNS), workspace)
    return dashboard.top_rules(workspace)


@scratch_scope()
def ping_pong_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine and store rules that predict ping-pong rework, strongest first."""
    rules_df = rules.mine_rules(case_items(spark, data_dir), rules.REWORK)
    return Workspace.temporary(spark).rework_rules.replace(
        rules_df.select(*rules.RULE_COLUMNS)
    )


@keeps_only_result
def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine breach rules on older tickets only and evaluate them on a holdout set of newer tickets."""
    return rules.rule_holdout_check(
        temporal_split(
            data.features(spark, data_dir, "opened_at", *ITEM_SOURCE_COLUMNS)
        )
    )


@keeps_only_result
def category_rule_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each category to its rule, and report where text matching selects another category's rule."""
    features_df = data.features(spark, data_dir, *ITEM_SOURCE_COLUMNS)
    return decisions.category_rule_match(
        features_df,
        materialize(rules.mine_rules(rules.case_items(features_df)), "rules"),
    )
