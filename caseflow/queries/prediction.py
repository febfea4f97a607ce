"""Breach and resolving group prediction queries: train/test split, encoding, baseline, models and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import backtest, baseline, encoding, evaluation, split
from caseflow.operators.baseline import HISTORY_COLUMNS
from caseflow.plans import phases
from caseflow.queries import data
from caseflow.schema import INTAKE_FIELDS, INTAKE_TEXT
from caseflow.storage.scratch import keeps_only_result, scratch_scope
from caseflow.storage.workspace import Workspace


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the oldest 80% of tickets to the training split and the newest 20% to the test split."""
    return data.split_cases(spark, data_dir)


@keeps_only_result
def split_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, date range and breach rate of the training and test splits."""
    return split.summarize_splits(data.split_cases(spark, data_dir, "is_breached"))


@keeps_only_result
def intake_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit data leakage by measuring how often each intake attribute was populated by a later update."""
    return split.audit_intake_leakage(data.log(spark, data_dir))


@scratch_scope()
def intake_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the value-to-code dictionaries of the seven text fields, built from training tickets."""
    dictionary = encoding.intake_dictionary(
        data.split_cases(spark, data_dir, *INTAKE_TEXT)
    )
    return Workspace.temporary(spark).intake_dictionary.replace(dictionary)


def _encoded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    tickets = data.split_cases(spark, data_dir, *INTAKE_FIELDS, *HISTORY_COLUMNS)
    dictionary = encoding.intake_dictionary(tickets)
    return (
        encoding.encode_intake(tickets, dictionary, encoding.routing_groups(tickets)),
        dictionary,
    )


@keeps_only_result
def encoded_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each ticket as numeric features and both labels, using -1 for values unseen in training."""
    encoded, _ = _encoded(spark, data_dir)
    return encoded


@keeps_only_result
def decoded_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each ticket's encoded features back to text, to show the values a model actually receives."""
    return encoding.decode_intake(*_encoded(spark, data_dir)).select(
        "number", "split", *INTAKE_TEXT
    )


@keeps_only_result
def unseen_intake_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in new tickets that are absent from the training data, a sign that the models need retraining."""
    training_values = encoding.training_values(
        data.split_cases(spark, data_dir, *INTAKE_TEXT)
    )
    return encoding.unseen_intake_values(
        data.table(spark, data_dir, "new_tickets"), training_values
    )


@keeps_only_result
def top_resolving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing model's classes: the twelve groups that resolve the most training tickets."""
    return encoding.top_resolving_groups(
        data.split_cases(spark, data_dir, "final_resolving_group")
    )


@keeps_only_result
def history_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test tickets using historical rates, as a baseline for the trained models."""
    tickets = data.split_cases(spark, data_dir, *HISTORY_COLUMNS)
    return baseline.history_scores(tickets, encoding.routing_groups(tickets))


@keeps_only_result
def breach_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the baseline's breach risk scores."""
    return evaluation.breach_roc_auc(_history_risks(spark, data_dir))


@keeps_only_result
def breach_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and average precision, recall and F1 for the baseline's breach predictions."""
    return evaluation.breach_class_report(_history_risks(spark, data_dir))


def _history_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline.predict_baseline_risks(
        data.split_cases(spark, data_dir, "category", "priority", "is_breached")
    )


@keeps_only_result
def routing_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's routing accuracy on tickets resolved by the top groups."""
    tickets = data.split_cases(spark, data_dir, *HISTORY_COLUMNS)
    groups = encoding.routing_groups(tickets)
    return evaluation.routing_accuracy(baseline.history_scores(tickets, groups), groups)


@scratch_scope()
def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the breach and routing models on the training split, save them, and score the test split."""
    tickets = data.split_cases(spark, data_dir, *INTAKE_FIELDS, *HISTORY_COLUMNS)
    return phases.train_and_score(tickets, Workspace.temporary(spark)).drop(
        "category", "priority"
    )


@scratch_scope()
def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models and write an evaluation report for the held-out test split."""
    workspace = Workspace.temporary(spark)
    tickets = data.split_cases(spark, data_dir, *INTAKE_FIELDS, *HISTORY_COLUMNS)
    return phases.store_evaluation(
        phases.train_and_score(tickets, workspace), tickets, workspace
    ).drop("train_share")


@keeps_only_result
def boosted_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the boosted models, and rank each test ticket's candidate groups by probability."""
    tickets = data.split_cases(spark, data_dir, *INTAKE_FIELDS, *HISTORY_COLUMNS)
    ranked = phases.train_and_rank(tickets, Workspace.temporary(spark))
    return ranked.select(
        "number",
        "candidate_group",
        "final_resolving_group",
        "group_probability",
        "candidate_rank",
    )


@keeps_only_result
def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the breach model every six months on point-in-time data, and score subsequent tickets at intake."""
    return backtest.rolling_backtest(data.log(spark, data_dir))
