"""Configurable parameters for a pipeline run."""

from __future__ import annotations

from dataclasses import dataclass

from caseflow.errors import InvalidSettingError
from caseflow.operators.clusters import CLUSTERS
from caseflow.operators.decisions import DecisionPolicy
from caseflow.operators.encoding import ROUTING_GROUPS
from caseflow.operators.models import TreeSettings
from caseflow.operators.rules import Thresholds
from caseflow.operators.scaling import OUTLIER_SHARE
from caseflow.operators.split import TRAIN_SHARE
from caseflow.schema import SEED


@dataclass(frozen=True)
class Settings:
    """Run configuration. Together with the input data, it fully determines the results.

    Attributes:
        train_share: Fraction of tickets, oldest first, used to train the models.
        outlier_share: Fraction of tickets flagged as outliers.
        seed: Seed for all random operations.
        clusters: Number of workload clusters.
        routing_groups: Number of highest-volume resolving groups used as classes by the routing model.
        rules_from_training_only: Exclude holdout tickets from rule mining as well as from model training.
    """

    train_share: float = TRAIN_SHARE
    outlier_share: float = OUTLIER_SHARE
    seed: int = SEED
    clusters: int = CLUSTERS
    routing_groups: int = ROUTING_GROUPS
    rules_from_training_only: bool = False
    thresholds: Thresholds = Thresholds()
    trees: TreeSettings = TreeSettings()
    playbook: DecisionPolicy = DecisionPolicy()

    def __post_init__(self) -> None:
        for name in ("train_share", "outlier_share"):
            if not 0 < getattr(self, name) < 1:
                raise InvalidSettingError(f"{name} must lie strictly between 0 and 1")
        if self.seed < 0:
            raise InvalidSettingError("seed must not be negative")
