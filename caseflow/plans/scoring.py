"""Score incoming tickets with the saved models and rules (inference only)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.errors import MissingModelsError
from caseflow.operators import decisions
from caseflow.operators.decisions import DecisionPolicy
from caseflow.operators.intake import (
    IS_ACCEPTED,
    rejected_requests,
    validate_requests,
    with_ticket_defaults,
)
from caseflow.operators.models import IntakeModels
from caseflow.plans.phases import load_rules
from caseflow.schema import require_columns
from caseflow.storage.scratch import materialize
from caseflow.storage.workspace import Workspace
from caseflow.threads import run_concurrently


class Scorer:
    """Scores tickets with the models and rules loaded at construction. A missing rule store is treated as empty."""

    def __init__(
        self, workspace: Workspace, playbook: DecisionPolicy = DecisionPolicy()
    ):
        if not workspace.models.version:
            raise MissingModelsError(
                f"there are no saved models in {workspace.path}; run the train phase first"
            )
        self.playbook = playbook
        self.models, self.rules = run_concurrently(
            workspace.spark,
            lambda: IntakeModels.load(workspace.spark, workspace.models.folder),
            lambda: decisions.RuleIndex(load_rules(workspace)),
        )

    def request_cards(self, validated: DataFrame) -> DataFrame:
        """Return a decision card for each row accepted by ``validate_requests``."""
        return decisions.request_cards(
            self.models.score(validated.filter(IS_ACCEPTED)), self.rules, self.playbook
        )

    def submission_cards(self, tickets: DataFrame) -> DataFrame:
        """Return a decision for each typed ticket, using defaults for missing fields. Requires ``submission_id``."""
        require_columns(tickets, ["submission_id"], "the tickets to score")
        return decisions.submission_cards(
            self.models.score(with_ticket_defaults(tickets)), self.rules, self.playbook
        )

    def queue_entries(self, cases: DataFrame) -> DataFrame:
        """Return a queue entry for each row of a case matrix."""
        return decisions.queue_entries(
            self.models.score(cases), self.rules, self.playbook
        )


def check_requests(requests: DataFrame, workspace: Workspace) -> DataFrame:
    """Validate incoming requests and quarantine the rejected ones, skipping request IDs already quarantined."""
    validated = materialize(validate_requests(requests), "requests")
    workspace.rejected_requests.append_new(rejected_requests(validated), "request_id")
    return validated.drop("body")


def score_requests(
    requests: DataFrame,
    workspace: Workspace,
    playbook: DecisionPolicy = DecisionPolicy(),
) -> DataFrame:
    """Return a decision card for each valid request and quarantine invalid requests."""
    scorer = Scorer(workspace, playbook)
    return scorer.request_cards(check_requests(requests, workspace))


def score_tickets(
    tickets: DataFrame,
    workspace: Workspace,
    playbook: DecisionPolicy = DecisionPolicy(),
) -> DataFrame:
    """Score a batch of typed tickets."""
    return Scorer(workspace, playbook).submission_cards(tickets)
