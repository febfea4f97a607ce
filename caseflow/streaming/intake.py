"""Streaming jobs for scoring requests, new tickets and the update feed.

Duplicate messages can arrive arbitrarily far apart, so no watermark could bound the deduplication state.
Messages are deduplicated against the ids in the target table instead, which also makes batch replays idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caseflow.operators import baseline
from caseflow.operators.cleaning import IS_CORRUPT, clean_log
from caseflow.operators.decisions import DecisionPolicy
from caseflow.plans.scoring import Scorer, check_requests
from caseflow.storage.scratch import materialize
from caseflow.storage.workspace import Workspace
from caseflow.streaming.runner import start


def score_requests(
    requests: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    playbook: DecisionPolicy = DecisionPolicy(),
) -> StreamingQuery:
    """Append one decision card per valid request to ``request_cards``, and quarantine invalid requests.

    Uses the models and rules that are saved when the stream starts.
    """
    scorer = Scorer(workspace, playbook)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        workspace.request_cards.append_new(
            scorer.request_cards(check_requests(batch_df, workspace)), "request_id"
        )

    return start(requests, workspace, "score_requests", process_batch, every)


def ingest_feed(
    feed: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Deduplicate messages, appending cleaned ones to ``clean_feed`` and corrupt ones as is to ``corrupt_messages``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        messages_df = materialize(batch_df.dropDuplicates(["feed_id"]), "messages")
        workspace.clean_feed.append_new(
            clean_log(messages_df, keep=["feed_id", "delivered_at"]), "feed_id"
        )
        workspace.corrupt_messages.append_new(messages_df.filter(IS_CORRUPT), "feed_id")

    return start(feed, workspace, "ingest_feed", process_batch, every)


def count_intake(
    new_tickets: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Upsert ticket counts and expected breaches per hour and category into ``intake_volume``.

    Breach rates come from the cases stored when the stream starts. There is no watermark, since
    late-arriving tickets must still be counted.
    """
    breach_rates = baseline.BreachRates(workspace.cases.read(), ["category"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        workspace.intake_volume.upsert(
            baseline.with_expected_breaches(batch_df, breach_rates),
            ["hour_start", "category"],
        )

    return start(
        baseline.intake_volume(new_tickets),
        workspace,
        "count_intake",
        process_batch,
        every,
    )
