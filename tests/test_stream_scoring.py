"""Stream scoring skips the expensive parsing that only edge-case requests need."""

from __future__ import annotations

from caseflow.functions import json_text
from caseflow.queries import data
from caseflow.schema import REQUESTS_SCHEMA
from caseflow.sources.inputs import stream_parquet
from caseflow.streaming import intake
from tests import made_up
from tests.compare import collect_rows


def test_simple_requests_are_scored_without_fallback_parser(
    workspace, finished_run, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        json_text, "parse_document", lambda _: "cast(NULL AS array<map<string,string>>)"
    )
    # Synthetic test data.
    request = {
        "request_id": 1,
        "received_at": made_up.at(0),
        "body": '{"category": "Net 4", "open_hour": 3}',
    }
    path = data.path(
        made_up.write_data_folder(tmp_path, intake_requests=[request] * 2),
        "intake_requests",
    )
    workspace.models = finished_run.models
    intake.score_requests(
        stream_parquet(workspace.spark, path, REQUESTS_SCHEMA), workspace
    ).awaitTermination()
    assert collect_rows(
        workspace.request_cards.read().select("request_id", "category")
    ) == [(1, "Net 4")]
