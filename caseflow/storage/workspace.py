"""The root folder for all job outputs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from caseflow.storage.scratch import create_scratch_folder
from caseflow.storage.tables import VersionedOutput, Table


class Workspace:
    """The outputs of one service desk, each stored in a subfolder named after its attribute."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

        # Ingestion of CSV exports.
        self.imported_log = self._table("imported_log")
        self.rejected_lines = self._table("rejected_lines")
        self.rejected_files = self._table("rejected_files")
        self.rejected_records = self._table("rejected_records")

        # Outputs of the six pipeline phases, in execution order.
        self.cleaning_report = self._table("cleaning_report")
        self.traces = self._table("traces")
        self.cases = self._table("cases")
        self.transitions = self._table("transitions")
        self.process_features = self._table("process_features")
        self.feature_store = self._table("feature_store")
        self.case_profiles = self._table("case_profiles")
        self.outlier_audit = self._table("outlier_audit")
        self.rules = self._table("rules")
        self.models = VersionedOutput(spark, f"{self.path}/models")
        self.scored_tickets = self._table("scored_tickets")
        self.evaluation = self._table("evaluation")
        self.queue = self._table("queue")

        # Other persisted analyses.
        self.handouts = VersionedOutput(spark, f"{self.path}/handouts")
        self.rework_rules = self._table("rework_rules")
        self.intake_dictionary = self._table("intake_dictionary")
        self.catalog = VersionedOutput(spark, f"{self.path}/catalog")
        self.rejected_catalogs = self._table("rejected_catalogs")

        # Intake request scoring.
        self.request_cards = self._table("request_cards")
        self.rejected_requests = self._table("rejected_requests")

        # Incremental refresh from feed deliveries.
        self.merged_log = self._table("merged_log", "number", "line_no")
        self.line_index = self._table("line_index", "line_no")
        self.transition_totals = self._table("transition_totals")
        self.open_queue = self._table("open_queue")

        # Streaming jobs. History tables hold the updates a job has processed so far, and outline tables
        # summarize the days and groups that occur in each ticket's updates.
        self.clean_feed = self._table("clean_feed")
        self.corrupt_messages = self._table("corrupt_messages")
        self.ticket_status = self._table("ticket_status")
        self.live_features = self._table("live_features", "number")
        self.live_features_history = self._table(
            "live_features_history", "number", "day", "line_no"
        )
        self.live_features_outline = self._table("live_features_outline", "number")
        self.alerts = self._table("alerts")
        self.alerts_history = self._table("alerts_history", "number", "day", "line_no")
        self.alerts_outline = self._table("alerts_outline", "number")
        self.intake_volume = self._table("intake_volume")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Workspace:
        """Create a workspace in shared scratch storage that lasts for the lifetime of the Spark application."""
        return cls(spark, create_scratch_folder(spark, "workspace").path)

    def _table(self, name: str, *sort_columns: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}", sort_columns)

    @property
    def tables(self) -> dict[str, Table]:
        """All tables by name, whether or not they have been written."""
        return {
            name: output
            for name, output in vars(self).items()
            if isinstance(output, Table)
        }

    def progress(self, phase: str) -> VersionedOutput:
        """Return the output that holds the completion marker for ``phase``."""
        return VersionedOutput(self.spark, f"{self.path}/_progress/{phase}")

    def stream_checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return f"{self.path}/_streams/{job_name}"
