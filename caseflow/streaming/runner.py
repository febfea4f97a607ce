"""Runner for streaming jobs that write their micro-batches to tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caseflow.storage.scratch import scratch_scope
from caseflow.storage.workspace import Workspace

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    stream_df: DataFrame,
    workspace: Workspace,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming job, resuming from its checkpoint.

    A micro-batch runs every ``trigger_interval``, such as '1 minute'; with None, the job processes all available
    data and stops. After a failure Spark replays the last batch, so ``process_batch`` must be idempotent.
    A batch's scratch data is deleted when the batch ends.
    """
    # State grows with the number of tickets, so keep it off-heap in RocksDB unless the session sets a provider.
    if stream_df.sparkSession.conf.get(STATE_STORE_KEY, None) is None:
        stream_df.sparkSession.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", workspace.stream_checkpoint(job_name))
        .foreachBatch(scratch_scope()(process_batch))
        .trigger(**trigger)
        .start()
    )
