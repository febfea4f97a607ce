"""SparkSession setup for the CLI. The library itself works with any caller-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from caseflow.storage.scratch import is_local

PREFERRED_SETTINGS = {
    # Logs compress about 10x, so even a few megabytes are worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(spark_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession configured with ``spark_conf``.

    ``PREFERRED_SETTINGS`` apply only to keys not set by ``spark_conf``, spark-submit or the cluster defaults.
    """
    spark = (
        SparkSession.builder.appName("caseflow")
        .config(map=dict(spark_conf or {}))
        .getOrCreate()
    )
    defaults = dict(PREFERRED_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
