"""Session settings the jobs are designed around.

The jobs rely on adaptive query execution for run-time broadcast decisions,
partition coalescing and skew splitting, and on a shared checkpoint folder
for staged tables, checkpoints and stream state. ``cluster_conf`` sizes the
rest for a large cluster; values are starting points, not limits.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def cluster_conf(executors: int = 1000, cores_per_executor: int = 4) -> dict[str, str]:
    """Settings for a cluster of ``executors`` x ``cores_per_executor`` task slots."""
    slots = executors * cores_per_executor
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Upper bound for shuffle partitions; AQE coalesces small ones after each stage.
        "spark.sql.shuffle.partitions": str(max(200, slots * 4)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        # Scans split Parquet into tasks of this size.
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        # Broadcast only sides measured under this size; larger ones stay shuffle joins.
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(app_name: str = "memberpulse", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with ``conf`` applied (nothing is set when ``conf`` is None)."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
