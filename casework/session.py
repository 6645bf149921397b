"""Spark settings suited to these jobs, sized from the cluster and the input.

The jobs rely on adaptive execution: it coalesces small shuffle partitions,
switches joins to broadcast when a side turns out small at run time, and splits
partitions skewed by hot keys (the mega-case, the busiest staff). The partition
counts are sized so that one shuffle partition stays near ``target_partition_bytes``
at the expected input size.
"""

from __future__ import annotations

import math


def recommended_conf(
    total_cores: int,
    input_bytes: int,
    target_partition_bytes: int = 256 * 1024 * 1024,
    broadcast_bytes: int = 64 * 1024 * 1024,
) -> dict[str, str]:
    """Settings for a session that will run the jobs over ``input_bytes`` of tables on ``total_cores`` cores."""
    partitions = max(2 * total_cores, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 512 * 1024 * 1024)),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def apply_conf(spark, conf: dict[str, str]) -> None:
    """Set runtime SQL settings on an existing session."""
    for key, value in conf.items():
        spark.conf.set(key, value)
