"""Session settings for running the jobs on large data.

The jobs rely on adaptive query execution: shuffle partitions are coalesced
after each stage, skewed partitions of left, inner and anti joins are split,
and sort-merge joins whose side turns out small are switched to broadcast
joins at run time. These settings size the work for a given input volume;
set them when building the session (they are ordinary Spark settings).
"""

from __future__ import annotations

import math

MB = 1024 * 1024


def large_data_settings(input_bytes: int, target_partition_mb: int = 256) -> dict[str, str]:
    """Spark settings for jobs over roughly ``input_bytes`` of Parquet.

    * ``spark.sql.shuffle.partitions``: enough initial partitions that the
      largest shuffle (the sales feed keyed by store, date and holiday flag)
      stays near ``target_partition_mb`` per task before coalescing; adaptive
      execution then merges small ones.
    * ``spark.sql.files.maxPartitionBytes``: scan splits of the same size.
    * Skew join splitting for partitions five times the median and above
      ``target_partition_mb``; broadcast joins only below 64 MB, both as
      planned from statistics and as decided at run time.
    """
    partitions = max(200, math.ceil(input_bytes / (target_partition_mb * MB)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{target_partition_mb}m",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mb}m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.session.timeZone": "UTC",
    }
