"""Where jobs put their outputs and lineage-cutting checkpoints.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session, never invented), so a lost
executor or a restarted driver finds the files again.  Each run takes a new
sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; raises when none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (a shared file system "
            "path) or call sparkContext.setCheckpointDir()"
        )
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "orchard", f"{job}-{uuid.uuid4().hex}")


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Session settings the jobs are planned for: adaptive execution (which
    coalesces small shuffle partitions, splits skewed join partitions and
    turns small joins into broadcasts after measuring them), UTC session time
    and, optionally, the initial shuffle partition count.

    Size ``shuffle_partitions`` so each holds a few hundred MB of the largest
    shuffle (for 100 TB of sales lines, whose daily aggregate is far smaller,
    a few thousand); adaptive execution then merges partitions that come out
    small.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf
