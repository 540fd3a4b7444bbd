"""Where a run writes: the cluster's shared folder.

Intermediate results and outputs of the query jobs go below the folder named by
``spark.checkpoint.dir``, which every executor can reach.  ``spark.apportion.output.dir``
overrides the output location.  When neither is set (a local test session), a
fresh folder under the system temporary directory is created and registered as
the checkpoint folder; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.apportion.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors can reach")
        configured = tempfile.mkdtemp(prefix="apportion-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder of written outputs (allocations, worklists, audits, staged tables)."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark).rstrip('/')}/outputs"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's scratch data below the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
