"""Session settings and the shared work folder.

Jobs that write intermediate or published data put it under the folder the cluster names
in ``spark.checkpoint.dir`` (a shared file system on a cluster), one fresh sub-folder per run.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry; ``recommended_conf`` returns them for a builder.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED_CONF)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediates.

    Reads ``spark.checkpoint.dir`` from the session. Only a local-mode session without
    that setting (a test or a laptop run) gets a private temporary folder, which is then
    registered as its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; cabstar writes its work there")
    root = tempfile.mkdtemp(prefix="cabstar-work-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the work root."""
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/cabstar/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def run_id() -> str:
    return f"{_dt.datetime.now().strftime('%Y%m%dT%H%M%S')}_{uuid.uuid4().hex[:8]}"
