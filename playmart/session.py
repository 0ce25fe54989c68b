"""Session settings and the shared scratch location.

Jobs that cut lineage or keep streaming state need a folder that every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; this module reads it from the session.  Where none is
set, a cluster uses a folder beside its warehouse tables, and a single machine a
temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library's plans are written for: adaptive execution re-plans
# joins and aggregations at run time, splits skewed join partitions and
# merges small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "playmart", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = default_checkpoint_dir(sc.master, spark.conf.get("spark.sql.warehouse.dir"))
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def default_checkpoint_dir(master: str, warehouse: str) -> str:
    """A new folder that the driver and all executors of ``master`` can reach."""
    if master == "local" or master.startswith("local["):
        return tempfile.mkdtemp(prefix="playmart-ckpt-")
    return f"{warehouse.rstrip('/')}/_checkpoints/{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made with ``scratch_path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
