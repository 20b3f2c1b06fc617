"""Session helpers.

Jobs never change a session's global settings except the checkpoint folder,
and only where none is set. Work folders (stream checkpoints, stored tables,
lineage cuts) live under ``spark.checkpoint.dir`` so that on a cluster they
sit on the shared file system the cluster names there.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "ledgerlens",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew-join handling on."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, as in a plain local session, one is created under the SQL
    warehouse folder and registered with the context.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_value = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        conf_value = warehouse.rstrip("/") + "/_ledgerlens_checkpoints"
    sc.setCheckpointDir(conf_value)
    return (sc.getCheckpointDir() or conf_value).rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, job: str = "lineage_cut") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used by iterative jobs so that a lost executor recomputes at most one
    step; the stored copy is a plain table, so later joins plan normally.
    """
    out = new_work_dir(df.sparkSession, job)
    df.write.parquet(out)
    return df.sparkSession.read.parquet(out)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for the few places that need an OS path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if not path.startswith("/") else path


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over all task slots when it arrives in fewer partitions.

    Text extraction is CPU-bound per row; a corpus stored in one small file
    would otherwise be processed by a single task. Large inputs already come
    in many splits and are left untouched (no shuffle).
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
