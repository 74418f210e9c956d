"""Session settings and shared folders.

`build_session` applies the settings the jobs are written for: adaptive query
execution (runtime coalescing, skew-join splitting and broadcast conversion from
measured sizes), UTC session time, ANSI casts and no web UI.

`work_dir` resolves the shared folder used for checkpoints and job outputs. On a
cluster it is the folder named by `spark.checkpoint.dir`; a private temporary
folder is only created for local sessions that leave the setting unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.cadenza.output.dir"


def build_session(
    master: str | None = None,
    app_name: str = "cadenza",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only locally."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="cadenza-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs: the configured output folder or the checkpoint folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = os.path.join(ensure_checkpoint_dir(spark), "cadenza-output")
    return os.path.join(root, *parts)


def unique_work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under `work_dir`, for intermediate tables of one run."""
    return work_dir(spark, *parts, uuid.uuid4().hex)
