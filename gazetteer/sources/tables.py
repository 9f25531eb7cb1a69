"""Reading the registry's Parquet tables and choosing where jobs write."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none (a local run), a private folder is created and
    registered, so that later checkpoints and written tables land in it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="gazetteer-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, beside the session's checkpoints."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/gazetteer-{job}/{uuid.uuid4().hex}"


def write_once(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to a new folder and read it back.

    Its shuffle files are deleted as soon as it is written.  Otherwise they
    fill the executors' disks until the Spark driver next collects garbage.
    """
    spark, setting = frame.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        frame.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
    return spark.read.schema(frame.schema).parquet(path)
