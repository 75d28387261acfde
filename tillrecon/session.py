"""Where jobs keep their outputs, checkpoints and history tables.

Everything goes under one shared folder: ``spark.tillrecon.outputDir`` when
set, else ``<spark.checkpoint.dir>/tillrecon``. On a cluster that folder is the
shared store the cluster names for checkpoints, so outputs survive the loss of
any executor.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tillrecon.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or spark.tillrecon.outputDir)"
        )
    return path


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    return root if root else os.path.join(checkpoint_dir(spark), "tillrecon")


def output_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(output_root(spark), *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A folder no earlier run has used, for outputs that must start empty."""
    return os.path.join(output_root(spark), *parts, f"run-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there, on whatever file system it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
