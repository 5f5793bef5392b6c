"""Session helpers: where jobs put intermediate and scratch tables.

Jobs that must write tables (checkpoints, report outputs, stream state) place
them under the shared folder the cluster names in ``spark.checkpoint.dir``.
The setting is read from the session; it is only filled in when it is unset,
with a folder under the session's warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the folder already given to
    ``SparkContext.setCheckpointDir``); when neither is set, a folder under
    the session's warehouse directory is chosen and registered with
    ``setCheckpointDir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return its folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/workforce/{purpose}-{uuid.uuid4().hex[:12]}"
