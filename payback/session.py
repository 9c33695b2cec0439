"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "payback", master: str | None = None) -> SparkSession:
    """A session with the settings the model assumes: UTC timestamps and adaptive execution.

    On a cluster, leave ``master`` unset and configure ``spark.checkpoint.dir``
    to a shared folder; jobs that cut lineage or keep state write there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs never fall back to a machine-local folder: without the setting they
    stop with an explanation.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder


def output_root(spark: SparkSession) -> str:
    """The folder that holds the tables and exports of all jobs, the same in every session.

    Set ``spark.payback.output.dir`` to choose it; otherwise it is the session's warehouse.
    """
    return spark.conf.get("spark.payback.output.dir", None) or spark.conf.get("spark.sql.warehouse.dir")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "payback", job, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use ``spark.checkpoint.dir`` when only the setting is present."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
