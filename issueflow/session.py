"""Session settings and the shared workspace used for versioned tables and stream checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: instants are read and dates are cut in UTC, and
# adaptive execution re-plans joins, coalesces partitions and splits skewed ones.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def use_pipeline_settings(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the pipeline needs to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a location every executor can reach, so an unset
    value is an error there.  In local mode (tests, laptops) a private folder is
    created and registered as the checkpoint directory.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for issueflow jobs")
    root = tempfile.mkdtemp(prefix="issueflow-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job under the shared root."""
    path = f"{shared_root(spark)}/issueflow/{name}/run-{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


_SHIPPED_KEY = "issueflow.executorPackage"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers that run its pandas functions.

    Functions passed to ``mapInPandas`` refer to this package by name, so the
    executors need it on their path.  A zip of the package is built on the
    driver, copied once per session to the shared root and registered from there
    with ``addPyFile``; on clusters where the package is installed on every node
    this is harmless.
    """
    if spark.conf.get(_SHIPPED_KEY, None):
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = new_workspace(spark, "package")
    local_dir = tempfile.mkdtemp(prefix="issueflow-pkg-")
    archive = shutil.make_archive(os.path.join(local_dir, "issueflow"), "zip", os.path.dirname(package_dir),
                                  os.path.basename(package_dir))
    if target.startswith("/") or target.startswith("file:"):
        shipped = os.path.join(target.removeprefix("file:"), "issueflow.zip")
        shutil.copyfile(archive, shipped)
    else:
        shipped = f"{target}/issueflow.zip"
        jvm = spark.sparkContext._jvm
        dest = jvm.org.apache.hadoop.fs.Path(shipped)
        fs = dest.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.copyFromLocalFile(jvm.org.apache.hadoop.fs.Path(archive), dest)
    spark.sparkContext.addPyFile(shipped)
    spark.conf.set(_SHIPPED_KEY, shipped)
