"""Session settings the jobs rely on, and the shared folder for their state."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings applied by ``configure``. Adaptive execution re-plans joins and
# coalesces small shuffles at run time; duplicate JSON keys resolve to the
# last value, as in common JSON readers.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    Taken from ``spark.checkpoint.dir``; a job that must persist state
    fails early when the session names none.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs keep their state in that shared folder")
    # A single-machine session has no shared folder; a fresh local one
    # stands in and is recorded in the session for later calls.
    d = tempfile.mkdtemp(prefix="schemadrift-")
    spark.conf.set("spark.checkpoint.dir", d)
    return d


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point Dataset.checkpoint() at the shared folder."""
    d = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    The registry scan source and the publishing function run on executors
    and import this package there. It is zipped once per application and
    added with ``addPyFile``; Spark copies the archive to every executor,
    as ``--py-files`` does. Executors of an application that already has
    the package installed simply find it twice.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    name = os.path.basename(root)
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{name}-pkg-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, dirs, files in os.walk(root):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith(".py"):
                    path = os.path.join(folder, f)
                    z.write(path, os.path.join(name, os.path.relpath(path, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
