"""Session settings and shared output locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution with skew-join
# splitting, UTC session time, ANSI SQL semantics, and checkpoints removed once
# nothing refers to them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "scorekeep", conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder: the checkpoint directory, else the warehouse.

    ``spark.checkpoint.dir`` names a folder every executor can reach; when it
    is unset the warehouse directory is used, and the reliable checkpoint
    directory is pointed at a folder under it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scorekeep"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a shared directory; returns it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = shared_root(spark) + "/checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's files under the shared root, unique per run when ``run_id`` is None."""
    return f"{shared_root(spark)}/scorekeep/{job}/{run_id or uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for a job whose state must survive restarts."""
    return f"{shared_root(spark)}/scorekeep/{job}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for the Python data source).

    When the package is installed on every executor this is a no-op;
    otherwise a zip of it is built on the driver once per application and
    handed to ``SparkContext.addPyFile``, which distributes it with the job.
    """
    import importlib.util
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    holder = tempfile.mkdtemp(prefix="scorekeep-pyfiles-")
    archive = os.path.join(holder, "scorekeep.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, names in os.walk(pkg_dir):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(base, n)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    if importlib.util.find_spec("scorekeep") is not None:
        sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
