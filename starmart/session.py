"""Session helpers: the shared work folder and the settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that keep plans adaptive; each is applied only where the session has no value yet.
ADAPTIVE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None (for example under Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def session_key(spark: SparkSession) -> str:
    """An id of the running application, for per-session caches."""
    app = spark.conf.get("spark.app.id", None)
    if app:
        return app
    sc = _context(spark)
    return sc.applicationId if sc is not None else str(id(spark))


def work_root(spark: SparkSession) -> str:
    """The shared folder for materialised intermediates.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without that setting gets a private temporary folder; a
    cluster session without it is an error, since a machine-local folder is
    not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not root and sc is not None:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="starmart-")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared work root."""
    return f"{work_root(spark).rstrip('/')}/starmart/{label}-{uuid.uuid4().hex[:12]}"


def configure(spark: SparkSession) -> SparkSession:
    """Apply adaptive-execution defaults where the session leaves them unset and
    make sure a checkpoint folder exists."""
    for key, value in ADAPTIVE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    work_root(spark)
    return spark


def run_jobs(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent Spark actions at the same time and return their results by name.

    Each value of ``tasks`` is a no-argument callable that triggers Spark jobs
    (for example a table write). Submitting independent jobs together lets the
    scheduler fill idle executor slots while one job waits on a small stage.
    The first failure is raised after all tasks have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1 or max_workers <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
        if errors:
            raise errors[0]
        return {name: f.result() for name, f in futures.items()}
