"""Session settings and the shared working folder for staged tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: AQE re-plans joins at runtime (broadcast
# when a side turns out small, split skewed join partitions), timestamps are
# handled in UTC, and Arrow carries the batches of the workbook codec.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sheetfold", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in spark.checkpoint.dir, if any."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    Staged tables, state versions and reports are written there, so they
    survive the loss of an executor and cut long lineages.  The folder name is
    unique per call; nothing in it is ever overwritten.
    """
    root = checkpoint_root(spark) or _local_checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), "sheetfold", job, uuid.uuid4().hex)


def _local_checkpoint_root(spark: SparkSession) -> str:
    """A scratch checkpoint folder, only for a single-machine session that names none.

    On a cluster a machine-local folder would be lost with its executor, so
    there the shared folder must be configured.
    """
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for staged tables")
    root = tempfile.mkdtemp(prefix="sheetfold-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


_SHIPPED: set[str] = set()


def _workers_import(spark: SparkSession) -> bool:
    """True when a Python worker can already import this package."""
    import importlib.util

    import pyarrow as pa

    def probe(batches):
        ok = importlib.util.find_spec("sheetfold") is not None
        for _ in batches:
            pass
        yield pa.RecordBatch.from_pydict({"ok": [ok]})

    try:
        return all(r.ok for r in spark.range(1).mapInArrow(probe, "ok boolean").collect())
    except Exception:
        return False


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Workbook decoding and encoding run library code inside tasks.  Where the
    package is installed on the executors, or given with ``--py-files``,
    nothing is done; otherwise it is zipped from where the driver imports it
    and added with ``addPyFile``, which serves it from the driver.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if _workers_import(spark):
        _SHIPPED.add(app)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    fd, archive = tempfile.mkstemp(prefix="sheetfold-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
