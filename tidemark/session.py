"""Session settings and the shared work area used by jobs that write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC wall clock for TIMESTAMP_NTZ work, adaptive
# execution for runtime re-planning (partition coalescing, skew splits,
# broadcast only when runtime statistics prove a side small).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that materialise tables or keep streaming checkpoints write below
    it, so every executor sees the same files and lost executors can be
    replaced without losing work.  On a cluster the setting must be present;
    only a session that is a single process uses a folder of its own machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # A single-machine session: its own disk is the shared folder.
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def pickle_by_value(module_name: str) -> None:
    """Ship a module's functions to Python workers by value, so pandas-based
    steps run even where the package is installed on the driver only."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder below the shared root for one job run."""
    return f"{shared_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (pandas-based steps).

    On a cluster, install the package on the executors or pass it with
    ``--py-files``.  For a session whose shared folder is on the driver's own
    file system (single machine), this zips the package there and adds it
    with ``addPyFile``.
    """
    import os
    import zipfile

    target = new_work_dir(spark, "package")
    if "://" in target and not target.startswith("file:"):
        raise RuntimeError("ship the package with --py-files on a cluster")
    local = target[len("file:"):] if target.startswith("file:") else target
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "tidemark.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True if ``path`` names an existing folder, on any file system Spark can reach."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def refuse_new_checkpoint(spark: SparkSession, checkpoint: str, output: str) -> None:
    """Fail if ``checkpoint`` is new while ``output`` already holds batches.

    Batches are numbered by the checkpoint, so a new one would start at 0 and
    overwrite what earlier runs wrote.
    """
    if not path_has_entries(spark, f"{checkpoint}/offsets") and path_has_entries(spark, output):
        raise ValueError(f"{output} already holds batches; resume it with its own checkpoint")


def path_has_entries(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists and holds at least one entry, on any file
    system Spark can reach (checked through the Hadoop FileSystem API)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and len(fs.listStatus(hpath)) > 0
