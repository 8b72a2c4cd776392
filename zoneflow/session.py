"""Spark session set-up and the shared work folder for written intermediates."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every zoneflow job relies on: adaptive execution sizes shuffles and
# splits skewed partitions (one pickup zone can hold a large share of trips),
# timestamps stay wall-clock, and the Spark UI stays off.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for full-size data on a cluster: many shuffle partitions that
# adaptive execution coalesces to ~256 MB each, 256 MB input splits, and
# broadcasts capped well below executor memory. Trip counts aggregate
# map-side, so shuffles carry per-task partial counts, not trip rows.
CLUSTER_CONF: dict[str, str] = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(app_name: str = "zoneflow", master: str | None = None,
                conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Return a session with zoneflow's defaults (plus :data:`CLUSTER_CONF` with
    ``cluster=True``); ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    profile = {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {})}
    for key, value in {**profile, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written intermediates.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a fresh temporary folder;
    a cluster session without one is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="zoneflow-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/zoneflow/{name}-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    """True for paths on the local file system (no scheme, or ``file:``)."""
    return "://" not in path or path.startswith("file:")


def local_os_path(path: str) -> str:
    """Strip a ``file:`` scheme for use with the os module."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return os.fspath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``zoneflow`` importable in Python workers that run its pandas functions.

    The package is zipped once per application and added with ``addPyFile``,
    the way ``--py-files`` distributes code; Spark copies it to every executor.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = new_work_path(spark, "pyfiles")
    folder = local_os_path(target) if is_local_path(target) else tempfile.mkdtemp(prefix="zoneflow-")
    os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, "zoneflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df, name: str):
    """Write ``df`` as a Parquet table under the shared folder and read it back.

    Cuts the lineage of iterative jobs like ``checkpoint()`` does, and the
    read-back table carries its real size, so later joins are planned from
    measured sizes rather than unknown ones.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
