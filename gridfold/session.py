"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock arithmetic on timestamp_ntz
# columns, adaptive execution (runtime coalescing, skew-join splitting and
# broadcast conversion only when the measured side is small) and Arrow for
# the few pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gridfold",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if not key.startswith("spark.ui"):
            try:
                spark.conf.set(key, value)
            except Exception:
                pass
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send the library to the workers, once a session, so that they can import it from anywhere."""
    context = spark.sparkContext
    if "gridfold.zip" in {os.path.basename(f) for f in context.listFiles}:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    path = os.path.join(tempfile.mkdtemp(prefix="gridfold-"), "gridfold.zip")  # served while the session lasts
    with zipfile.ZipFile(path, "w") as z:
        for at, _, names in os.walk(os.path.join(root, "gridfold")):
            for name in names:
                if name.endswith(".py"):
                    z.write(os.path.join(at, name), os.path.relpath(os.path.join(at, name), root))
    context.addPyFile(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (the folder set with
    ``SparkContext.setCheckpointDir`` or in the cluster defaults).  Jobs that
    write tables keep them there so that lost executors never take data with
    them; nothing is written to a machine-local temporary folder.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example with SparkContext.setCheckpointDir)")
    return found.rstrip("/")


def work_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A folder under the shared checkpoint folder for one job's output.

    The same ``job`` name gives the same folder, so a rerun overwrites its
    earlier output instead of adding to it; ``fresh=True`` gives a new folder.
    """
    base = f"{shared_dir(spark)}/gridfold/{job}"
    if fresh:
        base = f"{base}/{uuid.uuid4().hex}"
    return base


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return path.startswith("file:") or os.path.isabs(path)
