"""Session helpers: a tuned session builder and the shared work folder."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic, adaptive execution for
# skewed city keys (one city may hold a large share of all readings), and Arrow
# for the few Python-side steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cityscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (a
    shared file system every executor can reach); without one the job stops. When a
    local session has none, a fresh local folder is created and registered.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        context = None
    if context is not None:
        jsc_dir = context._jsc.sc().getCheckpointDir()
        if jsc_dir.isDefined():
            return jsc_dir.get().rstrip("/")
    if not spark.conf.get("spark.master", "local").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors can reach")
    local = tempfile.mkdtemp(prefix="cityscope-")
    spark.conf.set("spark.checkpoint.dir", local)
    if context is not None:
        context.setCheckpointDir(local)
    return local


# Folders this process created under the work folder; only these are ever removed.
_CREATED: list[str] = []


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the work folder, unique per call.

    The folder is scratch space of this process: it is removed by
    :func:`release_work_dirs`, which also runs when the process exits.
    """
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _CREATED.append(path)
    return path


def release_dir(path: str) -> None:
    """Remove a scratch folder that :func:`fresh_dir` gave out in this process; any other path raises ``ValueError``."""
    from pyarrow import fs as pafs

    _CREATED.remove(path)
    filesystem, local = arrow_filesystem(path)
    if filesystem.get_file_info(local).type == pafs.FileType.Directory:
        filesystem.delete_dir(local)


def release_work_dirs() -> None:
    """Remove the scratch folders this process created (never any other path)."""
    while _CREATED:
        try:
            release_dir(_CREATED[-1])
        except OSError:
            continue


atexit.register(release_work_dirs)


def as_local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_parent(path: str) -> None:
    os.makedirs(os.path.dirname(as_local_path(path)) or ".", exist_ok=True)


def arrow_filesystem(path: str):
    """``(pyarrow FileSystem, path within it)`` for a local path or a URI (file:, hdfs:, s3:, ...)."""
    from pyarrow import fs as pafs

    if path.startswith("file:") or "://" not in path:
        return pafs.LocalFileSystem(), as_local_path(path)
    return pafs.FileSystem.from_uri(path)
