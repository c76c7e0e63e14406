"""Session settings and the shared folder jobs write their state to."""

from __future__ import annotations

import atexit
import contextlib
import os
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession

# Settings every job relies on: UTC rendering, adaptive execution with skew
# handling, and Parquet/Arrow defaults.  Partition counts are left to AQE.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "tvaudience", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks and lineage cuts all live there, so that a
    lost executor or a restarted driver finds them.  Only a local-mode session
    without the setting gets a fresh private folder, kept as its checkpoint folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tvaudience-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def local_path(path: str) -> str | None:
    """The local file path of ``path``, or None when it names another file system."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", path):
        return None
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def written_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that a writer has completed, on any file system; none if it is missing."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    found = [entry.getPath() for entry in files.listStatus(root) if entry.isDirectory()]
    return sorted(p.getName() for p in found if files.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared folder."""
    path = f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
    local = local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
    return path


_inner = threading.local()


def _removal(spark: SparkSession, path: str) -> Callable[[], None]:
    """Removes a folder that this process made, on whatever file system."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def remove() -> None:
        with contextlib.suppress(Exception):  # the JVM may have ended first
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)

    return remove


@contextlib.contextmanager
def intermediate_tables() -> Iterator[None]:
    """Tables that :func:`materialize` writes inside the block are removed at its end."""
    outer, _inner.removals = getattr(_inner, "removals", None), []
    try:
        yield
    finally:
        for remove in _inner.removals:
            remove()
        _inner.removals = outer


def materialize(spark: SparkSession, df, name: str, *by: str):
    """Write an intermediate result as Parquet under the shared folder, in folders by ``by`` if given, and read it back.

    Cuts the lineage (a lost executor costs a re-read, not a recomputation)
    and lets several consumers share one computation of ``df``.  The folder is
    removed at the end of the surrounding :func:`intermediate_tables`, else when the
    Python process that made it ends.
    """
    path = run_dir(spark, name)
    removals = getattr(_inner, "removals", None)
    if removals is None:
        atexit.register(_removal(spark, path))
    else:
        removals.append(_removal(spark, path))
    df.write.mode("overwrite").partitionBy(*by).parquet(path)
    return spark.read.parquet(path)
