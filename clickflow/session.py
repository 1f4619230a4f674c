"""Session settings and the shared work folder.

Jobs run in UTC: event times carry no zone, and the calendar fields of the
refined table are UTC fields. Intermediate tables, streaming checkpoints and
staging folders live under the folder the cluster names in
``spark.checkpoint.dir``; only a local-mode session without that setting gets
a private folder of its own.
"""

from __future__ import annotations

import contextlib
import io
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator

from pyspark.sql import SparkSession

from clickflow.sinks import files

_CHECKPOINT_KEY = "spark.checkpoint.dir"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "clickflow",
    rocksdb_state: bool = False,
) -> SparkSession:
    """A session with the settings the jobs expect: UTC, AQE with skew-join
    splitting and partition coalescing, and no web UI. ``rocksdb_state``
    keeps streaming state (live totals, dedup keys) in RocksDB, off the JVM
    heap, for state that outgrows memory."""
    builder = SparkSession.builder
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every job assumes."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    return str(master).startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a local-mode session gets a fresh private folder, which
    is then recorded as the session's checkpoint folder. On a cluster the
    setting is required, as a machine-local folder would not be shared.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return str(root).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="clickflow-")
    try:
        spark.conf.set(_CHECKPOINT_KEY, root)
    except Exception:
        pass
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/clickflow-work/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers, for
    the steps that run Python per partition (store export).

    A zip of the package is written below the checkpoint root, which every
    executor reads, and added to the session once."""
    if spark.conf.get("spark.clickflow.shipped", "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = f"{work_dir(spark, 'package')}/clickflow.zip"
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as zf:
        for base, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    files.write_bytes(spark, archive, content.getvalue())
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("spark.clickflow.shipped", "true")


@contextlib.contextmanager
def disk_state(spark: SparkSession, wanted: bool = True) -> Iterator[None]:
    """A streaming query that first starts inside the block keeps its state in
    RocksDB on disk, for state that outgrows memory. Its checkpoint remembers that."""
    if not wanted:
        yield
        return
    # Counting a store's rows would cost a read before each write.
    wished = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    before = {key: spark.conf.get(key, None) for key in wished}
    for key, value in wished.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextlib.contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Use ``partitions`` shuffle partitions while the block runs, then put
    the session's own value back. A streaming query fixes its state
    partitions when it first starts, so starting it inside the block sizes
    its state without changing the session for other work."""
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)
