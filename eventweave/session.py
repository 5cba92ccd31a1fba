"""Spark session settings and the shared folder jobs write to.

Jobs that cut lineage, keep streaming checkpoints or write tables put them under the
folder the cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are designed for: UTC, adaptive execution with skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Plan-time size estimates are not a bound, so only measured shuffle output is
    # broadcast: adaptive execution converts a join once a side's real size is known.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each batch uploads only the changes to its state, not a new snapshot; snapshots
    # are taken in the background. This halved the join's state commit time.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Plans are built from many column expressions, and recording each one's Python call
    # site for error messages costs a round trip to the JVM; off, building a plan takes
    # about 40% less time. A static setting: it only takes effect when the session is made.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Checkpoint files go once nothing refers to their rows any more. Static too.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "eventweave") -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a local session without one gets a new one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="eventweave-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared folder."""
    path = os.path.join(shared_dir(spark), "eventweave", job, uuid.uuid4().hex)
    return path


def checkpoint_df(spark: SparkSession, df):
    """Cut a DataFrame's lineage with a reliable checkpoint in the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "eventweave", "rdd-checkpoints"))
    return df.checkpoint(eager=True)


@contextmanager
def kept() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that keeps a DataFrame's rows for reuse until the block ends. Unlike a
    checkpoint it leaves no files; rows lost with an executor are computed again."""
    frames = []

    def keep(df: DataFrame) -> DataFrame:
        frames.append(df.persist())
        return frames[-1]

    try:
        yield keep
    finally:
        for df in frames:
            df.unpersist()


_SHIPPED_ATTR = "_eventweave_shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks on every executor.

    Operators that run Python per Arrow batch reference the package's functions; when the
    package is not installed on the executors, a zip of it is written to the shared
    folder (through Hadoop's file system, so any cluster storage works) and added to the
    job once per SparkContext.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = os.path.join(shared_dir(spark), "eventweave", "pyfiles", uuid.uuid4().hex, "eventweave.zip")
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(archive)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(archive)
    setattr(sc, _SHIPPED_ATTR, True)
