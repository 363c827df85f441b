"""Spark session settings and lineage cutting.

Every job in the package runs on whatever session the caller passes in. These
helpers only build a session for local runs and tests, and cut long lineages
through the checkpoint folder the cluster configures.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and switches joins to broadcast at
# run time when a side turns out small; all times are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "kiltie", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses `spark.checkpoint.dir` when the cluster sets it. Only a local session
    without that setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="kiltie-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint folder for tables a job writes.

    Spark creates the folder with the first table written there, in whatever
    file system the checkpoint folder lives.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet below the checkpoint folder and read it back.

    Later stages start from the files, so a lost executor costs no recomputation,
    and columns that a later stage does not use are not read.
    """
    folder = work_dir(df.sparkSession, name)
    if (temporary := _temporary.get()) is not None:
        temporary.append(folder)
    path = f"{folder}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_temporary: ContextVar[list[str] | None] = ContextVar("temporary tables", default=None)


def remove_table(spark: SparkSession, path: str) -> None:
    """Delete a folder that `work_dir` named, in whatever file system it lives."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what `saved` writes inside this block once the block ends.

    Write the result inside it: a DataFrame that is read later would miss its tables.
    """
    paths: list[str] = []
    token = _temporary.set(paths)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in paths:
            remove_table(spark, path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` reliably so later stages and retries do not recompute it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by local Python workers, once per session.

    Python UDFs are resolved by module name in the workers. A cluster installs
    the package on its executors (or passes it with --py-files); a local session
    started from a script elsewhere may not have it on the workers' path, so it
    is zipped and added to the session's Python files.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or getattr(sc, "_kiltie_shipped", False):
        return
    import zipfile

    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="kiltie-pyfiles-"), "kiltie.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(target)
    sc._kiltie_shipped = True
