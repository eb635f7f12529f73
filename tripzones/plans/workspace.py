"""Saved intermediate tables in the cluster's shared folder.

Cleaned trips, fitted zones and zone names are expensive to recompute and
are reused by many reports, so jobs save them as Parquet under the folder
named by ``spark.checkpoint.dir`` -- the one folder every executor and the
driver share -- keyed by the input files they were built from.  A table
counts as saved only once its ``_SUCCESS`` marker exists, so a job killed
mid-write rebuilds it on the next run.  A file's length and modification time
are part of the key, so a table follows inputs that are replaced in place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripzones.sources.sinks import write_table

ROOT_NAME = "tripzones"


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "saved tables and lineage cuts are written there"
        )
    return d.rstrip("/")


def input_files(df: DataFrame) -> list[tuple[str, int, int]]:
    """Path, length and modification time of every file behind ``df``.

    With all three in its key, a saved table is rebuilt when an input file is
    replaced in place. Folders are listed once each, on the driver.
    """
    spark = df.sparkSession
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = [path_of(spark.sparkContext._jvm.java.net.URI(f)) for f in df.inputFiles()]
    wanted = {f.toUri().getPath() for f in files}
    found = []
    for folder in {f.getParent().toString() for f in files}:
        parent = path_of(folder)
        for status in parent.getFileSystem(conf).listStatus(parent):
            if (name := status.getPath().toUri().getPath()) in wanted:
                found.append((name, status.getLen(), status.getModificationTime()))
    return sorted(found)


def key_of(*parts) -> str:
    h = hashlib.sha256()
    for p in parts:
        h.update(repr(p).encode())
        h.update(b"\x00")
    return h.hexdigest()[:24]


def artifact_path(spark: SparkSession, kind: str, *parts) -> str:
    return f"{shared_root(spark)}/{ROOT_NAME}/{kind}/{key_of(*parts)}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (a Hadoop FS lookup, no job)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def is_saved(spark: SparkSession, path: str) -> bool:
    """True when the table's ``_SUCCESS`` marker exists (a Hadoop FS lookup, no job)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def saved_table(spark: SparkSession, kind: str, parts: tuple, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the saved table for ``parts``, building and writing it first if absent."""
    path = artifact_path(spark, kind, *parts)
    if not is_saved(spark, path):
        write_table(build(), path)
    return spark.read.parquet(path)
