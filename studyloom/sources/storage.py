"""Where jobs write their snapshots, quarantines, models and stream state.

All outputs go below the shared folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent on a local master
(tests, a laptop) does the library pick a fresh local folder and record it in
the session; on a cluster a missing setting is an error, because a
machine-local folder would not survive the loss of an executor.

Every write goes to a new path (``new_path``); a table that is being read is
never overwritten in place.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared output folder for this session."""
    value = spark.conf.get(_CONF_KEY, None) or spark.sparkContext.getConf().get(_CONF_KEY)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(value)
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {_CONF_KEY} to a shared folder (for example on HDFS or object storage)")
    value = tempfile.mkdtemp(prefix="studyloom-")
    spark.conf.set(_CONF_KEY, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def new_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder below the work dir for one output."""
    return "/".join([work_dir(spark), *parts, uuid.uuid4().hex])


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A named folder below the work dir (for stream checkpoints and models)."""
    return "/".join([work_dir(spark), *parts])


def write_snapshot(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` to a new Parquet snapshot and return a reader of it.

    Reading the written files back cuts the lineage: later stages start from
    the snapshot, not from a recomputation of the whole plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    """The folders in ``root`` in order of name; none if it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isDirectory())


def version_path(root: str) -> str:
    """A new version folder below ``root``; version names sort by creation time."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root}/{stamp}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str | None:
    """The newest complete version below ``root`` (one holding ``marker``), if any."""
    done = [p for p in list_dirs(spark, root) if path_exists(spark, f"{p}/{marker}")]
    return done[-1] if done else None


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` as new files of the table at ``path`` (existing files are untouched)."""
    df.write.mode("append").parquet(path)
