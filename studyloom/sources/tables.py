"""Readers for the Parquet tables, always with a declared schema.

A table named ``t`` lives at ``{data_dir}/t.parquet`` (one file or a folder of
part files). A missing table raises ``FileNotFoundError`` before any job runs,
so a job never returns partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import REQUIRED, SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; fail if it is missing."""
    path = table_path(data_dir, name)
    if not _exists(spark, path):
        raise FileNotFoundError(f"table {name!r} not found at {path}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_checked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table as stored and add ``fits``: whether every value fits its declared type.

    A value that does not fit becomes null instead of ending the job.
    """
    stored = spark.read.parquet(table_path(data_dir, name))
    fields, fits = [], F.lit(True)
    for f in SCHEMAS[name].fields:
        if f.name not in stored.columns:
            fields.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif stored.schema[f.name].dataType == f.dataType:
            fields.append(F.col(f.name))
        else:
            value = F.col(f.name).try_cast(f.dataType)
            fits = fits & (value.isNotNull() | F.col(f.name).isNull())
            fields.append(value.alias(f.name))
    return stored.select(*fields, fits.alias("fits"))


def check_present(spark: SparkSession, data_dir: str, names) -> None:
    """Fail if any of the tables is missing, before one is used."""
    missing = [n for n in names if not _exists(spark, table_path(data_dir, n))]
    if missing:
        raise FileNotFoundError(f"missing tables under {data_dir}: {', '.join(missing)}")


def read_tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    """Read several tables; every one is checked before any is used."""
    check_present(spark, data_dir, names)
    return {n: read_table(spark, data_dir, n) for n in names}


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger=500):
    """Read a table folder (or file) as a stream of appended Parquet files."""
    path = table_path(data_dir, name)
    if not _exists(spark, path):
        raise FileNotFoundError(f"table {name!r} not found at {path}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_file(spark, path):
        # The stream source lists folders; a one-file table is read through a
        # pattern that matches exactly that file.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.isFile(hpath)


def required_present(name: str):
    """Predicate: every never-null column of the table is present."""
    cond = F.lit(True)
    for col in REQUIRED.get(name, ()):
        cond = cond & F.col(col).isNotNull()
    return cond


def read_valid(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    """Read several tables, leaving out rows that lack a value or hold one of the wrong type.

    Columns stored with their declared type are read as they are, so filters on
    them still reach the scan.
    """
    check_present(spark, data_dir, names)
    return {name: read_checked(spark, data_dir, name).where(required_present(name) & F.col("fits")).drop("fits")
            for name in names}


def fingerprint(spark: SparkSession, data_dir: str, names, *extra) -> str:
    """A short key that changes when any of the tables' files change.

    Built from each table's path, and the size and modification time of the
    files below it (a listing, no data is read).
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [data_dir.rstrip("/"), *map(str, extra)]
    for name in names:
        hpath = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = hpath.getFileSystem(conf)
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
        parts.append(name + "=" + ",".join(sorted(entries)))
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
