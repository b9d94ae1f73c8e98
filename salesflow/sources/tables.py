"""Access to landed tables and to the shared working folder of a session."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table, `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# Folders made for local sessions that name no spark.checkpoint.dir, by application.
_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Jobs that write tables put them under this folder, so that every executor
    can reach them and they outlive any one machine. The setting is fixed
    when the session starts; a local session without it gets a folder of
    its own, while a cluster session without it is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        # A local session runs on one machine, so a folder of its own is shared by all its tasks.
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_DIRS:
            _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="salesflow-")
        base = _LOCAL_DIRS[app]
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for `job` run over the input at `source`.

    Reruns over the same input write new versions under the same folder.
    """
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/salesflow/{job}/{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path`; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


PARSE_PARTITIONS = "salesflow.parsePartitions"


def spread(df: DataFrame) -> DataFrame:
    """Spread raw lines over as many partitions as the session setting `salesflow.parsePartitions` says.

    Parsing is CPU-bound and runs where the scan runs, which suits inputs of
    many splits: without the setting they stay as they are. Set it where one
    or two large unsplittable files land, so that all cores share the work.
    Rows are placed by a hash of their position in their split, which is
    repeatable when a task is retried and even for many identical rows.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    if partitions is None:
        return df
    return df.repartition(int(partitions), F.xxhash64(F.monotonically_increasing_id()))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet under a new path in the shared folder and return it read back.

    For a table that is read several times, by results that are lazy too. It stays
    until the storage's retention rules end it.
    """
    path = f"{shared_dir(df.sparkSession)}/salesflow/tables/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, label: str = "staged") -> Iterator[DataFrame]:
    """Write `df` once as Parquet in the shared folder and yield it read back.

    Several results built from one expensive table then read the written
    copy: each plan is a plain scan, the table is computed exactly once,
    and a lost executor costs a re-read rather than a recomputation. The
    folder is made here and removed again when the block ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/salesflow/staging/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
