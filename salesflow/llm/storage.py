"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.sources.tables import shared_dir


def work_path(df: DataFrame, label: str) -> str:
    """A new path for `label` in the folder that all executors share."""
    return f"{shared_dir(df.sparkSession)}/salesflow/llm/{label}-{uuid.uuid4().hex}"


# Without it shuffle files stay until the session's garbage collection finds them.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of what runs here as soon as it has ended."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet in the shared folder and return it read back.

    What reads the result starts from files, so a lost executor costs a
    re-read and not the work before it. The folder outlives the call, since
    the returned table is read later; the storage's retention rules end it.
    """
    path = work_path(df, label)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, label: str) -> DataFrame:
    """Write `df` and return it with `row_no`: its rows counted from 0, in the order of its partitions."""
    place = F.monotonically_increasing_id()  # the partition's number in the upper bits, the row's in the lower 33
    table = written(df.select("*", F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("nth")), label)
    sizes = table.groupBy("part").agg(F.count("*").alias("size"))
    before = sizes.selectExpr("part", "sum(size) OVER (ORDER BY part) - size AS before")
    # One short row per partition, whatever the number of rows.
    return table.join(F.broadcast(before), "part").withColumn("row_no", F.col("before") + F.col("nth")).drop("part", "nth", "before")
