"""Outputs that lie at the path they are named by and are replaced as a whole.

A new output is written beside the old one and takes its place only once it is
complete, so a failed run leaves the old one as it was. The old output isn't deleted:
it is set aside in the same folder under a name that readers of the folder skip, for
the storage's retention rules to end.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def replace_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let `write(folder)` write a new output and put it at `path`."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    run = uuid.uuid4().hex[:12]
    new, old = (jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{target.getName()}-{kind}-{run}") for kind in ("new", "replaced"))
    write(new.toString())
    replaces = store.exists(target)
    if replaces and not store.rename(target, old):
        raise OSError(f"can't set {path} aside")
    if not store.rename(new, target):
        if replaces:
            store.rename(old, target)
        raise OSError(f"can't put the new output at {path}")
