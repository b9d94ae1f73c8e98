"""Output folders that are replaced without deleting anything.

A dataset at `path` is a set of version folders `path/v<time>-<id>`; each
write goes to a new version and becomes visible when Spark's job commit
writes its `_SUCCESS` marker. Readers take the newest committed version, so
a rerun replaces the output for every reader, a failed write is never
seen, and no earlier files are removed by the library (old versions can
be expired by the storage's own retention rules).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

from salesflow.sources.tables import list_dir, path_exists


def new_version(path: str) -> str:
    """A fresh, time-ordered version folder under `path`."""
    return f"{path.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version folder under `path`, or None when nothing was written."""
    root = path.rstrip("/")
    for name in sorted((n for n in list_dir(spark, root) if n.startswith("v")), reverse=True):
        if path_exists(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None
