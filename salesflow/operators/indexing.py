"""Distributed row numbering and seeded draws.

`dense_index` numbers rows 0..n-1 without moving every row to one task:
rows are grouped into hash buckets of their key, the bucket sizes (one
number per bucket, a table of bounded size) give each
bucket its offset, and rows are numbered within their bucket in parallel.

`uniform` gives a repeatable draw in [0, 1) per row and purpose from a
hash of the seed, the row key and a purpose label, so results do not
depend on partitioning or on the order in which tasks run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BITS = 53
_MASK = (1 << _BITS) - 1


def uniform(seed: int, key: Column, purpose: str) -> Column:
    """A deterministic draw in [0, 1) for (seed, key, purpose)."""
    h = F.xxhash64(F.lit(seed), key, F.lit(purpose))
    return h.bitwiseAND(F.lit(_MASK)).cast("double") / F.lit(float(1 << _BITS))


def pick(seed: int, key: Column, purpose: str, count: Column | int) -> Column:
    """A deterministic uniform integer in [0, count)."""
    n = count if isinstance(count, Column) else F.lit(count)
    return F.least(F.floor(uniform(seed, key, purpose) * n), n - 1).cast("bigint")


def dense_index(df: DataFrame, keys: list[str], name: str = "idx", buckets: int = 64,
                within: list[str] | None = None) -> DataFrame:
    """Add `name`: a dense 0-based number per row, fixed by the data alone.

    `keys` must be unique per row (per group of `within` columns, when
    given; numbering then restarts at 0 in each group). Rows are spread
    over `buckets` hash buckets of their key; bucket sizes (one small row
    per group and bucket) are turned into running offsets, and rows are
    numbered by key within their bucket, each bucket in its own task, so a
    group holding a large share of the rows is still split `buckets` ways.
    The numbering follows (bucket, key) order, a deterministic shuffle of
    the key order that does not depend on how the input is partitioned.
    Choose `buckets` so that one bucket fits a task.
    """
    groups = list(within or [])
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("_bucket")
    keyed = df.select("*", bucket)
    sizes = keyed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    offsets = sizes.select(*groups, "_bucket", (F.sum("_size").over(running) - F.col("_size")).alias("_offset"),
                           F.sum("_size").over(Window.partitionBy(*groups)).alias("_group_size"))
    position = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(*keys)) - 1
    numbered = keyed.join(offsets, [*groups, "_bucket"])
    out = numbered.withColumn(name, (F.col("_offset") + position).cast("bigint"))
    return out.drop("_bucket", "_offset")
