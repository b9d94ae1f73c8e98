"""Streaming upsert of the product catalogue as responses land.

Each product's latest version is the minimum of an ordering key (latest
fetch, then largest payload id, then smallest price and name) kept in
streaming aggregation state, one row per product. The minimum does not
depend on arrival order and a payload stored twice changes nothing, so no
separate deduplication state is needed. Every micro-batch publishes the
complete catalogue as a new version of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesflow.operators import catalog
from salesflow.streaming.sales import _start_complete

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("body", T.StringType()),
])

LATEST_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])


def read_payload_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 4) -> DataFrame:
    """Catalogue response files as they land, in any order of fetch time."""
    return (spark.readStream.schema(PAYLOAD_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def start_catalog_upsert(payloads: DataFrame, table_dir: str, checkpoint_dir: str,
                         once: bool = True) -> StreamingQuery:
    """Merge every landed product version into the catalogue table by product_id.

    Invalid payloads decode to no products and are skipped.
    """
    normalized = catalog.normalize_catalog(catalog.scan_product_catalog(payloads, dedupe=False))
    return _start_complete(catalog.latest_catalog_products(normalized), table_dir, checkpoint_dir, once)
