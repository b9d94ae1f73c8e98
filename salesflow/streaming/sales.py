"""Structured Streaming jobs that keep the cleaned table and its reports current.

Raw line files land in a folder over time (each with the txn_lines
columns). `start_clean_sales` turns them into the cleaned table with the
same operators as the batch job; the deduplication keeps every distinct
record seen so far in the state store (no watermark: a record arriving
hundreds of days late is still matched), so each record is written once.
The reports stream from that cleaned table: running totals are kept in
streaming aggregation state and every micro-batch publishes the complete
result as a new version of the report. Checkpoints make every query resume
where it stopped, without loss or repeats.

Stateful operators keep one entry per distinct record, category, month,
product or customer. Those of records, products and customers grow with
the data, so they live in RocksDB on local disk with checkpointed
snapshots rather than on the JVM heap, unless the session names a state
store provider (`spark.sql.streaming.stateStore.providerClass`).

Every batch saves each partition of the state to the checkpoint, even one
that did not change, so state has as many partitions as the cores need and
not as many as a large shuffle (see `state_partitions`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesflow.operators import cleaning, reports
from salesflow.schema import CLEANED_SCHEMA, SALES_COLUMNS, STRING_COLUMNS
from salesflow.sources.csv_io import read_parquet
from salesflow.sources.versions import new_version

TXN_LINES_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def read_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None,
                     bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Raw line files as they land in `landing_dir`, oldest first.

    A micro-batch takes files up to `bytes_per_batch`, so a backlog of many small files
    takes few of them; `files_per_batch` limits the number of files instead.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(TXN_LINES_SCHEMA).option(*limit).parquet(landing_dir)


def read_table_stream(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """Rows appended to a table written by a streaming file sink, as a stream."""
    return spark.readStream.schema(schema).parquet(table_dir)


# Keeps state that grows with the data on disk. Counting its rows would cost a second read for each record.
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = {
    PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_PARTITIONS = "salesflow.statePartitions"
LEAST_STATE_PARTITIONS = 24


def state_partitions(spark: SparkSession) -> int:
    """Partitions of a new query's state: the session setting `salesflow.statePartitions`, or two for each core.

    There are at least 24, since a session may start before its executors do, and
    never more than `spark.sql.shuffle.partitions`. A query keeps the number it began with, so set it
    higher for a stream that is going to outgrow the cluster it starts on.
    """
    named = spark.conf.get(STATE_PARTITIONS, None)
    if named is not None:
        return int(named)
    return min(int(spark.conf.get(SHUFFLE_PARTITIONS)), max(LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries started here; a query keeps the settings it was started with."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _run(writer, checkpoint_dir: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _run_with_state(spark: SparkSession, writer, checkpoint_dir: str, once: bool) -> StreamingQuery:
    """Start a query that keeps state between its batches."""
    with _settings(spark, {SHUFFLE_PARTITIONS: str(state_partitions(spark))}):
        return _run(writer, checkpoint_dir, once)


def _run_on_disk(spark: SparkSession, writer, checkpoint_dir: str, once: bool) -> StreamingQuery:
    """Start a query whose state grows with the data."""
    with _settings(spark, DISK_STATE if spark.conf.get(PROVIDER, None) is None else {}):
        return _run_with_state(spark, writer, checkpoint_dir, once)


def _first_copies(valid: DataFrame) -> DataFrame:
    """Valid records of raw lines without those seen before, as `cleaning.dedup_sales` tells them apart.

    State remembers the numbers of a record and the SHA-256 of its ten texts, which is shorter
    than they are. No text is null or has a comma, as lines are split there.
    """
    texts = F.unhex(F.sha2(F.concat_ws(",", *STRING_COLUMNS), 256))
    numbers = [c for c in SALES_COLUMNS if c not in STRING_COLUMNS]
    return valid.withColumn("_texts", texts).dropDuplicates(["_texts", *numbers]).drop("_texts")


def start_clean_sales(lines: DataFrame, table_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Append each newly seen distinct cleaned record to the table at `table_dir`.

    `once` processes what has landed and stops (run it on a schedule);
    otherwise the query keeps running and picks up files every 30 seconds.
    """
    cleaned = _first_copies(cleaning.valid_sales(lines))
    writer = cleaned.writeStream.format("parquet").outputMode("append").option("path", table_dir)
    return _run_on_disk(lines.sparkSession, writer, checkpoint_dir, once)


def start_quarantine(lines: DataFrame, table_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Append every rejected raw line, with its origin and reason, as it lands."""
    rejected = cleaning.quarantine_rejected_lines(lines)
    writer = rejected.writeStream.format("parquet").outputMode("append").option("path", table_dir)
    return _run(writer, checkpoint_dir, once)


def _publish(path: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that stores the complete result as a new version of `path`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(new_version(path))
    return write


def _start_complete(result: DataFrame, report_dir: str, checkpoint_dir: str, once: bool) -> StreamingQuery:
    writer = result.writeStream.outputMode("complete").foreachBatch(_publish(report_dir))
    return _run_with_state(result.sparkSession, writer, checkpoint_dir, once)


def start_revenue_by_category(cleaned: DataFrame, report_dir: str, checkpoint_dir: str,
                              once: bool = True) -> StreamingQuery:
    """Keep revenue per category current over the cleaned-record stream."""
    totals = cleaned.groupBy("category").agg(F.sum("revenue").cast("double").alias("total_revenue"))
    return _start_complete(totals, report_dir, checkpoint_dir, once)


def start_monthly_revenue(cleaned: DataFrame, report_dir: str, checkpoint_dir: str,
                          once: bool = True) -> StreamingQuery:
    """Keep revenue and transactions per month current; late records update their own month."""
    totals = cleaned.groupBy(reports.year_month(F.col("date")).alias("year_month")).agg(
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
    )
    return _start_complete(totals, report_dir, checkpoint_dir, once)


def start_summary(cleaned: DataFrame, summary_dir: str, checkpoint_dir: str,
                  once: bool = True) -> list[StreamingQuery]:
    """Keep the headline totals and the sets of distinct products and customers current.

    Three queries share the cleaned stream: running totals (complete mode,
    one state row), and the distinct product names and customer ids, each
    deduplicated in state and appended once to its own table, so exact
    distinct counts never hold a whole set in one task.
    """
    totals = cleaned.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum("revenue").alias("rev"),
        F.sum("quantity").cast("bigint").alias("qty"),
    )
    queries = [_start_complete(totals, f"{summary_dir}/totals", f"{checkpoint_dir}/totals", once)]
    for key, name in (("product_name", "products"), ("customer_id", "customers")):
        seen = cleaned.select(key).dropDuplicates([key])
        writer = seen.writeStream.format("parquet").outputMode("append").option("path", f"{summary_dir}/{name}")
        queries.append(_run_on_disk(cleaned.sparkSession, writer, f"{checkpoint_dir}/{name}", once))
    return queries


def read_summary(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The headline summary from the tables `start_summary` keeps, in summary_statistics' columns."""
    totals = read_parquet(spark, f"{summary_dir}/totals")
    if totals is None:
        totals = spark.createDataFrame([], "n bigint, rev decimal(28,2), qty bigint")
    products = spark.read.schema("product_name string").parquet(f"{summary_dir}/products")
    customers = spark.read.schema("customer_id string").parquet(f"{summary_dir}/customers")
    parts = (
        totals.select("n", "rev", "qty", F.lit(None).cast("bigint").alias("p"), F.lit(None).cast("bigint").alias("c"))
        .unionByName(products.agg(F.count(F.lit(1)).alias("p")).select(
            F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("decimal(28,2)").alias("rev"),
            F.lit(None).cast("bigint").alias("qty"), "p", F.lit(None).cast("bigint").alias("c")))
        .unionByName(customers.agg(F.count(F.lit(1)).alias("c")).select(
            F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("decimal(28,2)").alias("rev"),
            F.lit(None).cast("bigint").alias("qty"), F.lit(None).cast("bigint").alias("p"), "c"))
    )
    folded = parts.agg(
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.max("rev"), F.lit(0).cast("decimal(28,2)")).alias("rev"),
        F.coalesce(F.max("qty"), F.lit(0)).cast("bigint").alias("qty"),
        F.coalesce(F.max("p"), F.lit(0)).cast("bigint").alias("p"),
        F.coalesce(F.max("c"), F.lit(0)).cast("bigint").alias("c"),
    )
    return folded.select(
        F.col("n").alias("total_transactions"),
        F.col("rev").cast("double").alias("total_revenue"),
        F.col("qty").alias("total_qty"),
        reports.average_of("rev", "n").alias("avg_order_value"),
        F.col("p").alias("unique_products"),
        F.col("c").alias("unique_customers"),
    )


def read_report(spark: SparkSession, report_dir: str, schema: T.StructType) -> DataFrame:
    """The latest published version of a streamed report; empty before the first batch."""
    df = read_parquet(spark, report_dir, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def read_cleaned_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cleaned table written by `start_clean_sales`."""
    return spark.read.schema(CLEANED_SCHEMA).parquet(table_dir)
