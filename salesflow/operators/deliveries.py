"""Cleaned records with where they came from: latest versions, combined feeds, and files taken back.

Takes the valid rows as delivered (`cleaning.valid_deliveries`). They are summed up per
record and file first, so a record or file that was delivered many times is
combined on every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.schema import CLEANED_COLUMNS, SALES_COLUMNS


def current_transactions(delivered: DataFrame) -> DataFrame:
    """The latest version of every transaction, when it was sent, and how many versions there are.

    A file sends a record once, where it first occurs in that file, however often the
    file is delivered; the version sent last, by any file, counts.
    """
    sendings = delivered.groupBy(*SALES_COLUMNS, "src_file").agg(
        F.min(F.struct("landed_at", "line_no")).alias("first"), F.first("revenue").alias("revenue"))
    versions = sendings.groupBy(*SALES_COLUMNS).agg(
        F.max(F.struct("first.landed_at", "src_file", "first.line_no")).alias("sent"), F.first("revenue").alias("revenue"))
    latest = versions.groupBy("transaction_id").agg(
        F.max(F.struct("sent", *CLEANED_COLUMNS[1:])).alias("latest"), F.count(F.lit(1)).alias("versions"))
    return latest.select("transaction_id", *(F.col(f"latest.{c}") for c in CLEANED_COLUMNS[1:]),
                         F.col("latest.sent.landed_at").alias("sent_at"), "versions")


RATED_COLUMNS = ["product_name", "category", "city", "state", "payment_method"]


def fulfilment_rates(current: DataFrame) -> DataFrame:
    """How often orders fail (are cancelled or returned), per product, category, city, state and payment method.

    `score` tells by how many standard deviations the failures exceed what the
    overall rate would give. Takes the latest version of every transaction, in one pass.
    """
    status = F.col("order_status")
    values = current.select(status, F.explode(F.array(*(
        F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in RATED_COLUMNS))).alias("v"))
    counts = values.groupBy("v.dimension", "v.value").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.count_if(status == "Cancelled").alias("cancelled_count"),
        F.count_if(status == "Returned").alias("returned_count"))
    failed = F.col("cancelled_count") + F.col("returned_count")
    # Every transaction has one category, so these add up to all.
    totals = counts.where(F.col("dimension") == "category").agg((F.sum(failed) / F.sum("transaction_count")).alias("p"))
    t, p = F.col("transaction_count"), F.col("p")
    score = F.when((p > 0) & (p < 1), (failed - t * p) / F.sqrt(t * p * (1 - p)))
    return counts.join(F.broadcast(totals)).select(  # one row
        "dimension", "value", t, "cancelled_count", "returned_count", (failed / t).alias("failed_share"), score.alias("score"))


def combine_sales_feeds(file_sales: DataFrame, api_sales: DataFrame) -> DataFrame:
    """One row per distinct record of two feeds of valid sales, marked with the feeds that hold it."""
    tagged = file_sales.select(*CLEANED_COLUMNS, F.lit(True).alias("in_files"), F.lit(False).alias("in_api")).unionByName(
        api_sales.select(*CLEANED_COLUMNS, F.lit(False).alias("in_files"), F.lit(True).alias("in_api")))
    return tagged.groupBy(*SALES_COLUMNS).agg(
        F.first("revenue").alias("revenue"), F.bool_or("in_files").alias("in_files"), F.bool_or("in_api").alias("in_api"))


def records_with_files(delivered: DataFrame) -> DataFrame:
    """The cleaned table with `files`: all files that hold each record."""
    return delivered.groupBy(*SALES_COLUMNS).agg(F.first("revenue").alias("revenue"), F.collect_set("src_file").alias("files"))


def without_files(records: DataFrame, files: Sequence[str]) -> DataFrame:
    """`records_with_files` less some files; what another file holds stays. Needs no shuffle."""
    gone = F.array(*map(F.lit, files)).cast("array<string>")
    return records.withColumn("files", F.array_except("files", gone)).where(F.size("files") > 0)
