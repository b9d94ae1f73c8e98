"""Product catalogue ingestion: decode landed responses, normalise, keep the latest.

A landed response body is JSON `{"products": [...], ...}`. Bodies that are
not valid JSON objects with a products array give no rows. Products are
mapped to the sales schema's product columns, and the catalogue keeps the
most recently fetched version of every product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.functions.dates import sale_day
from salesflow.functions.numbers import parse_double_sql, round_half_even
from salesflow.functions.text import pad_id, strip_sql, title_case
from salesflow.schema import CATALOG_BODY, SALES_COLUMNS

CATALOG_COLUMNS = ["product_id", "product_name", "category", "unit_price", "rating", "fetched_at"]


def decode_payloads(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """Payloads once per payload_id with the decoded `products` array (null when unusable).

    `dedupe` False keeps stored copies, for consumers that are insensitive to them.
    """
    unique = payloads.dropDuplicates(["payload_id"]) if dedupe else payloads
    decoded = unique.select("payload_id", "fetched_at", F.from_json(
        F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(CATALOG_BODY), {"allowSingleQuotes": "false"}).alias("j"))
    # In brackets, text behind the object makes the whole invalid or a second element.
    decoded = decoded.select("payload_id", "fetched_at", F.when(F.size("j") == 1, F.col("j")[0]).alias("j"))
    return decoded.select("payload_id", "fetched_at", F.col("j.products").alias("products"))


def scan_product_catalog(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per listed product with its raw id, title, category, price and rating."""
    decoded = decode_payloads(payloads, dedupe)
    return decoded.select("payload_id", "fetched_at", F.inline("products")).select(
        "payload_id", "fetched_at", "id", "title", "category", "price", "rating")


def catalog_payload_audit(payloads: DataFrame) -> DataFrame:
    """Counts of payloads: all, rejected (invalid JSON or no products), empty, and products listed."""
    decoded = decode_payloads(payloads)
    return decoded.agg(
        F.count(F.lit(1)).cast("bigint").alias("payloads"),
        F.count_if(F.col("products").isNull()).cast("bigint").alias("rejected_payloads"),
        F.count_if(F.size("products") == 0).cast("bigint").alias("empty_payloads"),
        F.coalesce(F.sum(F.when(F.col("products").isNotNull(), F.size("products"))), F.lit(0))
        .cast("bigint").alias("products"),
    )


def normalize_catalog(products: DataFrame) -> DataFrame:
    """Map raw products to sales columns.

    product_id is 'P' plus the id padded to four digits, product_name the
    title without commas, category title-cased on letter runs, unit_price the
    price rounded to cents (half to even on the double), rating as is.
    """
    return products.select(
        "payload_id", "fetched_at",
        F.when(F.col("id").isNotNull(), pad_id("P", F.col("id"), 4)).alias("product_id"),
        F.replace(F.col("title"), F.lit(","), F.lit("")).alias("product_name"),
        title_case("category").alias("category"),
        round_half_even("price", 2).alias("unit_price"),
        F.col("rating"),
    )


def ingest_catalog(payloads: DataFrame) -> DataFrame:
    """Decode landed responses and map every listed product to sales columns."""
    return normalize_catalog(scan_product_catalog(payloads))


def latest_catalog_products(normalized: DataFrame, keep_payload_id: bool = False) -> DataFrame:
    """The most recently fetched version of every product_id.

    Latest fetched_at wins, then the larger payload_id, then the smaller
    (unit_price, product_name) with nulls last. The choice is a min() over
    an ordering struct per product, a hash aggregation that combines
    map-side, so a product fetched very often is not gathered on one task.
    """
    choice = F.struct(
        (-_micros(F.col("fetched_at"))).alias("k1"),
        (-F.col("payload_id")).alias("k2"),
        F.col("unit_price").isNull().alias("k3"),
        F.col("unit_price").alias("k4"),
        F.col("product_name").isNull().alias("k5"),
        F.col("product_name").alias("k6"),
        F.col("category").isNull().alias("k7"),
        F.col("category").alias("k8"),
        F.col("rating").isNull().alias("k9"),
        F.col("rating").alias("k10"),
        F.col("fetched_at").alias("fetched_at"),
        F.col("payload_id").alias("payload_id"),
    )
    best = normalized.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.min(choice).alias("b"))
    return best.select(
        "product_id",
        F.col("b.k6").alias("product_name"),
        F.col("b.k8").alias("category"),
        F.col("b.k4").alias("unit_price"),
        F.col("b.k10").alias("rating"),
        F.col("b.fetched_at").alias("fetched_at"),
        *([F.col("b.payload_id").alias("payload_id")] if keep_payload_id else []),
    )


def catalog_price_history(normalized: DataFrame) -> DataFrame:
    """The periods in which each product had one price: valid_from, valid_to (null for now), unit_price, previous_price.

    A null price is a price like any other. Fetches are reduced to one price per
    product and time before they are put in order.
    """
    choice = F.struct((-F.col("payload_id")).alias("k"), F.col("unit_price").isNull().alias("none"), "unit_price")
    fetched = normalized.where("product_id IS NOT NULL").groupBy("product_id", "fetched_at").agg(F.min(choice).alias("c"))
    prices = fetched.select("product_id", F.col("fetched_at").alias("valid_from"), F.col("c.unit_price").alias("unit_price"))
    by_time = Window.partitionBy("product_id").orderBy("valid_from")
    runs = prices.select("*", F.lag("unit_price").over(by_time).alias("previous_price"),
                         F.lag(F.lit(True)).over(by_time).alias("known"))
    starts = runs.where(F.col("known").isNull() | ~F.col("unit_price").eqNullSafe(F.col("previous_price")))
    return starts.select("product_id", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), "unit_price", "previous_price")


def _micros(ts: F.Column) -> F.Column:
    """Microseconds since 1970 of a timestamp without time zone, free of any zone rules."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: a stored catalogue (with payload_id) merged with newly normalised products.

    The result keeps payload_id, so that it can be merged again later with
    the same ordering; replaying the same payloads changes nothing.
    """
    cols = ["payload_id", "fetched_at", "product_id", "product_name", "category", "unit_price", "rating"]
    return latest_catalog_products(stored.select(*cols).unionByName(incoming.select(*cols)), keep_payload_id=True)


def api_price_check(api_rows: DataFrame, normalized: DataFrame) -> DataFrame:
    """API sales whose absolute price is not a catalogue price of that product.

    Sales are pre-aggregated per (product_id, absolute price) before the
    anti-join, so the join sees one row per distinct price, not per sale.
    Prices are compared rounded to cents.
    """
    price = F.expr(parse_double_sql(strip_sql("coalesce(unit_price, '')")))
    sales = (api_rows.select(F.col("product_id"), F.abs(price).alias("abs_price"))
             .where(~F.isnan("abs_price") & (F.col("abs_price") != F.lit(float("inf")))))
    counted = sales.groupBy("product_id", "abs_price").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    counted = counted.withColumn("_cents", round_half_even("abs_price", 2))
    listed = (normalized.where(F.col("unit_price").isNotNull() & F.col("product_id").isNotNull())
              .select("product_id", round_half_even("unit_price", 2).alias("_cents")).distinct())
    missing = counted.join(listed, on=["product_id", "_cents"], how="left_anti")
    return missing.select("product_id", "abs_price", "row_count")


def compare_sales_with_catalog(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Every sale with the catalogue price that held when its day ended, and how far its own price lies from that.

    Takes cleaned sales and `catalog_price_history`. Both are null before a product's
    first fetch, where the catalogue gives no price, and for dates that are no real day.
    Prices are looked up once per product and day, so the part that needs an order
    has at most one row per calendar day and product on either side.
    """
    dated = sales.select(*SALES_COLUMNS, sale_day().alias("day"))
    ends = history.groupBy("product_id", F.to_date("valid_from").alias("day")).agg(F.max(F.struct("valid_from", "unit_price")).alias("period"))
    days = dated.where("day IS NOT NULL").select("product_id", "day").distinct()
    both = ends.withColumn("sold", F.lit(False)).unionByName(days.withColumn("sold", F.lit(True)), allowMissingColumns=True)
    # A price fetched on the day itself counts, so it comes before the sales of that day.
    so_far = Window.partitionBy("product_id").orderBy("day", "sold")
    prices = both.select("product_id", "day", "sold", F.last("period", ignorenulls=True).over(so_far)["unit_price"].alias("catalog_price"))
    found = dated.join(prices.where("sold").drop("sold"), ["product_id", "day"], "left")
    return found.select(*SALES_COLUMNS, "catalog_price", (F.col("unit_price") - F.col("catalog_price")).alias("price_difference"))
