"""Repeatable generation of test sales data as distributed Spark jobs.

Rows come from `spark.range`, every random choice is a hash-derived draw
of (seed, row, purpose), and lookups into the product, place and
catalogue lists are equi-joins on a dense index. The numbered lists are
stored first: their size is then known, so Spark broadcasts short ones
and does not shuffle the generated rows for each lookup. The same seed
gives the same rows however the work is partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.numbers import round_half_even
from salesflow.operators.indexing import dense_index, pick, uniform
from salesflow.schema import SALES_COLUMNS, SALES_SCHEMA
from salesflow.sources.tables import stored

# Payment methods of the sales generator.
PAYMENT_METHODS = ["Credit Card", "Debit Card", "PayPal", "UPI", "Net Banking", "Cash on Delivery"]

# Discounts of the sales generator and their weights (out of 100).
DISCOUNTS = [0.0, 0.05, 0.10, 0.15, 0.20, 0.25, 0.30]
DISCOUNT_WEIGHTS = [35, 20, 20, 10, 8, 4, 3]

# Order statuses of the sales generator and their weights (out of 100).
ORDER_STATUSES = ["Delivered", "Shipped", "Processing", "Cancelled", "Returned"]
STATUS_WEIGHTS = [55, 20, 10, 10, 5]

# Payment methods and order statuses of catalogue-based sales.
API_PAYMENT_METHODS = ["Credit Card", "Debit Card", "PayPal", "UPI", "Net Banking"]
API_ORDER_STATUSES = ["Delivered", "Shipped", "Processing", "Cancelled"]

# Share of rows given each kind of defect.
MISSING_RATE = 0.02
INVALID_RATE = 0.015
DUPLICATE_RATE = 0.01
# Fields that may be blanked, and the invalid values that may be set.
BLANKABLE = ["rating", "payment_method", "city", "state", "discount"]
INVALID_RATINGS = [0.0, 6.5, -1.0]
INVALID_QUANTITIES = [-1, 0]
INVALID_DISCOUNTS = [-0.1, 1.5]

NEGATIVE_PRICE_RATE = 0.02
BLANK_CATEGORY_RATE = 0.05


# Generated rows per task.
ROWS_PER_TASK = 5_000_000


def _row_ids(spark: SparkSession, n: int) -> DataFrame:
    """Row numbers 1..n as `i`, in enough partitions that each holds about ROWS_PER_TASK rows."""
    parts = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_TASK))
    return spark.range(1, n + 1, numPartitions=parts).withColumnRenamed("id", "i")


def _choose(values: list, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def _weighted(values: list, weights: list[int], u: Column) -> Column:
    total = float(sum(weights))
    out = None
    cumulative = 0
    for v, w in zip(values[:-1], weights[:-1]):
        cumulative += w
        out = (F.when(u * total < cumulative, F.lit(v)) if out is None
               else out.when(u * total < cumulative, F.lit(v)))
    return out.otherwise(F.lit(values[-1]))


def _indexed_products(products: DataFrame) -> DataFrame:
    """Products numbered within their category, with the category's product count."""
    products = products.select("category", "product_name", "product_id", F.col("list_price").alias("unit_price"))
    indexed = dense_index(products, ["product_name"], "p_idx", within=["category"])
    return indexed.withColumnRenamed("_group_size", "p_count")


def generate_sales(spark: SparkSession, products: DataFrame, places: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """n valid transactions TXN0000001.. drawn from the product and place lists.

    Category uniform, then a product uniform within it at its list price;
    date uniform over 2023-01-01..2024-12-31; customer CUST00001..CUST03000;
    quantity 1..5; weighted discount and order status; payment method and
    place uniform; rating 1.0..5.0 in steps of 0.1.
    """
    categories = dense_index(products.select("category").distinct(), ["category"], "c_idx").drop("_group_size")
    categories = stored(categories, "category-index")
    n_categories = categories.count()
    places_idx = dense_index(places.select("city", "state").distinct(), ["state", "city"], "pl_idx").drop("_group_size")
    places_idx = stored(places_idx, "place-index")
    n_places = places_idx.count()
    prods = stored(_indexed_products(products), "product-index")

    rows = _row_ids(spark, n)
    key = F.col("i")
    base = rows.select(
        "i",
        pick(seed, key, "category", n_categories).alias("c_idx"),
        uniform(seed, key, "product").alias("_u_product"),
        pick(seed, key, "place", n_places).alias("pl_idx"),
        F.date_format(F.date_add(F.lit(dt.date(2023, 1, 1)), pick(seed, key, "date", 731).cast("int")),
                      "yyyy-MM-dd").alias("date"),
        F.format_string("CUST%05d", pick(seed, key, "customer", 3000) + 1).alias("customer_id"),
        (pick(seed, key, "quantity", 5) + 1).alias("quantity"),
        _weighted(DISCOUNTS, DISCOUNT_WEIGHTS, uniform(seed, key, "discount")).alias("discount"),
        _choose(PAYMENT_METHODS, pick(seed, key, "payment", len(PAYMENT_METHODS))).alias("payment_method"),
        _weighted(ORDER_STATUSES, STATUS_WEIGHTS, uniform(seed, key, "status")).alias("order_status"),
        ((pick(seed, key, "rating", 41) + 10).cast("double") / F.lit(10.0)).alias("rating"),
    )
    with_category = base.join(categories, "c_idx")
    counts = prods.select("category", "p_count").distinct()
    with_count = with_category.join(counts, "category")
    chosen = with_count.withColumn(
        "p_idx", F.least(F.floor(F.col("_u_product") * F.col("p_count")), F.col("p_count") - 1).cast("bigint"))
    with_product = chosen.join(prods.drop("p_count"), ["category", "p_idx"])
    with_place = with_product.join(places_idx, "pl_idx")
    return with_place.select(
        F.format_string("TXN%07d", F.col("i")).alias("transaction_id"),
        "date", "customer_id", "product_id", "product_name", "category",
        F.col("quantity").cast("bigint"), F.col("unit_price").cast("double"), F.col("discount").cast("double"),
        "payment_method", "city", "state", "order_status", F.col("rating").cast("double"),
        F.col("i").alias("_i"),
    )


def inject_defects(sales: DataFrame, seed: int = 42, key: str = "_i") -> DataFrame:
    """Blank, corrupt and duplicate rows of a sales table at the standard rates.

    Each row independently: with probability 0.02 one of rating,
    payment_method, city, state or discount is blanked (null for numbers,
    empty text otherwise); then with probability 0.015 one invalid value is
    set (price negated, rating 0/6.5/-1, quantity -1/0 or discount
    -0.1/1.5); then with probability 0.01 the corrupted row is appended once
    more. `key` names a unique row key used to seed the draws; `_order`
    gives the shuffled row order.
    """
    k = F.col(key)
    blank = F.when(uniform(seed, k, "missing") < MISSING_RATE,
                   _choose(BLANKABLE, pick(seed, k, "missing_field", len(BLANKABLE))))
    invalid = F.when(uniform(seed, k, "invalid") < INVALID_RATE, pick(seed, k, "invalid_kind", 4))
    flagged = sales.select("*", blank.alias("_blank"), invalid.alias("_invalid"))

    def blanked(c: str, empty: Column) -> Column:
        return F.when(F.col("_blank") == F.lit(c), empty).otherwise(F.col(c))

    kind = F.col("_invalid")
    corrupted = flagged.select(
        *[c for c in SALES_COLUMNS if c not in ("quantity", "unit_price", "discount", "rating",
                                                "payment_method", "city", "state")],
        blanked("payment_method", F.lit("")).alias("payment_method"),
        blanked("city", F.lit("")).alias("city"),
        blanked("state", F.lit("")).alias("state"),
        F.when(kind == 2, _choose(INVALID_QUANTITIES, pick(seed, k, "invalid_quantity", 2)))
        .otherwise(F.col("quantity")).cast("bigint").alias("quantity"),
        F.when(kind == 0, -F.abs(F.col("unit_price"))).otherwise(F.col("unit_price")).alias("unit_price"),
        F.when(kind == 3, _choose(INVALID_DISCOUNTS, pick(seed, k, "invalid_discount", 2)))
        .otherwise(blanked("discount", F.lit(None).cast("double"))).alias("discount"),
        F.when(kind == 1, _choose(INVALID_RATINGS, pick(seed, k, "invalid_rating", 3)))
        .otherwise(blanked("rating", F.lit(None).cast("double"))).alias("rating"),
        k.alias("_i"), F.col("_blank"), F.col("_invalid"),
    )
    copies = F.when(uniform(seed, k, "duplicate") < DUPLICATE_RATE, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    out = corrupted.select("*", F.explode(copies).alias("_copy"))
    order = F.xxhash64(F.lit(seed), F.lit("order"), F.col("_i"), F.col("_copy"))
    return out.select(*SALES_COLUMNS, "_i", "_copy", "_blank", "_invalid", order.alias("_order"))


def raw_sales_lines(dirty: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Number shuffled records 1.. and render each as a raw line.

    Fields are comma-joined in header order, blanks empty, integers in plain
    digits and doubles in round-trip text. `n_rows`, when known, sizes the
    numbering buckets (about half a million rows each).
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in SALES_COLUMNS]
    lines = dirty.select(F.concat_ws(",", *fields).alias("line"), "_order", "_i", "_copy")
    buckets = max(64, int(n_rows // 500_000) + 1) if n_rows else 64
    numbered = dense_index(lines, ["_order", "_i", "_copy"], "_pos", buckets).drop("_group_size")
    return numbered.select((F.col("_pos") + 1).alias("line_no"), "line")


def catalog_to_sales(spark: SparkSession, catalog: DataFrame, places: DataFrame, n: int,
                     seed: int = 42, end_date: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """n sales around uniformly drawn catalogue products; none when the catalogue is empty.

    Prices are negated with probability 0.02 and categories blanked with
    probability 0.05; dates are uniform over the 365 days ending at
    `end_date`; a state is drawn uniformly, then a city within it.
    """
    indexed = dense_index(catalog.select("product_id", "product_name", "category", "unit_price", "rating"),
                          ["product_id"], "k_idx").drop("_group_size")
    indexed = stored(indexed, "catalog-index")
    m = indexed.count()
    if m == 0:
        return spark.createDataFrame([], generated_schema())
    states = stored(dense_index(places.select("state").distinct(), ["state"], "s_idx").drop("_group_size"), "state-index")
    n_states = states.count()
    cities = dense_index(places.select("state", "city").distinct(), ["city"], "ct_idx", within=["state"])
    cities = stored(cities.withColumnRenamed("_group_size", "ct_count"), "city-index")
    rows = _row_ids(spark, n)
    key = F.col("i")
    base = rows.select(
        "i",
        pick(seed, key, "product", m).alias("k_idx"),
        pick(seed, key, "state", n_states).alias("s_idx"),
        uniform(seed, key, "city").alias("_u_city"),
        (uniform(seed, key, "negate") < NEGATIVE_PRICE_RATE).alias("_negate"),
        (uniform(seed, key, "blank_category") < BLANK_CATEGORY_RATE).alias("_blank_category"),
        F.date_format(F.date_sub(F.lit(end_date), pick(seed, key, "date", 365).cast("int")), "yyyy-MM-dd").alias("date"),
        F.concat(F.lit("C"), (pick(seed, key, "customer", 9000) + 1000).cast("string")).alias("customer_id"),
        (pick(seed, key, "quantity", 5) + 1).alias("quantity"),
        (uniform(seed, key, "discount") * F.lit(0.3)).alias("_u_discount"),
        _choose(API_PAYMENT_METHODS, pick(seed, key, "payment", len(API_PAYMENT_METHODS))).alias("payment_method"),
        _choose(API_ORDER_STATUSES, pick(seed, key, "status", len(API_ORDER_STATUSES))).alias("order_status"),
    )
    with_product = base.join(indexed, "k_idx").join(states, "s_idx")
    with_count = with_product.join(cities.select("state", "ct_count").distinct(), "state")
    with_count = with_count.withColumn(
        "ct_idx", F.least(F.floor(F.col("_u_city") * F.col("ct_count")), F.col("ct_count") - 1).cast("bigint"))
    with_city = with_count.join(cities.drop("ct_count"), ["state", "ct_idx"])
    return with_city.select(
        F.format_string("TXN%06d", F.col("i")).alias("transaction_id"),
        "date", "customer_id", "product_id", "product_name",
        F.when(F.col("_blank_category"), F.lit("")).otherwise(F.col("category")).alias("category"),
        F.col("quantity").cast("bigint"),
        F.when(F.col("_negate"), -F.col("unit_price")).otherwise(F.col("unit_price")).alias("unit_price"),
        round_half_even("_u_discount", 2).alias("discount"), "payment_method", "city", "state", "order_status",
        F.col("rating").cast("double"),
    )


def generated_schema():
    """The schema of generated sales rows."""
    return SALES_SCHEMA
