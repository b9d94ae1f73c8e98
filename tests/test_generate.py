"""Generated data: repeatable, valid, and at the stated rates (4 binomial standard deviations)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from salesflow.operators import catalog, cleaning, generate
from salesflow.sources.lines import scan_sales_lines

N = 20000


@pytest.fixture(scope="module")
def lists(spark):
    folder = data_dir("sf0.001")
    return spark.read.parquet(f"{folder}/product_list.parquet"), spark.read.parquet(f"{folder}/places.parquet")


@pytest.fixture(scope="module")
def sales(spark, lists):
    return generate.generate_sales(spark, *lists, N, seed=7).cache()


def within(count, n, p):
    return abs(count - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_same_seed_same_rows_whatever_the_partitioning(spark, lists):
    a = generate.generate_sales(spark, *lists, 500, seed=3).drop("_i")
    products, places = lists
    b = generate.generate_sales(spark, products.repartition(7), places.repartition(3), 500, seed=3).drop("_i")
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    c = generate.generate_sales(spark, *lists, 500, seed=4).drop("_i")
    assert sorted(map(repr, a.collect())) != sorted(map(repr, c.collect()))


def test_generated_rows_are_valid_and_distributed(spark, sales):
    assert sales.count() == N
    ids = sales.agg(F.min("transaction_id"), F.max("transaction_id"), F.count_distinct("transaction_id")).collect()[0]
    assert tuple(ids) == ("TXN0000001", f"TXN{N:07d}", N)
    typed = sales.select(F.lit(True).alias("well_formed"), *[c for c in sales.columns if c != "_i"])
    assert cleaning.validate_sales(typed).count() == N
    counts = dict(sales.groupBy("discount").count().collect())
    for value, weight in zip(generate.DISCOUNTS, generate.DISCOUNT_WEIGHTS):
        assert within(counts.get(value, 0), N, weight / 100), value
    counts = dict(sales.groupBy("order_status").count().collect())
    for value, weight in zip(generate.ORDER_STATUSES, generate.STATUS_WEIGHTS):
        assert within(counts.get(value, 0), N, weight / 100), value
    counts = dict(sales.groupBy("payment_method").count().collect())
    for value in generate.PAYMENT_METHODS:
        assert within(counts.get(value, 0), N, 1 / 6), value
    r = sales.agg(F.min("rating"), F.max("rating"), F.count_distinct("rating"), F.min("date"), F.max("date")).collect()[0]
    assert tuple(r) == (1.0, 5.0, 41, "2023-01-01", "2024-12-31")


def test_defects_and_raw_lines(spark, sales):
    dirty = generate.inject_defects(sales, seed=7).cache()
    total = dirty.count()
    copies = dirty.where("_copy = 1").count()
    assert total == N + copies and within(copies, N, generate.DUPLICATE_RATE)
    originals = dirty.where("_copy = 0")
    assert within(originals.where("_blank IS NOT NULL").count(), N, generate.MISSING_RATE)
    assert within(originals.where("_invalid IS NOT NULL").count(), N, generate.INVALID_RATE)
    lines = generate.raw_sales_lines(dirty).withColumn("src_file", F.lit("g"))
    assert sorted(r["line_no"] for r in lines.select("line_no").collect()) == list(range(1, total + 1))
    parsed = cleaning.parse_sales(scan_sales_lines(lines))
    assert parsed.where("NOT well_formed").count() == 0
    # A blanked discount is written empty and reads back as 0.0, as every blank discount does.
    expected = dirty.select(*generate.SALES_COLUMNS).fillna({"discount": 0.0})
    assert parsed.drop("well_formed").exceptAll(expected).count() == 0
    audit = cleaning.cleaning_audit(lines).collect()[0]
    dropped = originals.where("_invalid IS NOT NULL OR _blank IN ('payment_method', 'city', 'state')")
    copies_dropped = dirty.where("_copy = 1 AND (_invalid IS NOT NULL OR _blank IN ('payment_method', 'city', 'state'))")
    assert audit["raw_lines"] == total
    assert audit["dropped_rows"] == dropped.count() + copies_dropped.count()


def test_catalog_to_sales(spark, lists):
    _, places = lists
    rows = [(1, dt.datetime(2024, 1, 1), "P0001", "Lamp", "Lighting", 10.5, 4.0),
            (1, dt.datetime(2024, 1, 1), "P0002", "Desk", "Office", 99.99, 3.5)]
    cat = spark.createDataFrame(rows, "payload_id bigint, fetched_at timestamp_ntz, product_id string, "
                                      "product_name string, category string, unit_price double, rating double")
    latest = catalog.latest_catalog_products(cat)
    out = generate.catalog_to_sales(spark, latest, places, 5000, seed=1, end_date=dt.date(2024, 12, 31)).cache()
    assert out.count() == 5000
    assert within(out.where("unit_price < 0").count(), 5000, generate.NEGATIVE_PRICE_RATE)
    assert within(out.where("category = ''").count(), 5000, generate.BLANK_CATEGORY_RATE)
    r = out.agg(F.min("date"), F.max("date"), F.min("discount"), F.max("discount")).collect()[0]
    assert r[0] >= "2024-01-01" and r[1] <= "2024-12-31" and r[2] >= 0 and r[3] <= 0.3
    pairs = {(x["city"], x["state"]) for x in places.collect()}
    assert all((x["city"], x["state"]) in pairs for x in out.select("city", "state").distinct().collect())
    empty = generate.catalog_to_sales(spark, latest.limit(0), places, 10)
    assert empty.count() == 0


def test_landed_api_file_reads_back_as_generated(spark):
    from salesflow.plans import jobs
    folder = data_dir("sf0.001")
    landed = jobs.api_ingestion(spark, folder)
    generated = jobs.catalog_to_sales(spark, folder)
    assert landed.count() == spark.read.parquet(f"{folder}/api_txn_rows.parquet").count()
    assert sorted(map(repr, landed.collect())) == sorted(map(repr, generated.collect()))
    again = jobs.api_ingestion(spark, folder)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, landed.collect()))


def test_generated_raw_file_is_stable_and_cleans(spark):
    from salesflow.plans import jobs
    folder = data_dir("sf0.001")
    first = jobs.generate_raw_sales(spark, folder).collect()
    second = jobs.generate_raw_sales(spark, folder).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, second))
    audit = jobs.generated_cleaning_audit(spark, folder).collect()[0]
    assert audit["raw_lines"] == len(first) and audit["final_rows"] <= audit["valid_rows"] <= audit["raw_lines"]
