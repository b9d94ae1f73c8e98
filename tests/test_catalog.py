"""Catalogue ingestion on hand-made responses, written for this test, including broken ones."""

import datetime as dt
import json

from salesflow.operators import catalog

T1 = dt.datetime(2024, 3, 1, 10, 0)
T2 = dt.datetime(2024, 6, 1, 10, 0)


def body(products, **extra):
    return json.dumps({"products": products, "total": len(products), "skip": 0, "limit": 30, **extra})


PAYLOADS = [
    (1, T1, "u?limit=30&skip=0", body([
        {"id": 1, "title": "Garden Hose 20 m", "category": "garden-tools", "price": 18.4, "rating": 3.9, "stock": 8},
        {"id": 2, "title": "Stool, Ash", "category": "bar-seating", "price": 31.005, "rating": 2.7},
        {"id": 12345, "title": "Crème Bowl", "category": "table ware", "price": None, "rating": 4.8},
    ])),
    (1, T1, "u?limit=30&skip=0", "copy of payload 1 is replaced below"),
    (2, T2, "u?limit=30&skip=30", body([{"id": 1, "title": "Garden Hose 20 m", "category": "garden-tools", "price": 21.9,
                                          "rating": 4.1}])),
    (3, T2, "u?limit=30&skip=60", json.dumps({"message": "rate limited"})),
    (4, T2, "u?limit=30&skip=90", body([])),
    (5, T2, "u?limit=30&skip=120", body([{"id": 7, "title": "Cut"}])[:-20]),
    (6, T2, "u?limit=30&skip=150", body([{"id": 1, "title": "Garden Hose 20 m", "category": "garden-tools",
                                          "price": 20.9, "rating": 4.1}])),
]


def payloads(spark):
    rows = [p if i != 1 else PAYLOADS[0] for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "payload_id bigint, fetched_at timestamp_ntz, source_url string, body string")


def test_scan_and_normalize(spark):
    scanned = catalog.scan_product_catalog(payloads(spark))
    assert scanned.count() == 5
    norm = {(r["payload_id"], r["product_id"]): r for r in catalog.ingest_catalog(payloads(spark)).collect()}
    stool = norm[(1, "P0002")]
    assert stool["product_name"] == "Stool Ash" and stool["category"] == "Bar-Seating"
    assert stool["unit_price"] == round(31.005, 2)
    bowl = norm[(1, "P12345")]
    assert bowl["product_name"] == "Crème Bowl" and bowl["category"] == "Table Ware" and bowl["unit_price"] is None
    assert norm[(1, "P0001")]["category"] == "Garden-Tools"


def test_payload_audit(spark):
    (a,) = catalog.catalog_payload_audit(payloads(spark)).collect()
    assert (a["payloads"], a["rejected_payloads"], a["empty_payloads"], a["products"]) == (6, 2, 1, 5)


def test_latest_version_wins(spark):
    latest = {r["product_id"]: r for r in
              catalog.latest_catalog_products(catalog.ingest_catalog(payloads(spark))).collect()}
    assert set(latest) == {"P0001", "P0002", "P12345"}
    assert latest["P0001"]["unit_price"] == 20.9 and latest["P0001"]["fetched_at"] == T2


def test_merge_is_order_free_and_idempotent(spark):
    norm = catalog.ingest_catalog(payloads(spark))
    first = norm.where("payload_id >= 2")
    second = norm.where("payload_id < 2")
    stored = catalog.latest_catalog_products(first, keep_payload_id=True)
    merged = catalog.merge_latest(catalog.merge_latest(stored, second), second)
    direct = catalog.latest_catalog_products(norm, keep_payload_id=True)
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, direct.collect()))


def test_price_check(spark):
    norm = catalog.ingest_catalog(payloads(spark))
    cols = "transaction_id date customer_id product_id product_name category quantity unit_price discount " \
           "payment_method city state order_status rating".split()
    base = ["T", "2024-01-01", "C1", "P0001", "Hose", "Garden-Tools", "1", "18.4", "0", "UPI", "A", "B", "Shipped", "4"]
    rows = [base, base[:7] + ["-21.9"] + base[8:], base[:7] + ["123.45"] + base[8:],
            base[:7] + ["n/a"] + base[8:], base[:7] + ["123.45"] + base[8:]]
    api = spark.createDataFrame([tuple(r) for r in rows], ", ".join(f"{c} string" for c in cols))
    out = [tuple(r) for r in catalog.api_price_check(api, norm).collect()]
    assert out == [("P0001", 123.45, 2)]


def test_bodies_must_be_one_valid_json_object(spark):
    good = body([{"id": 3, "title": "Rake", "category": "garden-tools", "price": 9.5, "rating": 4.0}])
    bodies = [good, good + " trailing", good.replace('"', "'"), good + "," + good, "", None]
    rows = [(i, T1, "u", b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "payload_id bigint, fetched_at timestamp_ntz, source_url string, body string")
    assert [r["payload_id"] for r in catalog.scan_product_catalog(df).collect()] == [0]
