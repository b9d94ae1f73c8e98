"""Strict cleaning on small hand-built raw lines, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesflow.operators import cleaning
from salesflow.schema import DEFAULT_HEADER, SALES_COLUMNS
from salesflow.sources.lines import scan_sales_lines

# A transaction written for this test; each case below changes one field of it.
BASE = ["S-2001", "2023-08-09", "C-55", "P-77", "Copper Kettle", "Kitchen",
        "3", "42.5", "0.20", "Wallet", "Reno", "Nevada", "Shipped", "3.5"]


def line(**changes):
    fields = list(BASE)
    for k, v in changes.items():
        fields[SALES_COLUMNS.index(k)] = v
    return ",".join(fields)


def txn_lines(spark, lines):
    t = dt.datetime(2024, 1, 1)
    rows = [("f.csv", i + 1, text, t) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "src_file string, line_no bigint, line string, landed_at timestamp_ntz")


def parsed(spark, lines):
    return cleaning.parse_sales(scan_sales_lines(txn_lines(spark, lines))).collect()


def test_parse_base_line(spark):
    (r,) = parsed(spark, [line()])
    assert r["well_formed"] and r["quantity"] == 3 and r["unit_price"] == 42.5
    assert r["discount"] == 0.20 and r["rating"] == 3.5 and r["product_name"] == "Copper Kettle"


def test_parse_defects(spark):
    rows = parsed(spark, [
        "a,b,c",                                   # cut to three fields
        line(quantity="abc"), line(discount=""), line(rating=""), line(rating="nan"),
        line(quantity="2.0"), line(product_name='"Kettle, red"'), "",
        line(city=" \tReno　 "),
    ])
    assert not rows[0]["well_formed"] and rows[0]["transaction_id"] is None
    assert rows[1]["quantity"] is None
    assert rows[2]["discount"] == 0.0
    assert rows[3]["rating"] is None
    assert rows[4]["rating"] != rows[4]["rating"]
    assert rows[5]["quantity"] is None
    assert not rows[6]["well_formed"] and not rows[7]["well_formed"]
    assert rows[8]["city"] == "Reno"


RULES = [
    ({}, True), ({"rating": ""}, True), ({"rating": "abc"}, True),
    ({"city": ""}, False), ({"payment_method": "  "}, False),
    ({"quantity": "0"}, False), ({"quantity": "-1"}, False),
    ({"unit_price": "-50"}, False), ({"unit_price": "0"}, False), ({"unit_price": "nan"}, False),
    ({"unit_price": "inf"}, False), ({"discount": "1.5"}, False), ({"discount": "-0.1"}, False),
    ({"discount": "abc"}, False), ({"discount": "nan"}, False), ({"discount": "0"}, True),
    ({"discount": "1"}, True), ({"rating": "6"}, False), ({"rating": "0"}, False), ({"rating": "1"}, True),
    ({"rating": "5"}, True), ({"rating": "nan"}, False), ({"date": "not-a-date"}, True),
    ({"quantity": "99999999999999999", "unit_price": "99999"}, False),
]


def test_validation_rules(spark):
    raw = [line(transaction_id=f"T{i}", **change) for i, (change, _) in enumerate(RULES)]
    valid = cleaning.validate_sales(cleaning.parse_sales(scan_sales_lines(txn_lines(spark, raw))))
    kept = {r["transaction_id"] for r in valid.collect()}
    for i, (change, expected) in enumerate(RULES):
        assert (f"T{i}" in kept) == expected, change


def test_required_columns_parameter(spark):
    lines = scan_sales_lines(txn_lines(spark, [line(product_id="")]))
    assert cleaning.validate_sales(cleaning.parse_sales(lines)).count() == 0
    required = [c for c in cleaning.REQUIRED_COLUMNS if c != "product_id"]
    assert cleaning.validate_sales(cleaning.parse_sales(lines), required).count() == 1


REVENUES = [
    ("2", "100", "0", "200.00"), ("3", "100", "0.10", "270.00"), ("5", "50", "1", "0.00"),
    ("1", "29.99", "0.05", "28.49"), ("2", "9.99", "0.25", "14.98"),
]


def test_revenue_examples(spark):
    raw = [line(transaction_id=f"T{i}", quantity=q, unit_price=p, discount=d) for i, (q, p, d, _) in enumerate(REVENUES)]
    got = {r["transaction_id"]: r["revenue"] for r in cleaning.clean_sales(txn_lines(spark, raw)).collect()}
    for i, (_, _, _, expected) in enumerate(REVENUES):
        assert got[f"T{i}"] == Decimal(expected)


def test_headers_duplicates_and_conflicts(spark):
    raw = [DEFAULT_HEADER, line(), DEFAULT_HEADER, line(discount="0.2"), line(discount="0.20\r"),
           line(quantity="7"), " " + DEFAULT_HEADER, line(discount="-0"), line(discount="0.0")]
    df = txn_lines(spark, raw)
    assert scan_sales_lines(df).count() == 7
    cleaned = cleaning.clean_sales(df)
    assert cleaned.count() == 3
    audit = cleaning.cleaning_audit(df).collect()[0].asDict()
    assert audit == {"raw_lines": 7, "valid_rows": 6, "dropped_rows": 1, "duplicate_rows": 3, "final_rows": 3}
    groups = cleaning.duplicate_groups(cleaning.validate_sales(cleaning.parse_sales(scan_sales_lines(df))))
    assert sorted(r["copies"] for r in groups.collect()) == [2, 3]
    conflicts = cleaning.transaction_id_conflicts(cleaned).collect()
    assert [(r["transaction_id"], r["row_count"]) for r in conflicts] == [("S-2001", 3)]
    rejected = cleaning.quarantine_rejected_lines(df).collect()
    assert [(r["line_no"], r["reason"]) for r in rejected] == [(7, "invalid")]


def test_cleaning_is_idempotent(spark):
    raw = [line(), line(quantity="4", city=" Boston "), line(rating=""), line(discount="0.050")]
    once = cleaning.clean_sales(txn_lines(spark, raw))
    as_lines = once.select(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in SALES_COLUMNS])
                           .alias("line"), F.lit("g").alias("src_file"))
    twice = cleaning.clean_sales(as_lines)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_status_filters_partition_the_table(spark):
    raw = [line(order_status=s, transaction_id=f"T{i}") for i, s in
           enumerate(["Delivered", "Shipped", "DELIVERED", "Returned", "Processing"])]
    cleaned = cleaning.clean_sales(txn_lines(spark, raw))
    done = {r["order_status"] for r in cleaning.filter_completed_sales(cleaned).collect()}
    pending = {r["order_status"] for r in cleaning.filter_pending_sales(cleaned).collect()}
    assert done == {"Delivered", "Shipped"} and pending == {"DELIVERED", "Returned", "Processing"}


def test_plan_splits_each_line_once(spark):
    cleaned = cleaning.clean_sales(txn_lines(spark, [line()]))
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_api_records(spark):
    rows = [tuple(BASE), tuple(BASE[:5] + [""] + BASE[6:]), tuple(BASE[:7] + ["-3"] + BASE[8:]),
            tuple(BASE[:8] + [None] + BASE[9:])]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SALES_COLUMNS))
    out = cleaning.clean_records(df).collect()
    assert len(out) == 2 and {r["discount"] for r in out} == {0.20, 0.0}


def test_audit_by_file_counts_deliveries_and_header_only_files(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [("a.csv", 1, DEFAULT_HEADER, t1), ("a.csv", 2, line(), t1), ("a.csv", 3, "bad", t1),
            ("a.csv", 1, DEFAULT_HEADER, t2), ("a.csv", 2, line(), t2),          # the same file delivered again
            ("b.csv", 1, DEFAULT_HEADER + "\r", t1)]                             # a file holding only its header
    df = spark.createDataFrame(rows, "src_file string, line_no bigint, line string, landed_at timestamp_ntz")
    got = {r["src_file"]: tuple(r)[1:] for r in cleaning.cleaning_audit_by_file(df).collect()}
    assert got == {"a.csv": (2, 3, 2, 1), "b.csv": (1, 0, 0, 0)}
    audit = cleaning.cleaning_audit(df).collect()[0]
    assert (audit["raw_lines"], audit["valid_rows"]) == (3, 2)
