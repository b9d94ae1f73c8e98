"""Reports on four hand-made cleaned rows, with hand-derived results."""

import datetime as dt

import pytest

from salesflow.operators import cleaning, lenient, reports
from salesflow.plans import reporting
from salesflow.sources.lines import scan_sales_lines

# Four transactions written for this test, worth 166.5, 240, 111 and 16.
LINES = [
    "S-101,2023-05-02,C-7,P-31,Walnut Shelf,Furniture,4,55.5,0.25,UPI,Austin,Texas,Delivered,4",
    "S-102,2023-05-19,C-8,P-44,Trail Lamp,Outdoor,1,240,0,Net Banking,Denver,Colorado,Returned,3.5",
    "S-103,2023-07-30,C-7,P-31,Walnut Shelf,Furniture,2,55.5,0,UPI,Austin,Texas,Shipped,5",
    "S-104,2023-09-11,C-9,P-52,Tea Tin,Kitchen,10,3.2,0.5,Wallet,Reno,Nevada,Processing,2",
]


@pytest.fixture(scope="module")
def cleaned(spark):
    t = dt.datetime(2024, 4, 1)
    df = spark.createDataFrame([("f", i, s, t) for i, s in enumerate(LINES)],
                               "src_file string, line_no bigint, line string, landed_at timestamp_ntz")
    return cleaning.clean_sales(df).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_summary(cleaned):
    (s,) = reports.summary_statistics(cleaned).collect()
    assert tuple(s) == (4, 533.5, 17, 133.38, 3, 3)
    metrics = rows(reports.summary_metrics(reports.summary_statistics(cleaned)))
    assert [m for m, _ in metrics] == [label for label, _ in reports.SUMMARY_LABELS]


def test_breakdowns(cleaned):
    assert rows(reports.revenue_by_category(cleaned)) == [("Furniture", 277.5), ("Kitchen", 16.0), ("Outdoor", 240.0)]
    assert rows(reports.revenue_by_city(cleaned)) == [("Austin", 277.5), ("Denver", 240.0), ("Reno", 16.0)]
    assert rows(reports.revenue_by_state(cleaned)) == [("Texas", 277.5), ("Colorado", 240.0), ("Nevada", 16.0)]
    assert sorted(rows(reports.payment_analysis(cleaned))) == [
        ("Net Banking", 1, 240.0, 240.0), ("UPI", 2, 277.5, 138.75), ("Wallet", 1, 16.0, 16.0)]
    assert rows(reports.order_status_analysis(cleaned)) == [
        ("Returned", 240.0, 1), ("Delivered", 166.5, 1), ("Shipped", 111.0, 1), ("Processing", 16.0, 1)]
    assert rows(reports.monthly_revenue(cleaned)) == [
        ("2023-05", 406.5, 2), ("2023-07", 111.0, 1), ("2023-09", 16.0, 1)]
    assert rows(reports.quantity_by_product(cleaned)) == [("Tea Tin", 10), ("Walnut Shelf", 6), ("Trail Lamp", 1)]
    assert rows(reports.sales_profile(cleaned)) == [(3, 3, 3, 3, 240.0)]
    assert rows(reports.count_by_category(cleaned)) == [("Furniture", 2), ("Kitchen", 1), ("Outdoor", 1)]


def test_ranks_and_shares(cleaned):
    assert rows(reports.top_products(cleaned)) == [
        (1, "Walnut Shelf", 277.5), (2, "Trail Lamp", 240.0), (3, "Tea Tin", 16.0)]
    assert rows(reports.top_customers(cleaned, 2)) == [(1, "C-7", 277.5), (2, "C-8", 240.0)]
    assert sorted(rows(reports.order_status_share(reports.order_status_analysis(cleaned)))) == [
        ("Delivered", 25.0), ("Processing", 25.0), ("Returned", 25.0), ("Shipped", 25.0)]
    shares = sorted(rows(reports.payment_share(reports.payment_analysis(cleaned))))
    assert shares == [("Net Banking", 25.0, 45.0), ("UPI", 50.0, 52.0), ("Wallet", 25.0, 3.0)]
    assert rows(reports.top_states(reports.revenue_by_state(cleaned), 2)) == [("Texas", 277.5), ("Colorado", 240.0)]


def test_groups_add_up(cleaned):
    checks = rows(reports.report_additivity_check(cleaned))
    assert len(checks) == 6 and all(d == 0.0 for _, _, _, d in checks)
    assert sorted(rows(reports.completed_vs_pending(cleaned))) == [("completed", 277.5, 2), ("pending", 256.0, 2)]
    by_status = {k: (r, n) for k, r, n in rows(reports.order_status_analysis(cleaned))}
    done = rows(reports.order_status_analysis(cleaning.filter_completed_sales(cleaned)))
    pending = rows(reports.order_status_analysis(cleaning.filter_pending_sales(cleaned)))
    assert {k: (r, n) for k, r, n in done + pending} == by_status


def test_empty_input(spark, cleaned):
    empty = cleaned.limit(0)
    assert tuple(reports.summary_statistics(empty).collect()[0]) == (0, 0.0, 0, 0.0, 0, 0)
    assert rows(reports.completed_vs_pending(empty)) == [("completed", 0.0, 0), ("pending", 0.0, 0)]
    assert reports.sales_profile(empty).collect()[0]["max_revenue"] is None


def test_report_bundle_sizes(spark, cleaned, scratch_dir):
    sizes = rows(reporting.report_sizes(spark, cleaned, f"{scratch_dir}/reports"))
    assert sizes == [("summary", 6), ("by_category", 3), ("top_products", 3), ("top_customers", 3),
                     ("by_city", 3), ("by_state", 3), ("payment", 3), ("order_status", 4), ("monthly", 3),
                     ("qty_by_product", 3)]
    panels = dict(rows(reporting.panel_sizes(spark, cleaned, f"{scratch_dir}/panels")))
    assert panels == {"metrics": 6, "by_category": 3, "order_status": 4, "monthly": 3, "payment_share": 3,
                      "top_products": 3, "top_states": 3}


def test_lenient_policy(spark):
    t = dt.datetime(2024, 4, 1)
    raw = LINES + [
        'T5,2024-01-01,C,P,"Desk, large",Office,2,-10,,UPI,Austin,Texas,Shipped,',   # quoted comma, negative price
        "T6,2024-01-01,C,P,Lamp,,1,5,0.5,UPI,Austin,Texas,Shipped,1",                 # blank category is a group
        "T7,2024-01-01,C,P,Lamp,Home,abc,5,0,UPI,Austin,Texas,Shipped,1",             # unreadable quantity
        "T8, ,C,P,Lamp,Home,1,5,nan,UPI,Austin,Texas,Shipped,1",                      # nan discount
        LINES[0],
    ]
    df = spark.createDataFrame([("f", i, s, t) for i, s in enumerate(raw)],
                               "src_file string, line_no bigint, line string, landed_at timestamp_ntz")
    kept = lenient.lenient_sales(lenient.scan_sales_csv(scan_sales_lines(df)))
    assert kept.count() == 7
    (s,) = lenient.lenient_summary(kept).collect()
    assert s["row_count"] == 7 and s["total_revenue"] == pytest.approx(533.5 + 166.5 - 20 + 2.5)
    cats = rows(lenient.lenient_top_categories(kept))
    assert cats[0] == ("Furniture", 444.0) and ("", 2.5) in cats


def test_a_line_of_very_many_fields_is_one_record(spark):
    wide = ",".join(["T9", "2024-01-01", "C", "P", '"Desk, large"', "Office", "1", "5"] + [""] * 30_000)
    (r,) = lenient.scan_sales_csv(spark.createDataFrame([(wide,)], "value string")).collect()
    assert (r["product_name"], r["category"], r["unit_price"], r["rating"]) == ("Desk, large", "Office", "5", "")


def test_lenient_report_reads_its_input_once(spark, scratch_dir):
    lines = spark.createDataFrame([(s,) for s in LINES], "value string").repartition(8)
    lines.write.parquet(f"{scratch_dir}/lines")
    report = lenient.lenient_report(lenient.lenient_sales(lenient.scan_sales_csv(spark.read.parquet(f"{scratch_dir}/lines"))))
    assert report._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert sorted(rows(report))[:2] == [("category", 1, "Furniture", 277.5), ("category", 2, "Outdoor", 240.0)]
    empty = lenient.lenient_report(lenient.lenient_sales(lenient.scan_sales_csv(lines.limit(0))))
    assert sorted(rows(empty)) == [("summary", 1, "transactions", 0.0), ("summary", 2, "revenue", 0.0)]
