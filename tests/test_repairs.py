"""Lines with one sensible correction become sales; price comparison by day; figures changed by late files."""

import datetime as dt

from salesflow.operators import catalog, cleaning
from salesflow.plans import reporting

# Made-up lines, damaged on purpose.
GOOD = "T1,2024-03-15,C1,P1,Lamp,Home,2,19.99,0.1,UPI,Austin,Texas,Shipped,4.5"
LINES = [
    GOOD,
    GOOD.replace(",2,", ",2.0,"),  # the good line again, once repaired
    'T2,2024-03-15,C1,P1,"Lamp 3, XL",Home,2.00,19.99,0.1,UPI,Austin,,Shipped,4.5',  # three defects
    "T3,2024-03-15,C1,P1,Lamp,Home,2.5,19.99,0.1,UPI,Austin,Texas,Shipped,4.5",
    "T4,2024-03-15,C1,P1,Lamp,Home,2,19.99,0.1,UPI,Springfield, ,Shipped,",  # a city of two states
    "too,short", "",
]
PLACES = [("Austin", "Texas"), ("Springfield", "Ohio"), ("Springfield", "Illinois")]


def test_repaired_lines_are_sales_once(spark, scratch_dir):
    rows = [("f", i, line, dt.datetime(2024, 4, day)) for day in (1, 2) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "src_file string, line_no bigint, line string, landed_at timestamp_ntz")
    places = spark.createDataFrame(PLACES, "city string, state string")
    for _ in range(2):
        found = reporting.repair_rejected_lines(spark, lines, places, scratch_dir).collect()
        assert [(r.transaction_id, r.product_name, r.quantity, r.state, str(r.revenue)) for r in found] == [("T2", "Lamp 3 XL", 2, "Texas", "35.98")]
        assert spark.read.parquet(f"{scratch_dir}/cleaned").count() == 2
        left = spark.read.parquet(f"{scratch_dir}/quarantine").collect()
        assert sorted((r.line_no, r.reason) for r in left) == sorted([(3, "invalid"), (4, "invalid"), (5, "malformed"), (6, "malformed")] * 2)


def test_the_price_at_the_end_of_the_day_counts(spark):
    history = spark.createDataFrame(
        [("P1", dt.datetime(2024, 3, 1), 10.0), ("P1", dt.datetime(2024, 3, 5, 9), 11.0), ("P1", dt.datetime(2024, 3, 7), None)],
        "product_id string, valid_from timestamp_ntz, unit_price double")
    days = ["2024-02-29", "2024-03-04", "2024/03/05", "2024-03-05", "2024-03-07", "2024-02-30"]
    records = [(f"T{i}", d, "C1", "P1", "Lamp", "Home", "1", "10.00", "0", "UPI", "Austin", "Texas", "Shipped", "") for i, d in enumerate(days)]
    sales = cleaning.clean_records(spark.createDataFrame(records, cleaning.SALES_COLUMNS))
    found = {r.transaction_id: (r.catalog_price, r.price_difference) for r in catalog.compare_sales_with_catalog(sales, history).collect()}
    assert found == {"T0": (None, None), "T1": (10.0, 0.0), "T2": (11.0, -1.0), "T3": (11.0, -1.0), "T4": (None, None), "T5": (None, None)}


def test_only_late_files_change_figures(spark):
    late = GOOD.replace("T1", "T9").replace("2024-03", "2024-02")
    rows = [("a", 1, GOOD, dt.datetime(2024, 4, 1)), ("a", 1, GOOD, dt.datetime(2025, 4, 1)), ("b", 1, late, dt.datetime(2025, 2, 1))]
    lines = spark.createDataFrame(rows, "src_file string, line_no bigint, line string, landed_at timestamp_ntz")
    records = cleaning.first_landings(lines)
    found = {(r.file, r.label, r.measure): (r.value_then, r.value_now)
             for r in reporting.changed_report_figures(records, dt.datetime(2025, 1, 1)).collect()}
    assert found["monthly_revenue.csv", "2024-02", "total_revenue"] == (None, 35.98)
    assert found["quantity_by_product.csv", "Lamp", "total_quantity"] == (2.0, 4.0)
    assert not any(label == "2024-03" or "Average" in label for _, label, _ in found)
    assert reporting.changed_report_figures(records, dt.datetime(2025, 3, 1)).count() == 0
