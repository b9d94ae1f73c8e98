"""Latest versions, withdrawn files and published reports on small made-up deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesflow.operators import cleaning, deliveries
from salesflow.plans import reporting
from salesflow.sources.outputs import replace_output

# A made-up transaction; status and id vary.
LINE = "{},2024-03-15,CUST1,PROD1,Lamp,Home,2,19.99,0.1,UPI,Austin,Texas,{},4.5"
SCHEMA = "src_file string, line_no bigint, line string, landed_at timestamp_ntz"


def day(n):
    return dt.datetime(2024, 4, n)


@pytest.fixture
def lines(spark):
    shipped, returned, other = LINE.format("T1", "Shipped"), LINE.format("T1", "Returned"), LINE.format("T2", "Shipped")
    rows = [("a", 1, shipped, day(1)), ("a", 2, other, day(1)), ("b", 1, returned, day(2)), ("b", 2, other, day(2)),
            ("a", 1, shipped, day(3)), ("a", 2, other, day(3)), ("c", 1, "bad", day(4))]
    return spark.createDataFrame(rows, SCHEMA)


def test_a_file_delivered_again_sends_nothing_anew(lines):
    rows = {r.transaction_id: r for r in deliveries.current_transactions(cleaning.valid_deliveries(lines)).collect()}
    assert (rows["T1"].order_status, rows["T1"].versions, rows["T1"].sent_at) == ("Returned", 2, day(2))
    assert (rows["T2"].versions, rows["T2"].sent_at) == (1, day(2))


def test_withdrawn_files_leave_what_others_hold(spark, lines, scratch_dir):
    path = f"{scratch_dir}/cleaned"
    deliveries.records_with_files(cleaning.valid_deliveries(lines)).write.parquet(path)

    def as_clean_run(table, *files):
        return sorted(map(repr, table.collect())) == sorted(map(repr, cleaning.clean_sales(lines.where(~F.col("src_file").isin(*files))).collect()))

    assert as_clean_run(reporting.withdraw_files(spark, path, ["unknown"]), "unknown")
    for _ in range(2):
        assert as_clean_run(reporting.withdraw_files(spark, path, ["a"]), "a")
    assert as_clean_run(reporting.withdraw_files(spark, path, ["b", "c"]), "a", "b", "c")


def test_a_failed_run_leaves_the_old_output(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    replace_output(spark, path, spark.range(3).write.parquet)
    with pytest.raises(Exception, match="made to fail"):
        replace_output(spark, path, spark.range(9).select(F.expr("raise_error('made to fail') AS id")).write.parquet)
    assert spark.read.parquet(path).count() == 3
    replace_output(spark, path, spark.range(5).write.parquet)
    assert spark.read.parquet(path).count() == 5


def test_published_files_are_plain_csv_and_replaced(spark, lines, scratch_dir):
    cleaned = cleaning.clean_sales(lines)
    for n in (1, 5, 5):
        figures = reporting.publish_report_files(spark, cleaned, scratch_dir, top_products_n=n).collect()
    assert len(figures) == len({(r.file, r.position, r.measure) for r in figures})
    status = spark.read.csv(f"{scratch_dir}/order_status_analysis.csv", header=True)
    assert [tuple(r) for r in status.collect()] == [("Shipped", "71.96", "2"), ("Returned", "35.98", "1")]
    assert [(r.position, r.label, r.value) for r in figures if r.file == "order_status_analysis.csv" and r.measure == "total_revenue"] == [
        (1, "Shipped", 71.96), (2, "Returned", 35.98)]
    assert spark.read.csv(f"{scratch_dir}/cleaned_data.csv", header=True).count() == 3
