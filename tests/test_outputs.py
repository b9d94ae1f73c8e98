"""Written outputs read back exactly, and incremental cleaning survives stops."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from salesflow.operators import cleaning, lenient, reports
from salesflow.plans import reporting
from salesflow.schema import SALES_COLUMNS
from salesflow.sources import csv_io
from salesflow.sources.lines import scan_sales_lines

# A made-up transaction used to build small test inputs.
BASE = ["TXN1", "2024-03-15", "CUST1", "PROD1", "Lamp", "Home", "2", "19.99", "0.1", "UPI", "Austin",
        "Texas", "Shipped", "4.5"]


def raw(spark, lines, landed=None):
    landed = landed or [dt.datetime(2024, 4, 1)] * len(lines)
    rows = [("f.csv", i + 1, s, t) for i, (s, t) in enumerate(zip(lines, landed))]
    return spark.createDataFrame(rows, "src_file string, line_no bigint, line string, landed_at timestamp_ntz")


def test_cleaned_csv_round_trip(spark, scratch_dir):
    lines = [",".join(BASE), ",".join(BASE[:4] + ['Lamp "Deluxe"'] + BASE[5:]),
             ",".join(BASE[:13] + [""]), ",".join(BASE[:7] + ["12345678.9"] + BASE[8:]),
             ",".join(BASE[:4] + ["Über Lampe"] + BASE[5:])]
    cleaned = cleaning.clean_sales(raw(spark, lines))
    path = f"{scratch_dir}/cleaned"
    csv_io.write_cleaned_csv(cleaned, path)
    csv_io.write_cleaned_csv(cleaned, path)
    back = csv_io.read_cleaned_csv(spark, path)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, cleaned.collect()))
    plain = spark.read.csv(path, header=True)
    assert plain.count() == cleaned.count() and plain.columns == cleaned.columns  # one copy, for any reader
    part = sorted(glob.glob(f"{path}/*.csv"))[0]
    with open(part, encoding="utf-8") as f:
        assert f.readline().strip() == ",".join(SALES_COLUMNS + ["revenue"])


def test_report_csv_keeps_order_and_missing_is_empty(spark, scratch_dir):
    cleaned = cleaning.clean_sales(raw(spark, [",".join(BASE[:11] + [s] + BASE[12:]) for s in "CBAD"]
                                       + [",".join(BASE[:6] + ["9"] + BASE[7:11] + ["A"] + BASE[12:])]))
    report = reports.revenue_by_state(cleaned)
    csv_io.write_report_csv(report, scratch_dir, "by_state")
    back = csv_io.read_report_csv(spark, scratch_dir, "by_state", reporting.REPORT_SCHEMAS["by_state"])
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in report.collect()]
    missing = csv_io.read_report_csv(spark, scratch_dir, "never_written", reporting.REPORT_SCHEMAS["payment"])
    assert missing.count() == 0 and missing.columns == [f.name for f in reporting.REPORT_SCHEMAS["payment"].fields]


def test_raw_csv_records_with_line_breaks_are_one_line_each(spark, scratch_dir):
    records = [tuple(BASE), tuple(BASE[:4] + ['Desk\n"large"\r\n'] + BASE[5:]), tuple(SALES_COLUMNS), ("",) * 14]
    df = spark.createDataFrame(records, ", ".join(f"{c} string" for c in SALES_COLUMNS))
    csv_io.write_raw_csv(df, f"{scratch_dir}/raw")
    lines = sorted(r["line"] for r in csv_io.read_raw_lines(spark, f"{scratch_dir}/raw").collect())
    desk = ",".join(BASE[:4] + ['"Desk\n""large""\r\n"'] + BASE[5:])
    assert lines == sorted([",".join(BASE), desk, ",".join(SALES_COLUMNS), "," * 13])


def test_raw_csv_lines_read_back_as_records(spark, scratch_dir):
    records = [tuple(BASE), tuple(BASE[:4] + ['Desk, "large"'] + BASE[5:]), tuple(BASE[:8] + [None] + BASE[9:])]
    df = spark.createDataFrame(records, ", ".join(f"{c} string" for c in SALES_COLUMNS))
    path = f"{scratch_dir}/raw"
    csv_io.write_raw_csv(df, path)
    text = spark.read.text(path).withColumnRenamed("value", "line")
    assert text.where(F.col("line") == ",".join(SALES_COLUMNS)).count() == 1
    lines = csv_io.read_raw_lines(spark, path).withColumn("src_file", F.lit("raw"))
    back = lenient.scan_sales_csv(scan_sales_lines(lines))
    expected = df.fillna("")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, expected.collect()))


def test_incremental_cleaning_resumes_without_loss_or_repeats(spark, scratch_dir):
    days = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    lines = [",".join(BASE), ",".join(BASE[:6] + ["3"] + BASE[7:]), "bad,line",
             ",".join(BASE[:8] + ["0.10"] + BASE[9:]),                # same record as the first
             ",".join(BASE[:1] + ["2023-06-01"] + BASE[2:])]          # late record
    landed = [days[0], days[0], days[1], days[2], days[3]]
    txn = raw(spark, lines, landed)
    store = f"{scratch_dir}/store"
    assert reporting.incremental_clean_step(spark, txn, store, 2) == 2
    # a stop after writing rows but before committing: the uncommitted run is ignored
    stray = cleaning.clean_sales(txn).withColumn("year_month", F.lit("2024-01")).withColumn("run", F.lit("stray"))
    stray.write.mode("append").partitionBy("year_month", "run").parquet(f"{store}/rows")
    assert reporting.incremental_clean_step(spark, txn, store, 1) == 1
    table = reporting.incremental_clean_by_landing(spark, txn, store, 1)
    assert reporting.incremental_clean_step(spark, txn, store) == 0
    expected = cleaning.clean_sales(txn)
    assert sorted(map(repr, table.collect())) == sorted(map(repr, expected.collect()))
    assert table.count() == 3


def test_reporting_run_generates_raw_lines_when_none_landed(spark, scratch_dir):
    from conftest import data_dir
    from salesflow.plans import jobs
    for table in ("product_list", "places"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").write.parquet(f"{scratch_dir}/{table}.parquet")
    summary = dict((r["metric"], r["value"]) for r in jobs.run_sales_reporting(spark, scratch_dir).collect())
    audit = jobs.generated_cleaning_audit(spark, scratch_dir).collect()[0]
    assert audit["raw_lines"] > jobs.DEFAULT_RECORDS
    assert summary["Total Transactions"] == audit["final_rows"]
