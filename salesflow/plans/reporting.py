"""End-to-end plans: the ten standard reports, the dashboard panels, the full
reporting run, and incremental cleaning as files land.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators import cleaning, deliveries, reports
from salesflow.schema import CLEANED_COLUMNS, CLEANED_SCHEMA, SALES_COLUMNS
from salesflow.sources.csv_io import read_report_csv, write_cleaned_csv, write_report_csv
from salesflow.sources.outputs import replace_output
from salesflow.sources.tables import list_dir, path_exists, spread, staged

# Names of the ten standard reports, in the order they are produced.
REPORT_NAMES = [
    "summary", "by_category", "top_products", "top_customers", "by_city",
    "by_state", "payment", "order_status", "monthly", "qty_by_product",
]

# Tables of the sales dashboard, in display order.
PANEL_NAMES = ["metrics", "by_category", "order_status", "monthly", "payment_share", "top_products", "top_states"]

_D, _S, _L = T.DoubleType(), T.StringType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Declared schemas of the written reports, for reading them back by name.
REPORT_SCHEMAS = {
    "summary": _schema(("metric", _S), ("value", _D)),
    "by_category": _schema(("category", _S), ("total_revenue", _D)),
    "top_products": _schema(("rank", _L), ("product_name", _S), ("total_revenue", _D)),
    "top_customers": _schema(("rank", _L), ("customer_id", _S), ("total_spend", _D)),
    "by_city": _schema(("city", _S), ("total_revenue", _D)),
    "by_state": _schema(("state", _S), ("total_revenue", _D)),
    "payment": _schema(("payment_method", _S), ("transaction_count", _L), ("total_revenue", _D),
                       ("avg_transaction_value", _D)),
    "order_status": _schema(("order_status", _S), ("total_revenue", _D), ("transaction_count", _L)),
    "monthly": _schema(("year_month", _S), ("total_revenue", _D), ("transaction_count", _L)),
    "qty_by_product": _schema(("product_name", _S), ("total_quantity", _L)),
}


def run_reports(cleaned: DataFrame, top_n: int = 10) -> dict[str, DataFrame]:
    """The ten standard reports over one cleaned table, as lazy DataFrames.

    The caller persists `cleaned` when it will evaluate several reports.
    """
    return {
        "summary": reports.summary_metrics(reports.summary_statistics(cleaned)),
        "by_category": reports.revenue_by_category(cleaned),
        "top_products": reports.top_products(cleaned, top_n),
        "top_customers": reports.top_customers(cleaned, top_n),
        "by_city": reports.revenue_by_city(cleaned),
        "by_state": reports.revenue_by_state(cleaned),
        "payment": reports.payment_analysis(cleaned),
        "order_status": reports.order_status_analysis(cleaned),
        "monthly": reports.monthly_revenue(cleaned),
        "qty_by_product": reports.quantity_by_product(cleaned),
    }


def dashboard_panels(cleaned: DataFrame) -> dict[str, DataFrame]:
    """Every table the sales dashboard shows, from one cleaned table."""
    by_state = reports.revenue_by_state(cleaned)
    return {
        "metrics": reports.summary_metrics(reports.summary_statistics(cleaned)),
        "by_category": reports.revenue_by_category(cleaned),
        "order_status": reports.order_status_analysis(cleaned),
        "monthly": reports.monthly_revenue(cleaned),
        "payment_share": reports.payment_share(reports.payment_analysis(cleaned)),
        "top_products": reports.top_products(cleaned, 10),
        "top_states": reports.top_states(by_state, 15),
    }


def table_sizes(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, label: str) -> DataFrame:
    """Write every table as Parquet to `out_dir/<name>`, and return (label, row_count) in the given order."""
    sizes = []
    for name, df in tables.items():
        replace_output(spark, f"{out_dir}/{name}", df.write.parquet)
        sizes.append((name, spark.read.parquet(f"{out_dir}/{name}").count()))
    return spark.createDataFrame(sizes, _schema((label, _S), ("row_count", _L)))


def report_sizes(spark: SparkSession, cleaned: DataFrame, out_dir: str, top_n: int = 10) -> DataFrame:
    """Clean once, write the ten reports from the shared table to `out_dir`, and return each one's size."""
    with staged(cleaned, "cleaned") as shared:
        return table_sizes(spark, run_reports(shared, top_n), out_dir, "report")


def panel_sizes(spark: SparkSession, cleaned: DataFrame, out_dir: str) -> DataFrame:
    """Write the seven dashboard panels from one shared cleaned table to `out_dir`, and return each one's size."""
    with staged(cleaned, "cleaned") as shared:
        return table_sizes(spark, dashboard_panels(shared), out_dir, "panel")


# Names that the published files are opened by.
REPORT_FILES = {
    "summary": "summary_statistics.csv",
    "by_category": "revenue_by_category.csv",
    "top_products": "top_10_products.csv",
    "top_customers": "top_customers.csv",
    "by_city": "revenue_by_city.csv",
    "by_state": "revenue_by_state.csv",
    "payment": "payment_method_analysis.csv",
    "order_status": "order_status_analysis.csv",
    "monthly": "monthly_revenue.csv",
    "qty_by_product": "quantity_by_product.csv",
}
CLEANED_FILE = "cleaned_data.csv"


def publish_report_files(spark: SparkSession, cleaned: DataFrame, out_dir: str, top_products_n: int = 10,
                         top_customers_n: int = 10) -> DataFrame:
    """Write the ten reports and the cleaned table as plain CSV under `out_dir`, and return the published figures."""
    with staged(cleaned, "cleaned") as shared:
        tables = run_reports(shared, top_products_n) | {"top_customers": reports.top_customers(shared, top_customers_n)}
        for name, file in REPORT_FILES.items():
            write_report_csv(tables[name], out_dir, file)
        write_cleaned_csv(shared, f"{out_dir}/{CLEANED_FILE}")
    return published_figures(spark, out_dir)


def published_figures(spark: SparkSession, out_dir: str) -> DataFrame:
    """(file, position, label, measure, value): every number of the published reports but ranks."""
    figures = None
    for name, file in REPORT_FILES.items():
        label, *numbers = [f.name for f in REPORT_SCHEMAS[name].fields if f.name != "rank"]
        # A report is one file, which one task reads from the first row to the last.
        rows = read_report_csv(spark, out_dir, file, REPORT_SCHEMAS[name]).withColumn("position", F.monotonically_increasing_id() + 1)
        measures = ", ".join(f"'{n}', cast({n} AS double)" for n in numbers)
        part = rows.select(F.lit(file).alias("file"), "position", F.col(label).alias("label"),
                           F.expr(f"stack({len(numbers)}, {measures}) AS (measure, value)"))
        figures = part if figures is None else figures.unionByName(part)
    return figures


def report_figures(cleaned: DataFrame, top_n: int = 10) -> DataFrame:
    """(file, label, measure, value): every number of the ten reports over `cleaned` but ranks and averages."""
    figures = None
    for name, report in run_reports(cleaned, top_n).items():
        label, *numbers = [f.name for f in REPORT_SCHEMAS[name].fields if f.name not in ("rank", "avg_transaction_value")]
        measures = ", ".join(f"'{n}', cast({n} AS double)" for n in numbers)
        part = report.select(F.lit(REPORT_FILES[name]).alias("file"), F.col(label).alias("label"),
                             F.expr(f"stack({len(numbers)}, {measures}) AS (measure, value)"))
        figures = part if figures is None else figures.unionByName(part)
    return figures.where("label IS DISTINCT FROM 'Average Order Value ($)' OR measure <> 'value'")


def table_as_of(records: DataFrame, time: dt.datetime) -> DataFrame:
    """The cleaned table as it stood just before `time`, from records stored with `first_landed`."""
    return records.where(F.col("first_landed") < F.lit(time).cast("timestamp_ntz")).select(*CLEANED_COLUMNS)


def changed_report_figures(records: DataFrame, as_of: dt.datetime, top_n: int = 10) -> DataFrame:
    """Figures of the ten reports that differ between the table as it stood at `as_of` and now, with both values.

    Takes records stored with `first_landed`. A figure that exists at one of the times only has null for the other.
    """
    sides = report_figures(table_as_of(records, as_of), top_n).withColumn("now", F.lit(False)).unionByName(
        report_figures(records.select(*CLEANED_COLUMNS), top_n).withColumn("now", F.lit(True)))
    figures = sides.groupBy("file", "label", "measure").agg(
        F.max(F.when(~F.col("now"), F.col("value"))).alias("value_then"), F.max(F.when(F.col("now"), F.col("value"))).alias("value_now"))
    return figures.where("value_then IS DISTINCT FROM value_now")


def repair_rejected_lines(spark: SparkSession, txn_lines: DataFrame, places: DataFrame, out_dir: str) -> DataFrame:
    """Write the cleaned table with the sales won back from rejected lines to `out_dir/cleaned`, and return those sales.

    Its column `recovered` tells them apart. Lines that stay rejected go to `out_dir/quarantine`.
    """
    with staged(cleaning.repair_rejected_lines(cleaning.quarantine_rejected_lines(txn_lines), places), "repaired") as repaired:
        replace_output(spark, f"{out_dir}/quarantine", repaired.where("NOT valid").select(
            "src_file", "line_no", "landed_at", "line", "reason").write.parquet)
        sales = cleaning.valid_deliveries(txn_lines).select(*CLEANED_COLUMNS, F.lit(False).alias("recovered")).unionByName(
            repaired.where("valid").select(*CLEANED_COLUMNS, F.lit(True).alias("recovered")))
        # A record that came undamaged as well is no recovered one.
        table = sales.groupBy(*SALES_COLUMNS).agg(F.first("revenue").alias("revenue"), F.bool_and("recovered").alias("recovered"))
        replace_output(spark, f"{out_dir}/cleaned", table.write.parquet)
    return spark.read.parquet(f"{out_dir}/cleaned").where("recovered").select(*CLEANED_COLUMNS)


def run_sales_reporting(spark: SparkSession, raw_lines: Callable[[], DataFrame], out_dir: str) -> DataFrame:
    """Clean raw lines, write the ten reports and the cleaned table, return the summary read back.

    `raw_lines` supplies the txn_lines-shaped input (generating it first
    when none exists is the caller's choice). Reports go to
    `out_dir/reports/<name>`, the cleaned table to `out_dir/cleaned`; earlier
    outputs there are replaced. The cleaned table is computed once
    and shared through a staged copy, which is released at the end, also on
    failure.
    """
    with staged(cleaning.clean_sales(raw_lines()), "cleaned") as cleaned:
        for name, report in run_reports(cleaned).items():
            write_report_csv(report, f"{out_dir}/reports", name)
        write_cleaned_csv(cleaned, f"{out_dir}/cleaned")
    return read_report_csv(spark, f"{out_dir}/reports", "summary", REPORT_SCHEMAS["summary"])


def withdraw_files(spark: SparkSession, path: str, files: Sequence[str]) -> DataFrame:
    """Take `files` back out of the stored table of `deliveries.records_with_files` at `path`; return the cleaned table.

    The table is replaced once its successor is complete. Files that it doesn't
    hold, or no longer, change nothing.
    """
    replace_output(spark, path, deliveries.without_files(spark.read.parquet(path), files).write.parquet)
    return spark.read.parquet(path).select(*CLEANED_COLUMNS)


# Incremental cleaning by delivery -----------------------------------------

_COMMIT_SCHEMA = _schema(("seq", _L), ("mark", T.TimestampNTZType()), ("run", _S))


def _commits(spark: SparkSession, store_dir: str) -> list:
    path = f"{store_dir}/commits"
    if not list_dir(spark, path):
        return []
    return sorted(spark.read.schema(_COMMIT_SCHEMA).parquet(path).collect(), key=lambda r: r["seq"])


def _store_schema() -> T.StructType:
    return T.StructType(CLEANED_SCHEMA.fields + [T.StructField("year_month", _S), T.StructField("run", _S)])


def _stored(spark: SparkSession, store_dir: str, runs: list[str]) -> DataFrame:
    """Rows of the committed runs; folders of runs never committed are skipped by partition pruning."""
    return (spark.read.schema(_store_schema()).option("basePath", f"{store_dir}/rows")
            .parquet(f"{store_dir}/rows").where(F.col("run").isin(runs)))


def read_incremental_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """The cleaned table as of the last commit."""
    runs = [r["run"] for r in _commits(spark, store_dir)]
    if not runs:
        return spark.createDataFrame([], CLEANED_SCHEMA)
    return _stored(spark, store_dir, runs).select(*CLEANED_COLUMNS)


def incremental_clean_step(spark: SparkSession, txn_lines: DataFrame, store_dir: str,
                           max_deliveries: int | None = None) -> int:
    """Clean the next deliveries after the last committed one and merge them in.

    A delivery is the set of txn_lines rows sharing a landed_at. Up to
    `max_deliveries` pending deliveries (all when None) are cleaned, rows
    already in the table are removed with an anti-join restricted to the
    months the new rows touch (the stored rows are partitioned by month),
    and the new rows are appended under a fresh run id. Only then is a
    commit record appended that names the run and the new delivery mark
    together; a stop before that leaves rows of an uncommitted run that
    readers skip, and the next run redoes the same deliveries. Returns the
    number of deliveries committed (0 when caught up).
    """
    commits = _commits(spark, store_dir)
    mark = commits[-1]["mark"] if commits else None
    runs = [r["run"] for r in commits]
    pending = txn_lines.select("landed_at").distinct()
    if mark is not None:
        pending = pending.where(F.col("landed_at") > F.lit(mark))
    if max_deliveries is not None:
        pending = pending.orderBy("landed_at").limit(max_deliveries)
    count, upper = pending.agg(F.count(F.lit(1)), F.max("landed_at")).collect()[0]
    if not count:
        return 0
    batch = txn_lines.where(F.col("landed_at") <= F.lit(upper))
    if mark is not None:
        batch = batch.where(F.col("landed_at") > F.lit(mark))
    fresh = cleaning.clean_sales(spread(batch)).withColumn("year_month", reports.year_month(F.col("date")))
    run = uuid.uuid4().hex
    if runs:
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        months = [r["year_month"] for r in fresh.select("year_month").distinct().collect()]
        existing = _stored(spark, store_dir, runs).where(F.col("year_month").isin(months))
        same = [fresh[c].eqNullSafe(existing[c]) for c in SALES_COLUMNS + ["year_month"]]
        cond = same[0]
        for s in same[1:]:
            cond = cond & s
        new_rows = fresh.join(existing, cond, "left_anti")
    else:
        new_rows = fresh
    try:
        (new_rows.withColumn("run", F.lit(run))
         .write.mode("append").partitionBy("year_month", "run").parquet(f"{store_dir}/rows"))
    finally:
        if runs:
            fresh.unpersist()
    seq = (commits[-1]["seq"] + 1) if commits else 0
    record = spark.createDataFrame([(seq, upper, run)], _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{store_dir}/commits")
    return count


def incremental_clean_by_landing(spark: SparkSession, txn_lines: DataFrame, store_dir: str,
                                 deliveries_per_run: int | None = None) -> DataFrame:
    """Process every pending delivery in runs of `deliveries_per_run`, then return the table."""
    while incremental_clean_step(spark, txn_lines, store_dir, deliveries_per_run):
        pass
    return read_incremental_table(spark, store_dir)


def path_has_data(spark: SparkSession, path: str) -> bool:
    """Whether a dataset exists at `path`."""
    return path_exists(spark, path)
