"""Ready-to-run jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding the landed Parquet
tables (`txn_lines`, `api_txn_rows`, `catalog_payloads`, `product_list`,
`places`) and returns a DataFrame. Jobs that write tables put them under
the session's shared folder (`spark.checkpoint.dir`), in a subfolder fixed
by job name and input folder; each rerun replaces the earlier output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import catalog, cleaning, customers, deliveries, demand, generate, lenient, reports
from salesflow.plans import reporting
from salesflow.schema import SALES_SCHEMA
from salesflow.sources import csv_io
from salesflow.sources.lines import scan_sales_lines as _scan_lines
from salesflow.sources.outputs import replace_output
from salesflow.sources.tables import job_dir, path_exists, read_table, spread


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "txn_lines"))


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_sales(_lines(spark, tables_dir))


# Strict cleaning ---------------------------------------------------------

def scan_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales lines without header lines."""
    return _scan_lines(_lines(spark, tables_dir))


def parse_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line split and typed, flagged when malformed."""
    return cleaning.parse_sales(_scan_lines(_lines(spark, tables_dir)))


def validate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines that pass the validation rules."""
    return cleaning.validate_sales(cleaning.parse_sales(_scan_lines(_lines(spark, tables_dir))))


def dedup_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records without exact duplicates."""
    return cleaning.dedup_sales(validate_sales(spark, tables_dir))


def with_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records with per-row revenue, duplicates kept."""
    return cleaning.with_revenue(validate_sales(spark, tables_dir))


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned transaction table as CSV with a header, and return it read back."""
    path = job_dir(spark, "clean_sales", tables_dir)
    csv_io.write_cleaned_csv(_cleaned(spark, tables_dir), path)
    return csv_io.read_cleaned_csv(spark, path)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, valid, dropped, duplicate and final counts of one cleaning run."""
    return cleaning.cleaning_audit(_lines(spark, tables_dir))


def cleaning_audit_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning counts per landed file."""
    return cleaning.cleaning_audit_by_file(_lines(spark, tables_dir))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records stored more than once."""
    return cleaning.duplicate_groups(validate_sales(spark, tables_dir))


def transaction_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids carrying several distinct cleaned records."""
    return cleaning.transaction_id_conflicts(_cleaned(spark, tables_dir))


def filter_completed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sales of completed orders."""
    return cleaning.filter_completed_sales(_cleaned(spark, tables_dir))


def filter_pending_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sales of orders not completed."""
    return cleaning.filter_pending_sales(_cleaned(spark, tables_dir))


def peek_cleaned_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three cleaned rows for a quick look."""
    return cleaning.peek_cleaned_rows(_cleaned(spark, tables_dir))


def clean_api_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict cleaning of the API feed's string records."""
    return cleaning.clean_records(read_table(spark, tables_dir, "api_txn_rows"))


# Reports -----------------------------------------------------------------

def summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the cleaned sales."""
    return reports.summary_statistics(_cleaned(spark, tables_dir))


def summary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures as labelled rows."""
    return reports.summary_metrics(summary_statistics(spark, tables_dir))


def api_summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the cleaned API feed."""
    return reports.summary_statistics(clean_api_sales(spark, tables_dir))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category."""
    return reports.revenue_by_category(_cleaned(spark, tables_dir))


def revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per city."""
    return reports.revenue_by_city(_cleaned(spark, tables_dir))


def revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per state."""
    return reports.revenue_by_state(_cleaned(spark, tables_dir))


def payment_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, revenue and average per payment method."""
    return reports.payment_analysis(_cleaned(spark, tables_dir))


def order_status_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and transactions per order status."""
    return reports.order_status_analysis(_cleaned(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and transactions per month."""
    return reports.monthly_revenue(_cleaned(spark, tables_dir))


def monthly_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and transactions per month and category."""
    return reports.monthly_revenue_by_category(_cleaned(spark, tables_dir))


def quantity_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per product name."""
    return reports.quantity_by_product(_cleaned(spark, tables_dir))


def sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct counts and largest row revenue."""
    return reports.sales_profile(_cleaned(spark, tables_dir))


def count_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per category."""
    return reports.count_by_category(_cleaned(spark, tables_dir))


def payment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentages of transactions and revenue per payment method."""
    return reports.payment_share(payment_analysis(spark, tables_dir))


def order_status_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of transactions per order status."""
    return reports.order_status_share(order_status_analysis(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten highest-earning products."""
    return reports.top_products(_cleaned(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten highest-spending customers."""
    return reports.top_customers(_cleaned(spark, tables_dir))


def top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten states of the state report."""
    return reports.top_states(revenue_by_state(spark, tables_dir))


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten cities of the city report."""
    return reports.top_cities(revenue_by_city(spark, tables_dir))


def completed_vs_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed against pending revenue and transactions."""
    return reports.completed_vs_pending(_cleaned(spark, tables_dir))


def report_additivity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breakdown totals against the summary total."""
    return reports.report_additivity_check(_cleaned(spark, tables_dir))


def approx_unique_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers and products per month."""
    return reports.approx_unique_counts(_cleaned(spark, tables_dir))


# Lenient policy ------------------------------------------------------------

def scan_sales_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines read as quote-aware CSV records of 14 strings."""
    return lenient.scan_sales_csv(_scan_lines(_lines(spark, tables_dir)))


def lenient_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records kept by the lenient policy, with unrounded revenue."""
    return lenient.lenient_sales(scan_sales_csv(spark, tables_dir))


def lenient_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count and revenue under the lenient policy."""
    return lenient.lenient_summary(lenient_sales(spark, tables_dir))


def lenient_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five categories under the lenient policy."""
    return lenient.lenient_top_categories(lenient_sales(spark, tables_dir))


def lenient_top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five states under the lenient policy."""
    return lenient.lenient_top_states(lenient_sales(spark, tables_dir))


def lenient_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lenient revenue report as ranked rows."""
    return lenient.lenient_report(lenient_sales(spark, tables_dir))


def lenient_vs_strict_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and revenue under both policies, side by side."""
    return lenient.lenient_vs_strict_reconciliation(lenient_sales(spark, tables_dir),
                                                   summary_statistics(spark, tables_dir))


# Catalogue -----------------------------------------------------------------

def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_payloads")


def scan_product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product listed in the landed catalogue responses."""
    return catalog.scan_product_catalog(_payloads(spark, tables_dir))


def normalize_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed products mapped to sales columns."""
    return catalog.normalize_catalog(catalog.scan_product_catalog(_payloads(spark, tables_dir)))


def latest_catalog_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all landed responses into the stored catalogue and return the latest version of every product."""
    return upsert_catalog(spark, _payloads(spark, tables_dir), job_dir(spark, "latest_catalog_products", tables_dir))


def upsert_catalog(spark: SparkSession, payloads: DataFrame, path: str) -> DataFrame:
    """Merge landed responses into the catalogue stored at `path`, if there is one, and return it."""
    # Stored copies of a response change no minimum, so bodies need no shuffle to drop them.
    landed = catalog.normalize_catalog(catalog.scan_product_catalog(payloads, dedupe=False))
    stored = csv_io.read_parquet(spark, path)
    merged = (catalog.latest_catalog_products(landed, keep_payload_id=True) if stored is None
              else catalog.merge_latest(stored, landed))
    csv_io.write_parquet(merged, path)
    return csv_io.read_parquet(spark, path).drop("payload_id")


def api_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API sales whose price is not a catalogue price of their product."""
    return catalog.api_price_check(read_table(spark, tables_dir, "api_txn_rows"),
                                   catalog.normalize_catalog(catalog.scan_product_catalog(
                                       _payloads(spark, tables_dir), dedupe=False)))


# Writers and end-to-end runs -------------------------------------------------

def write_cleaned_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned table as CSV (replacing the earlier version) and return it read back."""
    path = job_dir(spark, "write_cleaned_csv", tables_dir)
    csv_io.write_cleaned_csv(_cleaned(spark, tables_dir), path)
    return csv_io.read_cleaned_csv(spark, path)


def write_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the state revenue report under its name and return it read back by name."""
    root = job_dir(spark, "write_report_csv", tables_dir)
    csv_io.write_report_csv(revenue_by_state(spark, tables_dir), root, "revenue_by_state")
    return csv_io.read_report_csv(spark, root, "revenue_by_state", reporting.REPORT_SCHEMAS["by_state"])


def write_raw_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the API feed's records as raw sales lines and return the data lines read back."""
    path = job_dir(spark, "write_raw_csv", tables_dir)
    csv_io.write_raw_csv(read_table(spark, tables_dir, "api_txn_rows"), path)
    return csv_io.read_raw_lines(spark, path)


def quarantine_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every rejected raw line to a quarantine table and return that table."""
    path = job_dir(spark, "quarantine_rejected_lines", tables_dir)
    csv_io.write_parquet(cleaning.quarantine_rejected_lines(_lines(spark, tables_dir)), path)
    return csv_io.read_parquet(spark, path)


def ingest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode landed catalogue responses, write the payload audit and the normalised table, return it."""
    root = job_dir(spark, "ingest_catalog", tables_dir)
    payloads = _payloads(spark, tables_dir)
    csv_io.write_parquet(catalog.catalog_payload_audit(payloads), f"{root}/audit")
    csv_io.write_parquet(catalog.ingest_catalog(payloads), f"{root}/catalog")
    return csv_io.read_parquet(spark, f"{root}/catalog")


def run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ten standard reports from one shared cleaned table, and return each one's row count."""
    return reporting.report_sizes(spark, _cleaned(spark, tables_dir), job_dir(spark, "run_reports", tables_dir))


def dashboard_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each dashboard panel from one shared cleaned table, and return each one's row count."""
    return reporting.panel_sizes(spark, _cleaned(spark, tables_dir), job_dir(spark, "dashboard_panels", tables_dir))


def publish_report_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None, top_products_n: int = 10,
                         top_customers_n: int = 10) -> DataFrame:
    """Publish the ten reports and the cleaned table as plain CSV files under `out_dir`; return every published figure."""
    return reporting.publish_report_files(spark, _cleaned(spark, tables_dir), out_dir or job_dir(spark, "publish_report_files", tables_dir),
                                          top_products_n, top_customers_n)


def run_sales_reporting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full run: clean the landed lines, write every report and the cleaned table, return the summary.

    Raw lines are generated only when no landed txn_lines table exists.
    """
    out_dir = job_dir(spark, "run_sales_reporting", tables_dir)
    raw_path = f"{tables_dir.rstrip('/')}/txn_lines.parquet"

    def raw_lines() -> DataFrame:
        if path_exists(spark, raw_path):
            return _lines(spark, tables_dir)
        return generate_raw_sales(spark, tables_dir).select(
            F.lit("generated").alias("src_file"), "line_no", "line",
            F.lit("1970-01-01 00:00:00").cast("timestamp_ntz").alias("landed_at"))

    return reporting.run_sales_reporting(spark, raw_lines, out_dir)


def incremental_clean_by_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean deliveries in landing order over several restartable runs; return the merged table."""
    store = job_dir(spark, "incremental_clean_by_landing", tables_dir)
    lines = read_table(spark, tables_dir, "txn_lines")
    pending = lines.select("landed_at").distinct().count()
    per_run = max(1, -(-pending // 3))
    return reporting.incremental_clean_by_landing(spark, lines, store, per_run)


# Generation ----------------------------------------------------------------------

SEED = 42


# Records generated when there is no landed feed to size the data by.
DEFAULT_RECORDS = 15000


def _volume(spark: SparkSession, tables_dir: str, table: str) -> int:
    """Rows in a landed table: generated test data is sized like the real feed (a default without one)."""
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    if not path_exists(spark, path):
        return DEFAULT_RECORDS
    return read_table(spark, tables_dir, table).count()


def _lists(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "product_list"), read_table(spark, tables_dir, "places")


def generate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sales drawn from the product and place lists, as many as the landed raw lines."""
    products, places = _lists(spark, tables_dir)
    n = _volume(spark, tables_dir, "txn_lines")
    return generate.generate_sales(spark, products, places, n, SEED).drop("_i")


def inject_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generated sales with missing values, invalid values and duplicates injected."""
    products, places = _lists(spark, tables_dir)
    n = _volume(spark, tables_dir, "txn_lines")
    clean = generate.generate_sales(spark, products, places, n, SEED)
    dirty = generate.inject_defects(clean, SEED)
    return dirty.orderBy("_order", "_i", "_copy").select(*generate.SALES_COLUMNS)


def generate_raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A raw sales file with defects, generated once; returns its numbered lines.

    Only when nothing was generated before: the numbered lines are written as
    a Parquet table, and from it the raw file as one text dataset, header
    line first and lines in order. Later runs return the stored lines.
    """
    root = job_dir(spark, "generate_raw_sales", tables_dir)
    if not path_exists(spark, f"{root}/file"):
        products, places = _lists(spark, tables_dir)
        n = _volume(spark, tables_dir, "txn_lines")
        dirty = generate.inject_defects(generate.generate_sales(spark, products, places, n, SEED), SEED)
        csv_io.write_parquet(generate.raw_sales_lines(dirty, n), f"{root}/lines")
        csv_io.write_text_lines(csv_io.read_parquet(spark, f"{root}/lines"), f"{root}/file")
    return csv_io.read_parquet(spark, f"{root}/lines")


def generated_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning counts over a generated dirty raw file."""
    lines = generate_raw_sales(spark, tables_dir)
    return cleaning.cleaning_audit(spread(lines))


def catalog_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales drawn around the latest catalogue products, as many as the API feed holds."""
    latest = latest_catalog_products(spark, tables_dir)
    places = read_table(spark, tables_dir, "places")
    n = _volume(spark, tables_dir, "api_txn_rows")
    return generate.catalog_to_sales(spark, latest, places, n, SEED)


def api_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue-based sales landed as a CSV with a header (once); returns the file read back."""
    path = job_dir(spark, "api_ingestion", tables_dir)
    if not path_exists(spark, path):
        rows = catalog_to_sales(spark, tables_dir)
        if rows.isEmpty():
            return rows
        csv_io.write_csv(rows, path)
    return csv_io.read_csv(spark, path, SALES_SCHEMA)


# Further reports ----------------------------------------------------------------------

def revenue_by_customer_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, transactions and revenue per customer activity segment."""
    return reports.revenue_by_customer_segment(_cleaned(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sales month, how many cleaned records landed late and the largest lag in days."""
    return cleaning.late_arrivals(_lines(spark, tables_dir))


def revenue_by_landing_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and revenue each landing month added to the cleaned table."""
    return cleaning.revenue_by_landing_month(_lines(spark, tables_dir))


def rejected_lines_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw lines per landed file and first failed rule."""
    return cleaning.rejected_lines_by_reason(_lines(spark, tables_dir))


def payment_method_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment method's monthly share of transactions and revenue."""
    return reports.payment_method_trend(_cleaned(spark, tables_dir))


# Customers ---------------------------------------------------------------------------

def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer describing what they buy."""
    return customers.customer_features(_cleaned(spark, tables_dir))


def segment_customers(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 0) -> DataFrame:
    """Customers in at most `k` segments of similar behaviour."""
    return customers.segment_customers(customer_features(spark, tables_dir), k, seed)


def predict_churn(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2024, 9, 30), horizon: int = 92) -> DataFrame:
    """How likely each customer is to stop buying after `cutoff`, and whether they did."""
    return customers.predict_churn(_cleaned(spark, tables_dir), cutoff, horizon)


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each starting month come back, and what they spend."""
    return customers.retention_cohorts(_cleaned(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str, min_share: float = 0.001) -> DataFrame:
    """Pairs of products that the same customers buy."""
    return customers.products_bought_together(_cleaned(spark, tables_dir), min_share)


# Where records came from ----------------------------------------------------------------

def current_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every transaction."""
    return deliveries.current_transactions(cleaning.valid_deliveries(_lines(spark, tables_dir)))


def fulfilment_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the orders of each product, place and payment method are cancelled or returned."""
    return deliveries.fulfilment_rates(current_transactions(spark, tables_dir))


def combine_sales_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one cleaned table of file and API sales and the ten reports over it; return the table."""
    out_dir = job_dir(spark, "combine_sales_feeds", tables_dir)
    files = cleaning.valid_deliveries(_lines(spark, tables_dir))
    api = cleaning.valid_records(read_table(spark, tables_dir, "api_txn_rows"))
    replace_output(spark, f"{out_dir}/combined", deliveries.combine_sales_feeds(files, api).write.parquet)
    combined = spark.read.parquet(f"{out_dir}/combined")
    for name, report in reporting.run_reports(combined).items():
        csv_io.write_report_csv(report, f"{out_dir}/reports", name)
    return combined


def withdraw_files(spark: SparkSession, tables_dir: str, files: Sequence[str] | None = None) -> DataFrame:
    """Store the cleaned table, take `files` back out of it, and return it.

    By default the file with the most rejected lines goes, the first by name among equals.
    """
    path = f"{job_dir(spark, 'withdraw_files', tables_dir)}/cleaned"
    replace_output(spark, path, deliveries.records_with_files(cleaning.valid_deliveries(_lines(spark, tables_dir))).write.parquet)
    if files is None:
        worst = cleaning_audit_by_file(spark, tables_dir).orderBy(F.desc("dropped_rows"), "src_file").first()
        files = [worst.src_file] if worst else []
    return reporting.withdraw_files(spark, path, files)


def catalog_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each catalogue product had one price."""
    return catalog.catalog_price_history(catalog.normalize_catalog(catalog.scan_product_catalog(
        _payloads(spark, tables_dir), dedupe=False)))


def compare_sales_with_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every API sale with the catalogue price of its day."""
    return catalog.compare_sales_with_catalog(clean_api_sales(spark, tables_dir), catalog_price_history(spark, tables_dir))


# Corrections and later arrivals ------------------------------------------------------------

def repair_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales won back from rejected lines whose defect has only one sensible correction."""
    return reporting.repair_rejected_lines(spark, _lines(spark, tables_dir), read_table(spark, tables_dir, "places"),
                                           job_dir(spark, "repair_rejected_lines", tables_dir))


def changed_report_figures(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Report figures that files landed since `as_of` have changed."""
    path = f"{job_dir(spark, 'changed_report_figures', tables_dir)}/cleaned"
    replace_output(spark, path, cleaning.first_landings(_lines(spark, tables_dir)).write.parquet)
    return reporting.changed_report_figures(spark.read.parquet(path), as_of)


def forecast_demand(spark: SparkSession, tables_dir: str, last_month: str = "2024-09", months: int = 3) -> DataFrame:
    """How many units of each product will sell in the months after `last_month`, beside what was sold."""
    return demand.forecast_demand(_cleaned(spark, tables_dir), last_month, months)
