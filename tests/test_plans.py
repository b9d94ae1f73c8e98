"""Physical plans: pruned scans, one split per line, JVM-only expressions, top-n without a full sort."""

from conftest import data_dir
from salesflow.operators import cleaning, generate
from salesflow.plans import jobs
from salesflow.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_sales_reads_only_needed_columns_and_splits_once(spark):
    p = plan(cleaning.clean_sales(read_table(spark, data_dir("sf0.001"), "txn_lines")))
    assert "ReadSchema: struct<line:string>" in p
    assert p.count("split(") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert python_node not in p


def test_top_reports_use_take_ordered(spark):
    for job in (jobs.top_products, jobs.top_customers, jobs.top_states, jobs.top_cities, jobs.lenient_top_states):
        assert "TakeOrderedAndProject" in plan(job(spark, data_dir("sf0.001")))


def test_incremental_batch_filter_reaches_the_scan(spark):
    from pyspark.sql import functions as F
    from salesflow.sources.tables import read_table
    lines = read_table(spark, data_dir("sf0.001"), "txn_lines")
    p = plan(lines.where(F.col("landed_at") > F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")).select("line"))
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThan(landed_at," in p


def test_reports_aggregate_partially_before_shuffling(spark):
    p = plan(jobs.top_customers(spark, data_dir("sf0.001")))
    assert "partial_sum" in p and "partial_first" in p


def test_command_line_lists_every_job():
    from salesflow.__main__ import job_names
    names = job_names()
    assert "clean_sales" in names and "run_sales_reporting" in names and len(names) >= 60


def test_generated_rows_are_not_shuffled_for_lookups(spark):
    products, places = (read_table(spark, data_dir("sf0.001"), t) for t in ("product_list", "places"))
    assert "SortMergeJoin" not in plan(generate.generate_sales(spark, products, places, 1000))
    catalog = products.selectExpr("product_id", "product_name", "category", "cast(list_price AS double) unit_price", "4.5D rating")
    assert "SortMergeJoin" not in plan(generate.catalog_to_sales(spark, catalog, places, 1000))
