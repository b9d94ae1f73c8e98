"""Revenue reports over the cleaned sales table.

Every total is the exact decimal sum of per-row revenues already rounded to
cents, so breakdowns add up to the summary to the cent whatever the
partitioning; money is returned as double once summed. Each report is one
hash aggregation with a map-side partial phase, so a customer or product
holding a large share of rows is combined on every task before the shuffle.
Ranks and shares are computed after aggregation or after the top-n cut,
on a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.numbers import money_sql, round_half_even_sql
from salesflow.schema import COMPLETED_STATUSES

# Labels of the summary report, in the order it is written.
SUMMARY_LABELS = [
    ("Total Transactions", "total_transactions"),
    ("Total Revenue ($)", "total_revenue"),
    ("Total Quantity Sold", "total_qty"),
    ("Average Order Value ($)", "avg_order_value"),
    ("Unique Products", "unique_products"),
    ("Unique Customers", "unique_customers"),
]


def _money_sum(col: str = "revenue") -> Column:
    """Exact sum of a cents column; 0 for no rows."""
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(28,2)"))


def average_of(total: str, count: str) -> Column:
    """total / count (column names) rounded to cents as double; 0 when count is 0."""
    return F.expr(f"CAST(coalesce({money_sql(f'try_divide(CAST(`{total}` AS DOUBLE), `{count}`)')}, 0) AS DOUBLE)")


def year_month(date: Column) -> Column:
    """The first 7 characters of the date text, never parsed."""
    return F.substring(date, 1, 7)


def _total_by(cleaned: DataFrame, key: str, name: str = "total_revenue") -> DataFrame:
    return cleaned.groupBy(key).agg(_money_sum().cast("double").alias(name))


def summary_statistics(cleaned: DataFrame) -> DataFrame:
    """One row: transactions, revenue, units, average order value, distinct products and customers."""
    agg = cleaned.agg(
        F.count(F.lit(1)).alias("n"),
        _money_sum().alias("rev"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("qty"),
        F.count_distinct("product_name").alias("products"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return agg.select(
        F.col("n").cast("bigint").alias("total_transactions"),
        F.col("rev").cast("double").alias("total_revenue"),
        F.col("qty").cast("bigint").alias("total_qty"),
        average_of("rev", "n").alias("avg_order_value"),
        F.col("products").cast("bigint").alias("unique_products"),
        F.col("customers").cast("bigint").alias("unique_customers"),
    )


def summary_metrics(summary: DataFrame) -> DataFrame:
    """The summary as six (metric, value) rows in fixed order."""
    pairs = ", ".join(f"'{label}', CAST({col} AS DOUBLE)" for label, col in SUMMARY_LABELS)
    return summary.select(F.expr(f"stack({len(SUMMARY_LABELS)}, {pairs}) AS (metric, value)"))


def revenue_by_category(cleaned: DataFrame) -> DataFrame:
    """Total revenue per category, in category order."""
    return _total_by(cleaned, "category").orderBy("category")


def revenue_by_city(cleaned: DataFrame) -> DataFrame:
    """Total revenue per city name (one row even if the name occurs in two states), largest first."""
    return _total_by(cleaned, "city").orderBy(F.desc("total_revenue"), "city")


def revenue_by_state(cleaned: DataFrame) -> DataFrame:
    """Total revenue per state, largest first."""
    return _total_by(cleaned, "state").orderBy(F.desc("total_revenue"), "state")


def payment_analysis(cleaned: DataFrame) -> DataFrame:
    """Transactions, revenue and average transaction value per payment method."""
    agg = cleaned.groupBy("payment_method").agg(F.count(F.lit(1)).alias("n"), _money_sum().alias("rev"))
    return agg.select(
        "payment_method",
        F.col("n").cast("bigint").alias("transaction_count"),
        F.col("rev").cast("double").alias("total_revenue"),
        average_of("rev", "n").alias("avg_transaction_value"),
    ).orderBy("payment_method")


def order_status_analysis(cleaned: DataFrame) -> DataFrame:
    """Revenue and transactions per order status, largest revenue first; all statuses count."""
    agg = cleaned.groupBy("order_status").agg(
        _money_sum().cast("double").alias("total_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
    )
    return agg.orderBy(F.desc("total_revenue"), "order_status")


def monthly_revenue(cleaned: DataFrame) -> DataFrame:
    """Revenue and transactions per year_month (first 7 characters of date), in month order."""
    agg = cleaned.groupBy(year_month(F.col("date")).alias("year_month")).agg(
        _money_sum().cast("double").alias("total_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
    )
    return agg.orderBy("year_month")


def monthly_revenue_by_category(cleaned: DataFrame) -> DataFrame:
    """Revenue and transactions per (year_month, category), ordered by both."""
    agg = cleaned.groupBy(year_month(F.col("date")).alias("year_month"), "category").agg(
        _money_sum().cast("double").alias("total_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
    )
    return agg.orderBy("year_month", "category")


def quantity_by_product(cleaned: DataFrame) -> DataFrame:
    """Units sold per product name, most first."""
    agg = cleaned.groupBy("product_name").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    return agg.orderBy(F.desc("total_quantity"), "product_name")


def count_by_category(cleaned: DataFrame) -> DataFrame:
    """Transactions per category, in category order."""
    agg = cleaned.groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("transaction_count"))
    return agg.orderBy("category")


def sales_profile(cleaned: DataFrame) -> DataFrame:
    """Distinct products, customers, cities and categories, and the largest row revenue."""
    return cleaned.agg(
        F.count_distinct("product_name").cast("bigint").alias("unique_products"),
        F.count_distinct("customer_id").cast("bigint").alias("unique_customers"),
        F.count_distinct("city").cast("bigint").alias("unique_cities"),
        F.count_distinct("category").cast("bigint").alias("unique_categories"),
        F.max("revenue").cast("double").alias("max_revenue"),
    )


def _share(x: str) -> Column:
    """100 × x / total of x over the (already aggregated) rows, to one decimal."""
    ratio = f"try_divide(100.0D * CAST(`{x}` AS DOUBLE), CAST(sum(`{x}`) OVER () AS DOUBLE))"
    return F.expr(round_half_even_sql(ratio, 1))


def payment_share(payment: DataFrame) -> DataFrame:
    """Each payment method's percentage of transactions and of revenue."""
    return payment.select(
        "payment_method",
        _share("transaction_count").alias("transaction_pct"),
        _share("total_revenue").alias("revenue_pct"),
    ).orderBy("payment_method")


def order_status_share(status: DataFrame) -> DataFrame:
    """Each order status's percentage of transactions."""
    return status.select(
        "order_status", F.col("total_revenue"),
        _share("transaction_count").alias("transaction_pct"),
    ).orderBy(F.desc("total_revenue"), "order_status").select("order_status", "transaction_pct")


def _top(totals: DataFrame, key: str, value: str, n: int, ranked: bool) -> DataFrame:
    order = [F.desc(value), F.col(key)]
    top = totals.orderBy(*order).limit(n)
    if not ranked:
        return top
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return top.select(rank.alias("rank"), key, value).orderBy("rank")


def top_products(cleaned: DataFrame, n: int = 10) -> DataFrame:
    """The n highest-earning product names, ranked 1..n (ties by name)."""
    return _top(_total_by(cleaned, "product_name"), "product_name", "total_revenue", n, True)


def top_customers(cleaned: DataFrame, n: int = 10) -> DataFrame:
    """The n highest-spending customers, ranked 1..n (ties by id)."""
    return _top(_total_by(cleaned, "customer_id", "total_spend"), "customer_id", "total_spend", n, True)


def top_states(by_state: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows of the state revenue report."""
    return _top(by_state, "state", "total_revenue", n, False)


def top_cities(by_city: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows of the city revenue report."""
    return _top(by_city, "city", "total_revenue", n, False)


def completed_vs_pending(cleaned: DataFrame, statuses: Sequence[str] = COMPLETED_STATUSES) -> DataFrame:
    """Revenue and transactions of completed versus pending orders, always two rows."""
    done = F.coalesce(F.col("order_status").isin(list(statuses)), F.lit(False))
    agg = cleaned.agg(
        F.coalesce(F.sum(F.when(done, F.col("revenue"))), F.lit(0).cast("decimal(28,2)")).alias("c_rev"),
        F.count_if(done).alias("c_n"),
        F.coalesce(F.sum(F.when(~done, F.col("revenue"))), F.lit(0).cast("decimal(28,2)")).alias("p_rev"),
        F.count_if(~done).alias("p_n"),
    )
    rows = agg.select(F.expr(
        "stack(2, 'completed', CAST(c_rev AS DOUBLE), CAST(c_n AS BIGINT), "
        "'pending', CAST(p_rev AS DOUBLE), CAST(p_n AS BIGINT)) AS (status_group, total_revenue, transaction_count)"
    ))
    return rows


BREAKDOWNS = [
    ("revenue_by_category", revenue_by_category),
    ("revenue_by_city", revenue_by_city),
    ("revenue_by_state", revenue_by_state),
    ("payment_analysis", payment_analysis),
    ("order_status_analysis", order_status_analysis),
    ("monthly_revenue", monthly_revenue),
]


def report_additivity_check(cleaned: DataFrame) -> DataFrame:
    """Sum of each full revenue breakdown against the summary total; difference 0 when right.

    Each breakdown is summed from its own report. The reports are built
    from one cleaned plan, so Spark reuses its exchange across them.
    """
    parts = [
        builder(cleaned).agg(F.sum(F.col("total_revenue").cast("decimal(28,2)")).alias("t"))
        .select(F.lit(name).alias("breakdown"), F.col("t"), F.lit(False).alias("is_summary"))
        for name, builder in BREAKDOWNS
    ]
    total = cleaned.agg(_money_sum().alias("t")).select(
        F.lit("summary").alias("breakdown"), F.col("t"), F.lit(True).alias("is_summary"))
    rows = parts[0]
    for p in parts[1:] + [total]:
        rows = rows.unionByName(p)
    summary_total = F.max(F.when(F.col("is_summary"), F.col("t"))).over(Window.partitionBy())
    t = F.coalesce(F.col("t"), F.lit(0).cast("decimal(28,2)"))
    checked = rows.select("breakdown", "is_summary", t.alias("t"), summary_total.alias("s"))
    return checked.where(~F.col("is_summary")).select(
        "breakdown",
        F.col("t").cast("double").alias("breakdown_total"),
        F.col("s").cast("double").alias("summary_total"),
        (F.col("t") - F.col("s")).cast("double").alias("difference"),
    )


def approx_unique_counts(cleaned: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per month: exact transactions and HyperLogLog++ estimates of distinct customers and products.

    The sketches merge map-side, so the shuffle carries one small sketch per
    month and task, however many customers there are.
    """
    agg = cleaned.groupBy(year_month(F.col("date")).alias("year_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
        F.approx_count_distinct("customer_id", relative_sd).cast("double").alias("approx_customers"),
        F.approx_count_distinct("product_name", relative_sd).cast("double").alias("approx_products"),
    )
    return agg.orderBy("year_month")


# Customer segments by number of cleaned transactions: (label, fewest, most).
CUSTOMER_SEGMENTS = [("one-time", 1, 1), ("repeat", 2, 4), ("frequent", 5, None)]


def revenue_by_customer_segment(cleaned: DataFrame) -> DataFrame:
    """Customers, transactions and revenue per activity segment (one-time, repeat, frequent).

    Customers are totalled first (a hash aggregation that combines a very
    active customer map-side), then the per-customer rows are folded into
    the three segments; segments without customers are absent.
    """
    per_customer = cleaned.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), _money_sum().alias("rev"))
    segment = None
    for label, low, high in CUSTOMER_SEGMENTS:
        cond = F.col("n") >= low if high is None else F.col("n").between(low, high)
        segment = F.when(cond, F.lit(label)) if segment is None else segment.when(cond, F.lit(label))
    order = F.expr("CASE segment " + " ".join(f"WHEN '{s}' THEN {i}" for i, (s, _, _) in enumerate(CUSTOMER_SEGMENTS)) + " END")
    agg = per_customer.groupBy(segment.alias("segment")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("n").cast("bigint").alias("transactions"),
        F.sum("rev").cast("double").alias("total_revenue"),
    )
    return agg.orderBy(order).select("segment", "customers", "transactions", "total_revenue")


def payment_method_trend(cleaned: DataFrame) -> DataFrame:
    """Each payment method's share of a month's transactions and revenue, per month.

    One aggregation per (month, method); the shares are windows over each
    month's handful of aggregated rows. Percentages are rounded to one
    decimal, half to even on the double.
    """
    agg = cleaned.groupBy(year_month(F.col("date")).alias("year_month"), "payment_method").agg(
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
        _money_sum().alias("rev"),
    )

    def share(x: str) -> Column:
        ratio = (f"try_divide(100.0D * CAST(`{x}` AS DOUBLE), "
                 f"CAST(sum(`{x}`) OVER (PARTITION BY year_month) AS DOUBLE))")
        return F.expr(round_half_even_sql(ratio, 1))
    return agg.select(
        "year_month", "payment_method", "transaction_count",
        F.col("rev").cast("double").alias("total_revenue"),
        share("transaction_count").alias("transaction_pct"),
        share("rev").alias("revenue_pct"),
    ).orderBy("year_month", "payment_method")
