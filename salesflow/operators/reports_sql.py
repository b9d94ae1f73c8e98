"""Independent SQL statements of the reports, for DuckDB over the landed tables.

Each constant restates one report of `reports.py` over the cleaned sales
of `cleaning_sql.CLEAN_SALES_SQL`.
"""

from salesflow.operators.cleaning_sql import CLEAN_API_SALES_SQL, CLEAN_SALES_SQL

_C = f"({CLEAN_SALES_SQL}) AS c"


def _avg(total: str, n: str) -> str:
    return f"coalesce(CAST(try_cast(printf('%.2f', CAST({total} AS DOUBLE) / nullif({n}, 0)) AS DECIMAL(18,2)) AS DOUBLE), 0.0)"


def summary_statistics_sql(source: str) -> str:
    return f"""
SELECT count(*) AS total_transactions,
       CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS total_revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_qty,
       {_avg('coalesce(sum(revenue), 0)', 'count(*)')} AS avg_order_value,
       count(DISTINCT product_name) AS unique_products,
       count(DISTINCT customer_id) AS unique_customers
FROM {source}
"""


SUMMARY_STATISTICS_SQL = summary_statistics_sql(_C)

API_SUMMARY_STATISTICS_SQL = summary_statistics_sql(f"({CLEAN_API_SALES_SQL}) AS c")

SUMMARY_METRICS_SQL = f"""
WITH s AS ({SUMMARY_STATISTICS_SQL})
SELECT metric, value FROM (
  SELECT 1 AS k, 'Total Transactions' AS metric, CAST(total_transactions AS DOUBLE) AS value FROM s
  UNION ALL SELECT 2, 'Total Revenue ($)', total_revenue FROM s
  UNION ALL SELECT 3, 'Total Quantity Sold', CAST(total_qty AS DOUBLE) FROM s
  UNION ALL SELECT 4, 'Average Order Value ($)', avg_order_value FROM s
  UNION ALL SELECT 5, 'Unique Products', CAST(unique_products AS DOUBLE) FROM s
  UNION ALL SELECT 6, 'Unique Customers', CAST(unique_customers AS DOUBLE) FROM s
) AS t ORDER BY k
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, CAST(sum(revenue) AS DOUBLE) AS total_revenue FROM {_C}
GROUP BY category ORDER BY category
"""

REVENUE_BY_CITY_SQL = f"""
SELECT city, CAST(sum(revenue) AS DOUBLE) AS total_revenue FROM {_C}
GROUP BY city ORDER BY sum(revenue) DESC, city
"""

REVENUE_BY_STATE_SQL = f"""
SELECT state, CAST(sum(revenue) AS DOUBLE) AS total_revenue FROM {_C}
GROUP BY state ORDER BY sum(revenue) DESC, state
"""

PAYMENT_ANALYSIS_SQL = f"""
SELECT payment_method, count(*) AS transaction_count, CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       {_avg('sum(revenue)', 'count(*)')} AS avg_transaction_value
FROM {_C} GROUP BY payment_method ORDER BY payment_method
"""

ORDER_STATUS_ANALYSIS_SQL = f"""
SELECT order_status, CAST(sum(revenue) AS DOUBLE) AS total_revenue, count(*) AS transaction_count
FROM {_C} GROUP BY order_status ORDER BY sum(revenue) DESC, order_status
"""

MONTHLY_REVENUE_SQL = f"""
SELECT substr(date, 1, 7) AS year_month, CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       count(*) AS transaction_count
FROM {_C} GROUP BY 1 ORDER BY 1
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""
SELECT substr(date, 1, 7) AS year_month, category, CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       count(*) AS transaction_count
FROM {_C} GROUP BY 1, 2 ORDER BY 1, 2
"""

QUANTITY_BY_PRODUCT_SQL = f"""
SELECT product_name, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM {_C}
GROUP BY product_name ORDER BY sum(quantity) DESC, product_name
"""

COUNT_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS transaction_count FROM {_C} GROUP BY category ORDER BY category
"""

SALES_PROFILE_SQL = f"""
SELECT count(DISTINCT product_name) AS unique_products, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT city) AS unique_cities, count(DISTINCT category) AS unique_categories,
       CAST(max(revenue) AS DOUBLE) AS max_revenue
FROM {_C}
"""

PAYMENT_SHARE_SQL = f"""
WITH p AS ({PAYMENT_ANALYSIS_SQL})
SELECT payment_method,
       CAST(printf('%.1f', 100.0 * transaction_count / nullif(sum(transaction_count) OVER (), 0)) AS DOUBLE) AS transaction_pct,
       CAST(printf('%.1f', 100.0 * total_revenue / nullif(sum(total_revenue) OVER (), 0)) AS DOUBLE) AS revenue_pct
FROM p ORDER BY payment_method
"""

ORDER_STATUS_SHARE_SQL = f"""
WITH s AS ({ORDER_STATUS_ANALYSIS_SQL})
SELECT order_status,
       CAST(printf('%.1f', 100.0 * transaction_count / nullif(sum(transaction_count) OVER (), 0)) AS DOUBLE) AS transaction_pct
FROM s ORDER BY total_revenue DESC, order_status
"""

TOP_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_revenue DESC, product_name) AS rank, product_name, total_revenue
FROM (SELECT product_name, CAST(sum(revenue) AS DOUBLE) AS total_revenue FROM {_C} GROUP BY product_name) AS t
ORDER BY rank LIMIT 10
"""

TOP_CUSTOMERS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_spend DESC, customer_id) AS rank, customer_id, total_spend
FROM (SELECT customer_id, CAST(sum(revenue) AS DOUBLE) AS total_spend FROM {_C} GROUP BY customer_id) AS t
ORDER BY rank LIMIT 10
"""

TOP_STATES_SQL = f"SELECT * FROM ({REVENUE_BY_STATE_SQL}) AS t ORDER BY total_revenue DESC, state LIMIT 10"

TOP_CITIES_SQL = f"SELECT * FROM ({REVENUE_BY_CITY_SQL}) AS t ORDER BY total_revenue DESC, city LIMIT 10"

COMPLETED_VS_PENDING_SQL = f"""
SELECT 'completed' AS status_group,
       CAST(coalesce(sum(revenue) FILTER (WHERE order_status IN ('Delivered', 'Shipped')), 0) AS DOUBLE) AS total_revenue,
       count(*) FILTER (WHERE order_status IN ('Delivered', 'Shipped')) AS transaction_count
FROM {_C}
UNION ALL
SELECT 'pending',
       CAST(coalesce(sum(revenue) FILTER (WHERE order_status NOT IN ('Delivered', 'Shipped')), 0) AS DOUBLE),
       count(*) FILTER (WHERE order_status NOT IN ('Delivered', 'Shipped'))
FROM {_C}
"""

REPORT_ADDITIVITY_CHECK_SQL = f"""
WITH s AS (SELECT CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS total FROM {_C}),
b AS (
  SELECT 'revenue_by_category' AS breakdown, sum(total_revenue) AS t FROM ({REVENUE_BY_CATEGORY_SQL}) AS x
  UNION ALL SELECT 'revenue_by_city', sum(total_revenue) FROM ({REVENUE_BY_CITY_SQL}) AS x
  UNION ALL SELECT 'revenue_by_state', sum(total_revenue) FROM ({REVENUE_BY_STATE_SQL}) AS x
  UNION ALL SELECT 'payment_analysis', sum(total_revenue) FROM ({PAYMENT_ANALYSIS_SQL}) AS x
  UNION ALL SELECT 'order_status_analysis', sum(total_revenue) FROM ({ORDER_STATUS_ANALYSIS_SQL}) AS x
  UNION ALL SELECT 'monthly_revenue', sum(total_revenue) FROM ({MONTHLY_REVENUE_SQL}) AS x
)
SELECT breakdown, round(coalesce(t, 0), 2) AS breakdown_total, s.total AS summary_total,
       round(round(coalesce(t, 0), 2) - s.total, 2) AS difference
FROM b, s
"""

_SIZE = "SELECT '{name}' AS {label}, (SELECT count(*) FROM ({sql}) AS x) AS row_count, {i} AS k"

RUN_REPORTS_SQL = "SELECT report, row_count FROM (" + " UNION ALL ".join(
    _SIZE.format(name=n, label="report", sql=q, i=i) for i, (n, q) in enumerate([
        ("summary", SUMMARY_METRICS_SQL), ("by_category", REVENUE_BY_CATEGORY_SQL),
        ("top_products", TOP_PRODUCTS_SQL), ("top_customers", TOP_CUSTOMERS_SQL),
        ("by_city", REVENUE_BY_CITY_SQL), ("by_state", REVENUE_BY_STATE_SQL),
        ("payment", PAYMENT_ANALYSIS_SQL), ("order_status", ORDER_STATUS_ANALYSIS_SQL),
        ("monthly", MONTHLY_REVENUE_SQL), ("qty_by_product", QUANTITY_BY_PRODUCT_SQL),
    ])) + ") AS t ORDER BY k"

_TOP_STATES_15_SQL = f"SELECT * FROM ({REVENUE_BY_STATE_SQL}) AS t ORDER BY total_revenue DESC, state LIMIT 15"

DASHBOARD_PANELS_SQL = "SELECT panel, row_count FROM (" + " UNION ALL ".join(
    _SIZE.format(name=n, label="panel", sql=q, i=i) for i, (n, q) in enumerate([
        ("metrics", SUMMARY_METRICS_SQL), ("by_category", REVENUE_BY_CATEGORY_SQL),
        ("order_status", ORDER_STATUS_ANALYSIS_SQL), ("monthly", MONTHLY_REVENUE_SQL),
        ("payment_share", PAYMENT_SHARE_SQL), ("top_products", TOP_PRODUCTS_SQL),
        ("top_states", _TOP_STATES_15_SQL),
    ])) + ") AS t ORDER BY k"

REVENUE_BY_CUSTOMER_SEGMENT_SQL = f"""
WITH per_customer AS (
  SELECT customer_id, count(*) AS n, sum(revenue) AS rev FROM {_C} GROUP BY customer_id
)
SELECT CASE WHEN n = 1 THEN 'one-time' WHEN n <= 4 THEN 'repeat' ELSE 'frequent' END AS segment,
       count(*) AS customers, CAST(sum(n) AS BIGINT) AS transactions, CAST(sum(rev) AS DOUBLE) AS total_revenue
FROM per_customer GROUP BY 1
ORDER BY CASE segment WHEN 'one-time' THEN 0 WHEN 'repeat' THEN 1 ELSE 2 END
"""

PAYMENT_METHOD_TREND_SQL = f"""
WITH m AS (
  SELECT substr(date, 1, 7) AS year_month, payment_method, count(*) AS transaction_count, sum(revenue) AS rev
  FROM {_C} GROUP BY 1, 2
)
SELECT year_month, payment_method, transaction_count, CAST(rev AS DOUBLE) AS total_revenue,
       CAST(printf('%.1f', 100.0 * transaction_count / nullif(sum(transaction_count) OVER (PARTITION BY year_month), 0)) AS DOUBLE) AS transaction_pct,
       CAST(printf('%.1f', 100.0 * CAST(rev AS DOUBLE) / nullif(CAST(sum(rev) OVER (PARTITION BY year_month) AS DOUBLE), 0)) AS DOUBLE) AS revenue_pct
FROM m ORDER BY 1, 2
"""

# Files of the published reports, each with its statement, label column and numbers.
_PUBLISHED = [
    ("summary_statistics.csv", SUMMARY_METRICS_SQL, "metric", ["value"]),
    ("revenue_by_category.csv", REVENUE_BY_CATEGORY_SQL, "category", ["total_revenue"]),
    ("top_10_products.csv", TOP_PRODUCTS_SQL, "product_name", ["total_revenue"]),
    ("top_customers.csv", TOP_CUSTOMERS_SQL, "customer_id", ["total_spend"]),
    ("revenue_by_city.csv", REVENUE_BY_CITY_SQL, "city", ["total_revenue"]),
    ("revenue_by_state.csv", REVENUE_BY_STATE_SQL, "state", ["total_revenue"]),
    ("payment_method_analysis.csv", PAYMENT_ANALYSIS_SQL, "payment_method", ["transaction_count", "total_revenue", "avg_transaction_value"]),
    ("order_status_analysis.csv", ORDER_STATUS_ANALYSIS_SQL, "order_status", ["total_revenue", "transaction_count"]),
    ("monthly_revenue.csv", MONTHLY_REVENUE_SQL, "year_month", ["total_revenue", "transaction_count"]),
    ("quantity_by_product.csv", QUANTITY_BY_PRODUCT_SQL, "product_name", ["total_quantity"]),
]
PUBLISH_REPORT_FILES_SQL = " UNION ALL ".join(
    f"SELECT '{file}' AS file, position, label, '{n}' AS measure, CAST({n} AS DOUBLE) AS value "
    f"FROM (SELECT *, row_number() OVER () AS position, {label} AS label FROM ({sql}) AS r) AS t"
    for file, sql, label, numbers in _PUBLISHED for n in numbers)
