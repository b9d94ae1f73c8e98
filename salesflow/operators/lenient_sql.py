"""Independent SQL statements of the lenient policy, for DuckDB over the landed tables."""

from salesflow.operators.cleaning_sql import SALES_LINES_SQL, WS_CHARS_SQL, double_sql
from salesflow.operators.reports_sql import SUMMARY_STATISTICS_SQL
from salesflow.schema import SALES_COLUMNS

# DuckDB's CSV line reader is not exposed per row, so fields are taken apart
# with a pattern: a quoted run (doubled quotes inside) and what follows it, or
# any text up to the next comma.
_FIELDS = "regexp_extract_all(value, '(?:^|,)(\"(?:[^\"]|\"\")*(?:\"|$)[^,]*|[^,]*)', 1)"
_RUN = "regexp_extract(f, '^\"((?:[^\"]|\"\")*)', 1)"
_UNQUOTE = f"CASE WHEN starts_with(f, '\"') THEN replace({_RUN}, '\"\"', '\"') || f[len({_RUN}) + 3:] ELSE f END"
_RECORD_COLS = ",\n  ".join(
    f"coalesce(list_transform(fields, lambda f: {_UNQUOTE})[{i + 1}], '') AS {c}" for i, c in enumerate(SALES_COLUMNS)
)

SCAN_SALES_CSV_SQL = f"""
SELECT
  {_RECORD_COLS}
FROM (SELECT {_FIELDS} AS fields FROM ({SALES_LINES_SQL}) AS l WHERE length(value) > 0) AS t
"""


def _num(c: str) -> str:
    return double_sql(f"trim({c}, {WS_CHARS_SQL})")


LENIENT_SALES_SQL = f"""
WITH r AS ({SCAN_SALES_CSV_SQL}),
typed AS (
  SELECT *, {_num('quantity')} AS q, {_num('unit_price')} AS p,
         CASE WHEN discount = '' THEN 0.0::DOUBLE ELSE {_num('discount')} END AS d
  FROM r
)
SELECT {", ".join(SALES_COLUMNS)}, q * p * (1.0 - d) AS revenue
FROM typed
WHERE length(date) > 0 AND length(quantity) > 0 AND length(unit_price) > 0
  AND q IS NOT NULL AND NOT isnan(q) AND NOT isinf(q)
  AND p IS NOT NULL AND NOT isnan(p) AND NOT isinf(p)
  AND d IS NOT NULL AND NOT isnan(d) AND NOT isinf(d)
"""

LENIENT_SUMMARY_SQL = f"""
SELECT count(*) AS row_count, coalesce(CAST(printf('%.2f', sum(revenue)) AS DOUBLE), 0.0) AS total_revenue
FROM ({LENIENT_SALES_SQL}) AS t
"""

LENIENT_TOP_CATEGORIES_SQL = f"""
SELECT category, sum(revenue) AS total_revenue FROM ({LENIENT_SALES_SQL}) AS t
GROUP BY category ORDER BY total_revenue DESC, category LIMIT 5
"""

LENIENT_TOP_STATES_SQL = f"""
SELECT state, sum(revenue) AS total_revenue FROM ({LENIENT_SALES_SQL}) AS t
GROUP BY state ORDER BY total_revenue DESC, state LIMIT 5
"""

LENIENT_REPORT_SQL = f"""
SELECT 'summary' AS section, 1 AS rank, 'transactions' AS label, CAST(row_count AS DOUBLE) AS value
FROM ({LENIENT_SUMMARY_SQL}) AS s
UNION ALL SELECT 'summary', 2, 'revenue', total_revenue FROM ({LENIENT_SUMMARY_SQL}) AS s
UNION ALL SELECT 'category', row_number() OVER (ORDER BY total_revenue DESC, category), category,
  CAST(printf('%.2f', total_revenue) AS DOUBLE) FROM ({LENIENT_TOP_CATEGORIES_SQL}) AS c
UNION ALL SELECT 'state', row_number() OVER (ORDER BY total_revenue DESC, state), state,
  CAST(printf('%.2f', total_revenue) AS DOUBLE) FROM ({LENIENT_TOP_STATES_SQL}) AS c
"""

LENIENT_VS_STRICT_RECONCILIATION_SQL = f"""
SELECT l.row_count AS lenient_rows, s.total_transactions AS strict_rows,
       l.row_count - s.total_transactions AS row_difference,
       l.total_revenue AS lenient_revenue, s.total_revenue AS strict_revenue,
       round(l.total_revenue - s.total_revenue, 2) AS revenue_difference
FROM ({LENIENT_SUMMARY_SQL}) AS l, ({SUMMARY_STATISTICS_SQL}) AS s
"""
