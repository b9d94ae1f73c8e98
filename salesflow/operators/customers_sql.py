"""Independent SQL statements of the customer jobs and of records by origin, for DuckDB over the landed tables."""

from salesflow.operators.catalog_sql import NORMALIZE_CATALOG_SQL
from salesflow.operators.cleaning_sql import CLEAN_API_SALES_SQL, CLEAN_SALES_SQL, CLEANING_AUDIT_BY_FILE_SQL, PARSED_LINES_SQL, SALES_LINES_SQL, WS_CHARS_SQL
from salesflow.operators.reports_sql import PUBLISH_REPORT_FILES_SQL
from salesflow.schema import SALES_COLUMNS

_COLS = ", ".join(SALES_COLUMNS)
_DAY = ("CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}') AND date NOT LIKE '0000%' "
        "THEN try_cast(replace(date, '/', '-') AS DATE) END")
_SALES = f"(SELECT *, {_DAY} AS day FROM ({CLEAN_SALES_SQL}) AS t)"

CUSTOMER_FEATURES_SQL = f"""
WITH s AS {_SALES},
top AS (SELECT customer_id, category, row_number() OVER (PARTITION BY customer_id ORDER BY sum(revenue) DESC, category) AS place
        FROM s GROUP BY customer_id, category)
SELECT customer_id, count(*), count(*) FILTER (order_status IN ('Delivered', 'Shipped')), CAST(sum(quantity) AS BIGINT),
       CAST(sum(revenue) AS DOUBLE), count(DISTINCT product_name), any_value(top.category), avg(rating), min(day), max(day)
FROM s JOIN top USING (customer_id) WHERE place = 1 GROUP BY customer_id
"""

RETENTION_COHORTS_SQL = f"""
WITH s AS (SELECT customer_id, revenue, date_trunc('month', day) AS month FROM {_SALES} AS t WHERE day IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM s GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS size FROM c GROUP BY 1)
SELECT strftime(cohort, '%Y-%m'), date_diff('month', cohort, month) AS since, count(DISTINCT customer_id), size,
       count(DISTINCT customer_id) / size, CAST(sum(revenue) AS DOUBLE)
FROM s JOIN c USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, since, size
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, product_name AS p FROM ({CLEAN_SALES_SQL}) AS t),
n AS (SELECT p, count(*) AS n FROM b GROUP BY 1),
pairs AS (SELECT x.p AS a, y.p AS b, count(*) AS n_both FROM b AS x JOIN b AS y ON x.customer_id = y.customer_id AND x.p < y.p GROUP BY ALL)
SELECT a, b, n_both, na.n, nb.n, CAST(n_both * (SELECT count(DISTINCT customer_id) FROM b) AS DOUBLE) / (na.n * nb.n)
FROM pairs JOIN n AS na ON a = na.p JOIN n AS nb ON b = nb.p
WHERE CAST(n_both AS DOUBLE) / (SELECT count(DISTINCT customer_id) FROM b) >= 0.001
"""

CURRENT_TRANSACTIONS_SQL = f"""
WITH sent AS (SELECT {_COLS}, revenue, src_file, min((landed_at, line_no)) AS f FROM ({PARSED_LINES_SQL}) AS t WHERE is_valid GROUP BY ALL),
versions AS (SELECT {_COLS}, revenue, max((f[1], encode(src_file), f[2])) AS sent FROM sent GROUP BY ALL)
SELECT {_COLS}, revenue, sent[1] AS sent_at, count(*) OVER (PARTITION BY transaction_id) AS versions
FROM versions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY sent DESC) = 1
"""

FULFILMENT_RATES_SQL = f"""
WITH c AS ({CURRENT_TRANSACTIONS_SQL}),
v AS (UNPIVOT (SELECT order_status, product_name, category, city, state, payment_method FROM c)
      ON product_name, category, city, state, payment_method INTO NAME dimension VALUE value),
p AS (SELECT avg(CAST(order_status IN ('Cancelled', 'Returned') AS INT)) AS p FROM c),
n AS (SELECT dimension, value, count(*) AS t, count(*) FILTER (order_status = 'Cancelled') AS c,
             count(*) FILTER (order_status = 'Returned') AS r FROM v GROUP BY ALL)
SELECT dimension, value, t, c, r, (c + r) / t, CASE WHEN p > 0 AND p < 1 THEN (c + r - t * p) / sqrt(t * p * (1 - p)) END FROM n, p
"""

COMBINE_SALES_FEEDS_SQL = f"""
WITH f AS ({CLEAN_SALES_SQL}), a AS ({CLEAN_API_SALES_SQL}),
u AS (SELECT *, true AS in_files, false AS in_api FROM f UNION ALL SELECT *, false, true FROM a)
SELECT {_COLS}, any_value(revenue), bool_or(in_files), bool_or(in_api) FROM u GROUP BY {_COLS}
"""

# Without the file that has the most rejected lines.
WITHDRAW_FILES_SQL = f"""
SELECT DISTINCT {_COLS}, revenue FROM ({PARSED_LINES_SQL}) AS t
WHERE is_valid AND src_file <> (SELECT src_file FROM ({CLEANING_AUDIT_BY_FILE_SQL}) AS a ORDER BY dropped_rows DESC, src_file LIMIT 1)
"""

CATALOG_PRICE_HISTORY_SQL = f"""
WITH f AS (SELECT product_id, fetched_at, unit_price FROM ({NORMALIZE_CATALOG_SQL}) AS t WHERE product_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY product_id, fetched_at ORDER BY payload_id DESC, unit_price NULLS LAST) = 1),
r AS (SELECT *, lag(unit_price) OVER w AS before, row_number() OVER w AS n FROM f WINDOW w AS (PARTITION BY product_id ORDER BY fetched_at))
SELECT product_id, fetched_at, lead(fetched_at) OVER (PARTITION BY product_id ORDER BY fetched_at), unit_price, before
FROM r WHERE n = 1 OR unit_price IS DISTINCT FROM before
"""

COMPARE_SALES_WITH_CATALOG_SQL = f"""
WITH h(product_id, valid_from, valid_to, price, before) AS ({CATALOG_PRICE_HISTORY_SQL}),
s AS (SELECT *, {_DAY} AS day FROM ({CLEAN_API_SALES_SQL}) AS t)
SELECT {", ".join(f"s.{c}" for c in SALES_COLUMNS)}, price, unit_price - price FROM s LEFT JOIN h
ON s.product_id = h.product_id AND CAST(valid_from AS DATE) <= day AND (valid_to IS NULL OR CAST(valid_to AS DATE) > day)
"""

# Rejected lines with their corrections, in place of the landed lines; fields 5, 7, 11 and 12 are product name, quantity, city and state.
_REPAIRED_LINES_SQL = f"""
SELECT src_file, line_no, landed_at, line, array_to_string(list_concat(f[1:6],
  [CASE WHEN regexp_full_match(trim(f[7], {WS_CHARS_SQL}), '[0-9]+[.]0+') THEN split_part(trim(f[7], {WS_CHARS_SQL}), '.', 1) ELSE f[7] END],
  f[8:11], [CASE WHEN trim(f[12], {WS_CHARS_SQL}) = '' THEN coalesce(placed.state, '') ELSE f[12] END], f[13:]), ',') AS value
FROM (SELECT *, CASE WHEN len(p) > 14 THEN list_concat(p[1:4], [replace(array_to_string(p[5:len(p) - 9], ''), '"', '')], p[len(p) - 8:]) ELSE p END AS f
      FROM (SELECT *, string_split(rtrim(line, chr(13)), ',') AS p FROM ({PARSED_LINES_SQL}) AS t WHERE NOT is_valid) AS t WHERE len(p) >= 14) AS t
LEFT JOIN (SELECT city AS only_city, min(state) AS state FROM places GROUP BY city HAVING count(DISTINCT state) = 1) AS placed
ON only_city = trim(f[11], {WS_CHARS_SQL})
"""
REPAIR_REJECTED_LINES_SQL = f"""
SELECT {_COLS}, revenue FROM ({PARSED_LINES_SQL.replace(SALES_LINES_SQL, _REPAIRED_LINES_SQL)}) AS t WHERE is_valid
EXCEPT SELECT {_COLS}, revenue FROM ({CLEAN_SALES_SQL}) AS t
"""

# Report figures before files that landed in 2025 or later, and now.
_FIGURES_SQL = f"SELECT * FROM ({PUBLISH_REPORT_FILES_SQL}) AS t WHERE label <> 'Average Order Value ($)' AND measure <> 'avg_transaction_value'"
_FIGURES_THEN_SQL = _FIGURES_SQL.replace("FROM txn_lines", "FROM (SELECT * FROM txn_lines WHERE landed_at < TIMESTAMP '2025-01-01') AS l")
CHANGED_REPORT_FIGURES_SQL = f"""
SELECT file, label, measure, a.value, b.value FROM ({_FIGURES_THEN_SQL}) AS a FULL JOIN ({_FIGURES_SQL}) AS b USING (file, label, measure)
WHERE a.value IS DISTINCT FROM b.value
"""

# The year to September 2024 against the three months after it.
FORECAST_DEMAND_SQL = f"""
WITH s AS (SELECT product_name AS p, CAST(date_trunc('month', day) AS DATE) AS m, CAST(sum(quantity) AS DOUBLE) AS q
           FROM {_SALES} AS t WHERE day IS NOT NULL GROUP BY ALL),
known AS (SELECT p, coalesce(sum(q) FILTER (m >= DATE '2023-10-01' AND m < DATE '2024-10-01'), 0) AS y,
                 coalesce(sum(q * q) FILTER (m >= DATE '2023-10-01' AND m < DATE '2024-10-01'), 0) AS squares
          FROM s GROUP BY p HAVING min(m) < DATE '2024-10-01'),
w AS (SELECT avg(y) / 12 AS mean, var_pop(y / 12) AS between_products, avg(squares - y * y / 12) / 132 AS chance FROM known)
SELECT p, strftime(c.m, '%Y-%m'), greatest(0, mean + CASE WHEN between_products > 0 THEN greatest(0, 1 - chance / between_products) ELSE 1 END * (y / 12 - mean)),
       CAST(coalesce(q, 0) AS BIGINT)
FROM known CROSS JOIN w CROSS JOIN (VALUES (DATE '2024-10-01'), (DATE '2024-11-01'), (DATE '2024-12-01')) AS c(m) LEFT JOIN s USING (p, m)
"""
