"""Independent SQL statements of catalogue ingestion, for DuckDB over the landed tables."""

from salesflow.operators.cleaning_sql import WS_CHARS_SQL, double_sql

_ITEMS = """
WITH p AS (
  SELECT payload_id, any_value(fetched_at) AS fetched_at, any_value(body) AS body
  FROM catalog_payloads GROUP BY payload_id
), v AS (
  SELECT payload_id, fetched_at, body FROM p
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.products') = 'ARRAY'
), e AS (
  SELECT payload_id, fetched_at, unnest(CAST(json_extract(body, '$.products') AS JSON[])) AS item FROM v
)
"""

SCAN_PRODUCT_CATALOG_SQL = _ITEMS + """
SELECT payload_id, fetched_at,
       try_cast(json_extract_string(item, '$.id') AS BIGINT) AS id,
       json_extract_string(item, '$.title') AS title,
       json_extract_string(item, '$.category') AS category,
       try_cast(json_extract_string(item, '$.price') AS DOUBLE) AS price,
       try_cast(json_extract_string(item, '$.rating') AS DOUBLE) AS rating
FROM e
"""

_TITLE = (
    "CASE WHEN category IS NOT NULL THEN array_to_string(list_transform("
    "regexp_extract_all(category, '(\\pL+|\\PL+)'), lambda x: upper(x[1]) || lower(x[2:])), '') END"
)

NORMALIZE_CATALOG_SQL = f"""
SELECT payload_id, fetched_at,
       CASE WHEN id IS NOT NULL THEN printf('P%04d', id) END AS product_id,
       replace(title, ',', '') AS product_name,
       {_TITLE} AS category,
       CAST(printf('%.2f', price) AS DOUBLE) AS unit_price,
       rating
FROM ({SCAN_PRODUCT_CATALOG_SQL}) AS s
"""

INGEST_CATALOG_SQL = NORMALIZE_CATALOG_SQL

LATEST_CATALOG_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, unit_price, rating, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY fetched_at DESC, payload_id DESC,
         unit_price ASC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST,
         rating ASC NULLS LAST) AS k
  FROM ({NORMALIZE_CATALOG_SQL}) AS n WHERE product_id IS NOT NULL
) AS t WHERE k = 1
"""

_PRICE = double_sql(f"trim(coalesce(unit_price, ''), {WS_CHARS_SQL})")

API_PRICE_CHECK_SQL = f"""
WITH s AS (
  SELECT product_id, abs({_PRICE}) AS abs_price FROM api_txn_rows
), c AS (
  SELECT DISTINCT product_id, CAST(printf('%.2f', unit_price) AS DOUBLE) AS cents
  FROM ({NORMALIZE_CATALOG_SQL}) AS n WHERE unit_price IS NOT NULL AND product_id IS NOT NULL
)
SELECT product_id, abs_price, count(*) AS row_count FROM s
WHERE abs_price IS NOT NULL AND NOT isnan(abs_price) AND NOT isinf(abs_price)
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.product_id = s.product_id
                  AND c.cents = CAST(printf('%.2f', s.abs_price) AS DOUBLE))
GROUP BY product_id, abs_price
"""
