"""Independent SQL statements of the strict cleaning, for DuckDB over the landed tables.

They restate what the Spark operators in `cleaning.py` compute, in plain
SQL over a view named `txn_lines`, and serve as test oracles.
"""

from salesflow.functions.text import WHITESPACE
from salesflow.schema import DEFAULT_HEADER, SALES_COLUMNS

WS_CHARS_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_INT = r"[+-]?[0-9](_?[0-9])*"
_DEC = r"[+-]?([0-9](_?[0-9])*(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?"
_SPECIAL = r"(?i)[+-]?(nan|inf|infinity)"


def double_sql(t: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({t}, '{_DEC}') THEN try_cast(replace({t}, '_', '') AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '{_SPECIAL}') THEN CASE WHEN contains(lower({t}), 'nan') THEN 'nan'::DOUBLE "
        f"WHEN starts_with({t}, '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END"
    )


def _long(t: str) -> str:
    return f"CASE WHEN regexp_full_match({t}, '{_INT}') THEN try_cast(replace({t}, '_', '') AS BIGINT) END"


_STRIPPED = ",\n    ".join(f"trim(p[{i + 1}], {WS_CHARS_SQL}) AS {c}_t" for i, c in enumerate(SALES_COLUMNS))
_STRINGS = [c for c in SALES_COLUMNS if c not in ("quantity", "unit_price", "discount", "rating")]
_TYPED = ",\n    ".join(
    [f"CASE WHEN well_formed THEN {c}_t END AS {c}" for c in _STRINGS]
    + [
        f"CASE WHEN well_formed THEN {_long('quantity_t')} END AS quantity",
        f"CASE WHEN well_formed THEN {double_sql('unit_price_t')} END AS unit_price",
        f"CASE WHEN well_formed THEN CASE WHEN discount_t = '' THEN 0.0::DOUBLE ELSE {double_sql('discount_t')} END END AS discount",
        f"CASE WHEN well_formed THEN {double_sql('rating_t')} END AS rating",
    ]
)
_REQUIRED = " AND ".join(f"length({c}) > 0" for c in _STRINGS)
_COLS = ", ".join(SALES_COLUMNS)

# Non-header lines of txn_lines with one trailing carriage return removed,
# carrying their origin.
SALES_LINES_SQL = f"""
SELECT src_file, line_no, landed_at, line,
       CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS value
FROM txn_lines
WHERE (CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END) <> '{DEFAULT_HEADER}'
"""

SCAN_SALES_LINES_SQL = f"SELECT value FROM ({SALES_LINES_SQL}) AS l"

# Every non-header line split and typed, with the validity flag and revenue.
PARSED_LINES_SQL = f"""
WITH split AS (
  SELECT src_file, line_no, landed_at, line, string_split(value, ',') AS p,
         len(string_split(value, ',')) = 14 AS well_formed
  FROM ({SALES_LINES_SQL}) AS l
), stripped AS (
  SELECT src_file, line_no, landed_at, line, well_formed,
    {_STRIPPED}
  FROM split
), typed AS (
  SELECT src_file, line_no, landed_at, line, well_formed,
    {_TYPED}
  FROM stripped
), priced AS (
  SELECT *, try_cast(printf('%.2f', (quantity * unit_price) * (1.0 - discount)) AS DECIMAL(18,2)) AS revenue
  FROM typed
)
SELECT *, coalesce(well_formed AND {_REQUIRED}
    AND quantity >= 1
    AND NOT isnan(unit_price) AND unit_price > 0 AND NOT isinf(unit_price)
    AND NOT isnan(discount) AND discount >= 0 AND discount <= 1
    AND (rating IS NULL OR (NOT isnan(rating) AND rating >= 1 AND rating <= 5))
    AND revenue IS NOT NULL, false) AS is_valid
FROM priced
"""

PARSE_SALES_SQL = f"SELECT well_formed, {_COLS} FROM ({PARSED_LINES_SQL}) AS t"

VALIDATE_SALES_SQL = f"SELECT {_COLS} FROM ({PARSED_LINES_SQL}) AS t WHERE is_valid"

WITH_REVENUE_SQL = f"SELECT {_COLS}, revenue FROM ({PARSED_LINES_SQL}) AS t WHERE is_valid"

DEDUP_SALES_SQL = f"SELECT DISTINCT {_COLS} FROM ({VALIDATE_SALES_SQL}) AS t"

CLEAN_SALES_SQL = f"SELECT DISTINCT {_COLS}, revenue FROM ({PARSED_LINES_SQL}) AS t WHERE is_valid"

CLEANING_AUDIT_SQL = f"""
SELECT raw_lines, valid_rows, raw_lines - valid_rows AS dropped_rows,
       valid_rows - final_rows AS duplicate_rows, final_rows
FROM (
  SELECT (SELECT count(*) FROM ({PARSED_LINES_SQL}) AS a) AS raw_lines,
         (SELECT count(*) FROM ({VALIDATE_SALES_SQL}) AS b) AS valid_rows,
         (SELECT count(*) FROM ({CLEAN_SALES_SQL}) AS c) AS final_rows
) AS t
"""

QUARANTINE_REJECTED_LINES_SQL = f"""
SELECT src_file, line_no, landed_at, line,
       CASE WHEN well_formed THEN 'invalid' ELSE 'malformed' END AS reason
FROM ({PARSED_LINES_SQL}) AS t WHERE NOT is_valid
"""

DUPLICATE_GROUPS_SQL = f"""
SELECT {_COLS}, count(*) AS copies FROM ({VALIDATE_SALES_SQL}) AS t
GROUP BY ALL HAVING count(*) >= 2
"""

CLEANING_AUDIT_BY_FILE_SQL = f"""
WITH files AS (
  SELECT src_file, count(DISTINCT landed_at) AS deliveries FROM txn_lines GROUP BY src_file
), counted AS (
  SELECT src_file, count(*) AS raw_lines, count(*) FILTER (WHERE is_valid) AS valid_rows
  FROM ({PARSED_LINES_SQL}) AS t GROUP BY src_file
)
SELECT f.src_file, f.deliveries, coalesce(c.raw_lines, 0) AS raw_lines,
       coalesce(c.valid_rows, 0) AS valid_rows,
       coalesce(c.raw_lines, 0) - coalesce(c.valid_rows, 0) AS dropped_rows
FROM files AS f LEFT JOIN counted AS c USING (src_file)
"""

TRANSACTION_ID_CONFLICTS_SQL = f"""
SELECT transaction_id, count(*) AS row_count, CAST(sum(revenue) AS DOUBLE) AS total_revenue
FROM ({CLEAN_SALES_SQL}) AS t GROUP BY transaction_id HAVING count(*) >= 2
"""

FILTER_COMPLETED_SALES_SQL = f"SELECT * FROM ({CLEAN_SALES_SQL}) AS t WHERE order_status IN ('Delivered', 'Shipped')"

FILTER_PENDING_SALES_SQL = f"SELECT * FROM ({CLEAN_SALES_SQL}) AS t WHERE order_status NOT IN ('Delivered', 'Shipped')"


def clean_records_sql(source: str) -> str:
    """Strict cleaning of a view `source` that already holds the 14 text columns."""
    stripped = ",\n    ".join(f"trim(coalesce(CAST({c} AS VARCHAR), ''), {WS_CHARS_SQL}) AS {c}_t" for c in SALES_COLUMNS)
    return f"""
WITH stripped AS (
  SELECT true AS well_formed, {stripped} FROM {source}
), typed AS (
  SELECT well_formed, {_TYPED} FROM stripped
), priced AS (
  SELECT *, try_cast(printf('%.2f', (quantity * unit_price) * (1.0 - discount)) AS DECIMAL(18,2)) AS revenue
  FROM typed
)
SELECT DISTINCT {_COLS}, revenue FROM priced
WHERE coalesce({_REQUIRED}
    AND quantity >= 1
    AND NOT isnan(unit_price) AND unit_price > 0 AND NOT isinf(unit_price)
    AND NOT isnan(discount) AND discount >= 0 AND discount <= 1
    AND (rating IS NULL OR (NOT isnan(rating) AND rating >= 1 AND rating <= 5))
    AND revenue IS NOT NULL, false)
"""


CLEAN_API_SALES_SQL = clean_records_sql("api_txn_rows")


def _csv_field_sql(c: str) -> str:
    f = f"coalesce(CAST({c} AS VARCHAR), '')"
    return (f"CASE WHEN regexp_matches({f}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({f}, '\"', '\"\"') || '\"' ELSE {f} END")


# The API feed's records as raw CSV lines, as they are written out.
WRITE_RAW_CSV_SQL = (
    "SELECT " + " || ',' || ".join(_csv_field_sql(c) for c in SALES_COLUMNS) + " AS line FROM api_txn_rows"
)

LATE_ARRIVALS_SQL = f"""
WITH first AS (
  SELECT {_COLS}, min(landed_at) AS first_landed FROM ({PARSED_LINES_SQL}) AS t WHERE is_valid GROUP BY ALL
), lagged AS (
  SELECT substr(date, 1, 7) AS year_month,
         CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN date_diff('day', CAST(try_strptime(date, '%Y-%m-%d') AS DATE), CAST(first_landed AS DATE)) END
           AS lag_days
  FROM first
)
SELECT year_month, count(*) AS records, count(*) FILTER (WHERE lag_days > 30) AS late_records,
       max(lag_days) AS max_lag_days
FROM lagged GROUP BY year_month ORDER BY year_month
"""

REVENUE_BY_LANDING_MONTH_SQL = f"""
WITH first AS (
  SELECT {_COLS}, min(landed_at) AS first_landed, any_value(revenue) AS revenue
  FROM ({PARSED_LINES_SQL}) AS t WHERE is_valid GROUP BY ALL
)
SELECT strftime(first_landed, '%Y-%m') AS landing_month, count(*) AS records,
       CAST(sum(revenue) AS DOUBLE) AS total_revenue
FROM first GROUP BY 1 ORDER BY 1
"""

REJECTED_LINES_BY_REASON_SQL = f"""
SELECT src_file,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN {" OR ".join(f"length({c}) = 0" for c in _STRINGS)} THEN 'missing_field'
            WHEN NOT coalesce(quantity >= 1, false) THEN 'quantity'
            WHEN NOT coalesce(NOT isnan(unit_price) AND unit_price > 0 AND NOT isinf(unit_price), false) THEN 'unit_price'
            WHEN NOT coalesce(NOT isnan(discount) AND discount >= 0 AND discount <= 1, false) THEN 'discount'
            WHEN NOT (rating IS NULL OR (NOT isnan(rating) AND rating >= 1 AND rating <= 5)) THEN 'rating'
            ELSE 'revenue' END AS reason,
       count(*) AS lines
FROM ({PARSED_LINES_SQL}) AS t WHERE NOT is_valid
GROUP BY 1, 2 ORDER BY 1, 2
"""
