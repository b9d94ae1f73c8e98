"""Strict cleaning of raw sales: parse, validate, deduplicate, add revenue.

A raw line is split at every comma (quotes are ordinary characters) and is
well formed only with exactly 14 fields. Each field is stripped and typed;
a record is valid when its text fields are present and its numbers are in
range. Valid records are deduplicated over the 14 typed values and gain
revenue rounded to cents.

Plan shape: the line is split once and every field typed once, inside a
generator that Catalyst cannot push filters through (otherwise each
validation rule would re-split the line). Deduplication is the only
shuffle; it aggregates map-side first, and because it groups on all 14
values a hot customer or product does not concentrate on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.numbers import money_sql, parse_double_sql, parse_long_sql
from salesflow.functions.text import col_sql, strip_sql
from salesflow.schema import (
    CLEANED_COLUMNS,
    COMPLETED_STATUSES,
    DEFAULT_HEADER,
    REQUIRED_COLUMNS,
    SALES_COLUMNS,
)
from salesflow.sources.lines import sales_lines, without_trailing_cr

_REVENUE = "_revenue"


# Revenue of a typed record: quantity × unit_price × (1 − discount) in doubles,
# in that order, rounded to cents.
REVENUE_SQL = money_sql("(`quantity` * `unit_price`) * (1.0D - `discount`)")


def revenue_of() -> Column:
    """Revenue of the typed `quantity`, `unit_price` and `discount` columns, as decimal(18,2)."""
    return F.expr(REVENUE_SQL)


def typed_records(df: DataFrame, text: dict[str, str], keep: Sequence[str]) -> DataFrame:
    """The 14 typed columns, well_formed and hidden revenue from 14 raw text fields.

    `text` maps each column to a SQL expression giving its raw text. Text is
    stripped of white space; quantity is a 64-bit integer; price, discount
    and rating are doubles read as Python reads them. A blank discount is
    0.0; a blank or unreadable rating is null. Stripping and typing are
    separate projections with a generator between them, so Catalyst cannot
    fold the stripping into every use of a field and each stripped field
    and typed number is computed once per row; the values are not masked
    here, so callers check well_formed.
    """
    kept = [col_sql(c) for c in keep]
    raw = df.selectExpr(*kept, "well_formed", *[f"{text[c]} AS {col_sql(c)}" for c in SALES_COLUMNS])
    stripped = _barrier(raw.selectExpr(*kept, "well_formed",
                                       *[f"{strip_sql(col_sql(c))} AS {col_sql(c)}" for c in SALES_COLUMNS]), keep)
    d = col_sql("discount")
    numbers = {
        "quantity": parse_long_sql(col_sql("quantity")),
        "unit_price": parse_double_sql(col_sql("unit_price")),
        "discount": f"CASE WHEN {d} = '' THEN 0.0D ELSE 0.0D + {parse_double_sql(d)} END",  # -0.0 becomes 0.0
        "rating": parse_double_sql(col_sql("rating")),
    }
    typed = stripped.selectExpr(*kept, "well_formed",
                                *[f"{numbers.get(c, col_sql(c))} AS {col_sql(c)}" for c in SALES_COLUMNS])
    return _barrier(typed.selectExpr("*", f"{REVENUE_SQL} AS {_REVENUE}"), keep)


def _parse(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split and type each line once; carries `keep` columns and hidden revenue.

    The split sits in a generator and the typed record is passed through a
    second one, so each line is split once and each field typed once, and
    the validation filter above cannot be pushed down into the parsing.
    """
    kept = [col_sql(c) for c in keep]
    split = lines.selectExpr(*kept, "explode(array(split(value, ',', -1))) AS _parts")
    split = split.selectExpr(*kept, "_parts", f"size(_parts) = {len(SALES_COLUMNS)} AS well_formed")
    text = {c: f"get(_parts, {i})" for i, c in enumerate(SALES_COLUMNS)}
    return typed_records(split, text, keep)


def _barrier(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Pass typed rows through a one-element generator that filters cannot cross."""
    fields = ", ".join(col_sql(c) for c in df.columns if c not in keep)
    return df.selectExpr(*[col_sql(c) for c in keep], f"inline(array(struct({fields})))")


def parse_sales(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split raw `value` lines into the 14 typed fields plus `well_formed`.

    One row per input line. Lines without exactly 14 comma-separated fields
    have well_formed false and all values null.
    """
    parsed = _parse(lines, keep)
    masked = [F.when(F.col("well_formed"), F.col(c)).alias(c) for c in SALES_COLUMNS]
    return parsed.select(*keep, "well_formed", *masked)


def is_valid(required: Sequence[str] = REQUIRED_COLUMNS, revenue_column: bool = False) -> Column:
    """The validation rule as a boolean column over parsed sales.

    Kept: well formed; every `required` text non-empty; quantity >= 1;
    unit_price finite and > 0; discount in [0, 1]; rating null or in [1, 5];
    revenue fits decimal(18,2). NaN fails every range test. Never null.
    """
    revenue_text = col_sql(_REVENUE) if revenue_column else f"({REVENUE_SQL})"
    rules = ["`well_formed`"]
    rules += [f"length({col_sql(c)}) > 0" for c in required]
    rules += [
        "`quantity` >= 1",
        "NOT isnan(`unit_price`) AND `unit_price` > 0 AND `unit_price` < double('Infinity')",
        "NOT isnan(`discount`) AND `discount` >= 0 AND `discount` <= 1",
        "(`rating` IS NULL OR (NOT isnan(`rating`) AND `rating` >= 1 AND `rating` <= 5))",
        f"{revenue_text} IS NOT NULL",
    ]
    return F.expr(f"coalesce({' AND '.join(rules)}, false)")


def _valid(parsed: DataFrame, required: Sequence[str]) -> DataFrame:
    return parsed.where(is_valid(required, _REVENUE in parsed.columns))


def validate_sales(parsed: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep parsed rows that pass the validation rule; repeated rows stay."""
    return _valid(parsed, required).select(*SALES_COLUMNS)


def dedup_sales(valid: DataFrame) -> DataFrame:
    """One row per distinct combination of the 14 typed values.

    Null equals null and doubles compare by value (0.10 is 0.1, -0.0 is 0.0);
    strings compare exactly. Rows sharing only a transaction_id all stay.
    """
    return valid.dropDuplicates(SALES_COLUMNS)


def with_revenue(valid: DataFrame) -> DataFrame:
    """Add `revenue` = quantity × unit_price × (1 − discount), rounded to cents."""
    return valid.withColumn("revenue", revenue_of())


def valid_with_revenue(parsed: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """The valid rows of already parsed sales with their revenue and the `keep` columns; repeated rows stay."""
    valid = _valid(parsed, required)
    if _REVENUE not in valid.columns:
        valid = valid.withColumn(_REVENUE, revenue_of())
    return valid.select(*keep, *SALES_COLUMNS, F.col(_REVENUE).alias("revenue"))


def clean_parsed(parsed: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Validate, deduplicate and add revenue to already parsed sales."""
    return valid_with_revenue(parsed, required).dropDuplicates(SALES_COLUMNS)


def valid_deliveries(txn_lines: DataFrame, header: str = DEFAULT_HEADER,
                     required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Every valid row as it was delivered: src_file, landed_at, line_no, the 14 typed values and revenue."""
    origin = ["src_file", "landed_at", "line_no"]
    lines = sales_lines(txn_lines, header, keep=True).select(*origin, "value")
    return valid_with_revenue(_parse(lines, keep=origin), required, origin)


def clean_sales(txn_lines: DataFrame, header: str = DEFAULT_HEADER,
                required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """The cleaned transaction table all reports share.

    Drops header lines, parses and validates each line, removes exact
    duplicates after typing and adds rounded revenue. Columns: the 14 sales
    fields and revenue decimal(18,2).
    """
    lines = sales_lines(txn_lines, header, keep=False)
    return clean_parsed(_parse(lines), required)


def valid_sales(txn_lines: DataFrame, header: str = DEFAULT_HEADER,
                required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """The rows of `clean_sales` before duplicates are removed."""
    return valid_with_revenue(_parse(sales_lines(txn_lines, header, keep=False)), required)


def clean_sales_lines(lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """clean_sales over a DataFrame of `value` lines that holds no header lines."""
    return clean_parsed(_parse(lines), required)


def clean_records(records: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Strict cleaning of records already split into the 14 text columns.

    A null field counts as blank. Fields are stripped and typed as raw lines
    are, then validated, deduplicated and given revenue.
    """
    return valid_records(records, required).dropDuplicates(SALES_COLUMNS)


def valid_records(records: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """The valid ones of records already split into the 14 text columns, with revenue; repeated rows stay."""
    text = {c: f"coalesce(CAST({col_sql(c)} AS STRING), '')" for c in SALES_COLUMNS}
    flagged = records.select("*", F.lit(True).alias("well_formed"))
    return valid_with_revenue(typed_records(flagged, text, ()), required)


def cleaning_audit(txn_lines: DataFrame, header: str = DEFAULT_HEADER,
                   required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Counts of one cleaning run, in one scan and one shuffle.

    raw_lines (non-header lines), valid_rows, dropped_rows (raw − valid,
    malformed lines included), duplicate_rows (valid − final) and final_rows.
    """
    parsed = _parse(sales_lines(txn_lines, header, keep=False))
    flagged = parsed.select(is_valid(required, True).alias("_valid"), *SALES_COLUMNS)
    # Only the number of rejected lines matters, so they share one group.
    flagged = flagged.select("_valid", *[F.when(F.col("_valid"), F.col(c)).alias(c) for c in SALES_COLUMNS])
    groups = flagged.groupBy("_valid", *SALES_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("raw_lines"),
        F.coalesce(F.sum(F.when(F.col("_valid"), F.col("_n"))), F.lit(0)).alias("valid_rows"),
        F.count_if(F.col("_valid")).alias("final_rows"),
    )
    return totals.select(
        F.col("raw_lines").cast("bigint"),
        F.col("valid_rows").cast("bigint"),
        (F.col("raw_lines") - F.col("valid_rows")).cast("bigint").alias("dropped_rows"),
        (F.col("valid_rows") - F.col("final_rows")).cast("bigint").alias("duplicate_rows"),
        F.col("final_rows").cast("bigint"),
    )


def cleaning_audit_by_file(txn_lines: DataFrame, header: str = DEFAULT_HEADER,
                           required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per landed file: deliveries, raw lines, valid rows and dropped lines.

    Header lines count toward no total but keep a header-only file in the
    output with zeros. Counts are summed per delivery first, so a very large
    file is pre-aggregated on every task before the per-file shuffle.
    """
    value = without_trailing_cr(F.col("line"))
    lines = txn_lines.select("src_file", "landed_at", value.alias("value"))
    lines = lines.withColumn("_is_line", F.col("value") != F.lit(header))
    parsed = _parse(lines, keep=["src_file", "landed_at", "_is_line"])
    flagged = parsed.select(
        "src_file", "landed_at", "_is_line",
        (F.col("_is_line") & is_valid(required, True)).alias("_valid"),
    )
    per_delivery = flagged.groupBy("src_file", "landed_at").agg(
        F.count_if("_is_line").alias("raw_lines"),
        F.count_if("_valid").alias("valid_rows"),
    )
    per_file = per_delivery.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("raw_lines").alias("raw_lines"),
        F.sum("valid_rows").alias("valid_rows"),
    )
    return per_file.select(
        "src_file",
        F.col("deliveries").cast("bigint"),
        F.col("raw_lines").cast("bigint"),
        F.col("valid_rows").cast("bigint"),
        (F.col("raw_lines") - F.col("valid_rows")).cast("bigint").alias("dropped_rows"),
    )


def quarantine_rejected_lines(txn_lines: DataFrame, header: str = DEFAULT_HEADER,
                              required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Every non-header line the strict cleaning drops, with its origin.

    reason is 'malformed' when the line does not split into 14 fields, else
    'invalid'. The line is returned unchanged; repeated rows repeat.
    """
    keep = ["src_file", "line_no", "landed_at", "line"]
    parsed = _parse(sales_lines(txn_lines, header, keep=True), keep=keep)
    rejected = parsed.where(~is_valid(required, True))
    reason = F.when(F.col("well_formed"), F.lit("invalid")).otherwise(F.lit("malformed"))
    return rejected.select(*keep, reason.alias("reason"))


def repair_rejected_lines(rejected: DataFrame, places: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Rejected lines with every correction that leaves no choice, typed anew: `valid` tells which are sales now.

    Takes the columns of `quarantine_rejected_lines` and keeps them beside the 14 typed
    values and revenue. Commas and double quotes that broke up a product name go; a quantity such as
    2.0 becomes whole; a blank state becomes the only one that `places` has for the city.
    """
    keep = ["src_file", "line_no", "landed_at", "line", "reason"]
    split = rejected.select(*keep, F.split(without_trailing_cr(F.col("line")), ",", -1).alias("parts"))
    name, after = SALES_COLUMNS.index("product_name"), len(SALES_COLUMNS) - SALES_COLUMNS.index("product_name") - 1
    text = {c: f"get(parts, {i})" if i < name else f"get(parts, size(parts) - {len(SALES_COLUMNS) - i})" for i, c in enumerate(SALES_COLUMNS)}
    text["product_name"] = (f"if(size(parts) > {len(SALES_COLUMNS)}, replace(array_join(slice(parts, {name + 1}, size(parts) - {name + after}), ''), '\"', ''), "
                            f"get(parts, {name}))")
    whole = split.where(f"size(parts) >= {len(SALES_COLUMNS)}").selectExpr(*keep, *(f"{text[c]} AS {c}" for c in SALES_COLUMNS))
    broken = split.where(f"size(parts) < {len(SALES_COLUMNS)}").selectExpr(*keep, *(f"'' AS {c}" for c in SALES_COLUMNS))
    only = places.groupBy(F.col("city").alias("_city")).agg(F.min("state").alias("_state"), F.max("state").alias("_last")).where("_state = _last")
    city = F.when(F.expr(f"{strip_sql('state')} = ''"), F.expr(strip_sql("city")))
    placed = whole.unionByName(broken).join(only, city == F.col("_city"), "left")
    fixed = {"quantity": f"regexp_replace({strip_sql('quantity')}, '^([0-9]+)[.]0+\\\\z', '$1')", "state": "coalesce(_state, state)"}
    typed = typed_records(placed.withColumn("well_formed", F.lit(True)), {c: fixed.get(c, c) for c in SALES_COLUMNS}, keep)
    return typed.select(*keep, *SALES_COLUMNS, F.col(_REVENUE).alias("revenue"), is_valid(required, True).alias("valid"))


def duplicate_groups(valid: DataFrame) -> DataFrame:
    """Valid records occurring more than once, with their number of copies."""
    return (valid.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(*SALES_COLUMNS, F.col("copies").cast("bigint")))


def transaction_id_conflicts(cleaned: DataFrame) -> DataFrame:
    """Transaction ids held by two or more distinct cleaned records."""
    return (cleaned.groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("revenue").alias("total_revenue"))
            .where(F.col("row_count") >= 2)
            .select("transaction_id", F.col("row_count").cast("bigint"),
                    F.col("total_revenue").cast("double")))


def filter_completed_sales(cleaned: DataFrame, statuses: Sequence[str] = COMPLETED_STATUSES) -> DataFrame:
    """Rows whose order_status is exactly one of `statuses` (case matters)."""
    return cleaned.where(F.col("order_status").isin(list(statuses)))


def filter_pending_sales(cleaned: DataFrame, statuses: Sequence[str] = COMPLETED_STATUSES) -> DataFrame:
    """Rows whose order_status is none of `statuses`; with the completed rows, all rows."""
    return cleaned.where(~F.coalesce(F.col("order_status").isin(list(statuses)), F.lit(False)))


def peek_cleaned_rows(cleaned: DataFrame, n: int = 3) -> DataFrame:
    """Up to n arbitrary cleaned rows, for a quick look."""
    return cleaned.select(*CLEANED_COLUMNS).limit(n)


# Dates of this form are read as calendar dates for lateness; others have no lag.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def first_landings(txn_lines: DataFrame, header: str = DEFAULT_HEADER, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Each distinct valid record with its revenue and the first time any copy of it landed."""
    lines = sales_lines(txn_lines, header, keep=True).select("landed_at", "value")
    parsed = _parse(lines, keep=["landed_at"])
    return (parsed.where(is_valid(required, True))
            .groupBy(*SALES_COLUMNS).agg(F.min("landed_at").alias("first_landed"), F.first(_REVENUE).alias("revenue")))


def late_arrivals(txn_lines: DataFrame, late_days: int = 30, header: str = DEFAULT_HEADER,
                  required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """How late cleaned records landed, per sales month.

    Each distinct valid record (as clean_sales keeps it) counts once, at the
    first time any copy of it landed. lag_days is the days from the record's
    date (when written YYYY-MM-DD and a real date) to that landing. Per
    year_month: records, records landing more than `late_days` after their
    date, and the largest lag. The first landing is found in the same
    shuffle that removes duplicates.
    """
    first = first_landings(txn_lines, header, required)
    day = F.when(F.col("date").rlike(ISO_DATE_PATTERN), F.try_to_timestamp(F.col("date"), F.lit("yyyy-MM-dd")))
    lag = F.datediff(F.to_date("first_landed"), F.to_date(day))
    per_record = first.select(F.substring("date", 1, 7).alias("year_month"), lag.alias("lag_days"))
    agg = per_record.groupBy("year_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(F.col("lag_days") > late_days).cast("bigint").alias("late_records"),
        F.max("lag_days").cast("bigint").alias("max_lag_days"),
    )
    return agg.orderBy("year_month")


def revenue_by_landing_month(txn_lines: DataFrame, header: str = DEFAULT_HEADER,
                             required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Records and revenue that each landing month added to the cleaned table.

    A record counts in the month its first copy landed, so the months add up
    to the cleaned table's totals and a re-delivered file adds nothing.
    """
    first = first_landings(txn_lines, header, required)
    agg = first.groupBy(F.date_format("first_landed", "yyyy-MM").alias("landing_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.sum("revenue").cast("double").alias("total_revenue"),
    )
    return agg.orderBy("landing_month")


# Rules a rejected line can fail, in the order they are checked.
REJECTION_RULES = ["malformed", "missing_field", "quantity", "unit_price", "discount", "rating", "revenue"]


def rejected_lines_by_reason(txn_lines: DataFrame, header: str = DEFAULT_HEADER,
                             required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Rejected raw lines per landed file and first failed rule, to trace bad deliveries.

    The rules are checked in REJECTION_RULES order and a line is counted
    under the first it fails; summed over rules and files the counts equal
    cleaning_audit's dropped_rows. Counts combine map-side per file.
    """
    parsed = _parse(sales_lines(txn_lines, header, keep=True).select("src_file", "value"), keep=["src_file"])
    missing = " OR ".join(f"length({col_sql(c)}) = 0" for c in required)
    reason = F.expr(
        "CASE WHEN NOT `well_formed` THEN 'malformed' "
        f"WHEN {missing} THEN 'missing_field' "
        "WHEN NOT coalesce(`quantity` >= 1, false) THEN 'quantity' "
        "WHEN NOT coalesce(NOT isnan(`unit_price`) AND `unit_price` > 0 AND `unit_price` < double('Infinity'), false) "
        "THEN 'unit_price' "
        "WHEN NOT coalesce(NOT isnan(`discount`) AND `discount` >= 0 AND `discount` <= 1, false) THEN 'discount' "
        "WHEN NOT (`rating` IS NULL OR (NOT isnan(`rating`) AND `rating` >= 1 AND `rating` <= 5)) THEN 'rating' "
        f"ELSE 'revenue' END"
    )
    rejected = parsed.where(~is_valid(required, True)).select("src_file", reason.alias("reason"))
    counts = rejected.groupBy("src_file", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    return counts.orderBy("src_file", "reason")
