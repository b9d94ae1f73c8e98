"""The lenient cleaning policy and its revenue report.

The raw file is read as quote-aware CSV, so a quoted name holding a comma
stays one field. A record is kept when its date, quantity and price are
present and the numbers read as finite values; duplicates, negatives and
out-of-range discounts stay, and revenue is not rounded per row. This gives
a quick, forgiving revenue figure next to the strict cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.numbers import parse_double_sql, round_half_even
from salesflow.functions.text import col_sql, strip_sql
from salesflow.schema import SALES_COLUMNS

# A field with the comma before it: text up to the next comma, behind a quoted run if it begins with one. A doubled quote
# ends no run, and an open one goes to the line's end.
_RUN = r'(?:[^"]++|"")*+'
_FIELD = f',((?:"{_RUN}(?:"|$))?+[^,]*+)'


def _unquoted(field: F.Column) -> F.Column:
    """A field without the quotes around its quoted run; text behind the run stays as it is."""
    run = F.regexp_extract(field, f'^"({_RUN})', 1)
    whole = F.concat(F.replace(run, F.lit('""'), F.lit('"')), F.substring(field, F.length(run) + 3, F.length(field)))
    return F.when(F.startswith(field, F.lit('"')), whole).otherwise(field)


def scan_sales_csv(lines: DataFrame) -> DataFrame:
    """Each non-empty `value` line as one CSV record of 14 header-named strings.

    Missing fields are empty strings and fields beyond 14 are ignored;
    no value is null.
    """
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), "value"), F.lit(_FIELD)), _unquoted)
    fields = F.when(F.contains("value", F.lit('"')), quoted).otherwise(F.split("value", ","))
    # As the element of a list, so that each line is taken apart once.
    parsed = lines.where(F.length("value") > 0).select(F.explode(F.array(fields)).alias("f"))
    return parsed.select(*[F.coalesce(F.get("f", F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(SALES_COLUMNS)])


def _finite(x: F.Column) -> F.Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def lenient_sales(records: DataFrame) -> DataFrame:
    """Records with date, quantity and price present and finite numbers, with unrounded revenue.

    A blank discount counts as 0; a non-blank one must read as a finite number.
    """
    q = F.expr(parse_double_sql(strip_sql(col_sql("quantity"))))
    p = F.expr(parse_double_sql(strip_sql(col_sql("unit_price"))))
    d = F.expr(f"CASE WHEN discount = '' THEN 0.0D ELSE {parse_double_sql(strip_sql(col_sql('discount')))} END")
    typed = records.select(*SALES_COLUMNS, q.alias("_q"), p.alias("_p"), d.alias("_d"))
    typed = typed.select(F.inline(F.array(F.struct(*typed.columns))))
    keep = (
        (F.length("date") > 0) & (F.length("quantity") > 0) & (F.length("unit_price") > 0)
        & _finite(F.col("_q")) & _finite(F.col("_p")) & _finite(F.col("_d"))
    )
    revenue = F.col("_q") * F.col("_p") * (F.lit(1.0) - F.col("_d"))
    return typed.where(keep).select(*SALES_COLUMNS, revenue.alias("revenue"))


def lenient_summary(lenient: DataFrame) -> DataFrame:
    """Record count and total revenue, rounded once to cents."""
    agg = lenient.agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("rev"))
    return agg.select(
        F.col("n").cast("bigint").alias("row_count"),
        F.coalesce(round_half_even("rev", 2), F.lit(0.0)).alias("total_revenue"),
    )


def _top5(lenient: DataFrame, key: str) -> DataFrame:
    totals = lenient.groupBy(key).agg(F.sum("revenue").alias("total_revenue"))
    return totals.orderBy(F.desc("total_revenue"), key).limit(5)


def lenient_top_categories(lenient: DataFrame) -> DataFrame:
    """The five categories (as read, blank included) with the most revenue."""
    return _top5(lenient, "category")


def lenient_top_states(lenient: DataFrame) -> DataFrame:
    """The five states (as read, blank included) with the most revenue."""
    return _top5(lenient, "state")


def lenient_report(lenient: DataFrame) -> DataFrame:
    """The lenient report as ranked (section, rank, label, value) rows.

    'summary' holds the record count and the total revenue; 'category' and
    'state' hold the top five groups with revenue rounded to cents.
    """
    sets = lenient.groupingSets([[], ["category"], ["state"]], "category", "state").agg(
        F.grouping_id().alias("level"), F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue"))
    totals = sets.select("level", F.coalesce("category", "state").alias("label"), "n", "revenue")
    # Without records there is no total row to report zeros in.
    zeros = lenient.sparkSession.range(1).selectExpr("3L AS level", "CAST(NULL AS STRING) AS label", "0L AS n", "0.0D AS revenue")
    totals = totals.union(zeros).groupBy("level", "label").agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
    order = Window.partitionBy("level").orderBy(F.desc("revenue"), "label")
    top = totals.withColumn("rank", F.row_number().over(order).cast("bigint")).where("rank <= 5")
    return top.withColumn("value", round_half_even("revenue", 2)).selectExpr("""inline(
        CASE level
        WHEN 3 THEN array(named_struct('section', 'summary', 'rank', 1L, 'label', 'transactions', 'value', CAST(n AS DOUBLE)),
                          named_struct('section', 'summary', 'rank', 2L, 'label', 'revenue', 'value', value))
        ELSE array(named_struct('section', if(level = 1, 'category', 'state'), 'rank', rank, 'label', label, 'value', value))
        END)""")


def lenient_vs_strict_reconciliation(lenient: DataFrame, strict_summary: DataFrame) -> DataFrame:
    """Rows and revenue under both policies and their differences, one row.

    Both one-row summaries are stacked and folded with max(), which needs no join.
    """
    lenient_part = lenient_summary(lenient).select(
        F.col("row_count").alias("lr"), F.col("total_revenue").alias("lv"),
        F.lit(None).cast("bigint").alias("sr"), F.lit(None).cast("double").alias("sv"))
    strict_part = strict_summary.select(
        F.lit(None).cast("bigint").alias("lr"), F.lit(None).cast("double").alias("lv"),
        F.col("total_transactions").alias("sr"), F.col("total_revenue").alias("sv"))
    both = lenient_part.unionByName(strict_part).agg(
        F.max("lr").alias("lr"), F.max("lv").alias("lv"), F.max("sr").alias("sr"), F.max("sv").alias("sv"))
    return both.select(
        F.col("lr").alias("lenient_rows"), F.col("sr").alias("strict_rows"),
        (F.col("lr") - F.col("sr")).alias("row_difference"),
        F.col("lv").alias("lenient_revenue"), F.col("sv").alias("strict_revenue"),
        round_half_even("lv - sv", 2).alias("revenue_difference"),
    )
