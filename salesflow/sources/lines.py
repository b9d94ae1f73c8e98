"""Raw sales lines.

`txn_lines` holds one row per physical line of a landed sales file
(src_file, line_no, line, landed_at). A re-delivered file appears again
with a later landed_at, and every row counts each time it is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.schema import DEFAULT_HEADER

LINE_SOURCE_COLUMNS = ["src_file", "line_no", "landed_at", "line"]


def without_trailing_cr(line: F.Column) -> F.Column:
    """The line without one trailing carriage return."""
    return F.when(F.endswith(line, F.lit("\r")), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def sales_lines(txn_lines: DataFrame, header: str = DEFAULT_HEADER, keep: bool = True) -> DataFrame:
    """Lines of landed sales files with every header line removed.

    Returns `value` (the line text without a trailing carriage return), plus
    src_file, line_no, landed_at and the untouched `line` when `keep`. A line
    equal to `header` is dropped wherever it occurs; the comparison is exact.
    Empty lines and repeated rows are kept.
    """
    value = without_trailing_cr(F.col("line"))
    cols = [c for c in LINE_SOURCE_COLUMNS if keep and c in txn_lines.columns]
    return txn_lines.select(*cols, value.alias("value")).where(F.col("value") != F.lit(header))


def scan_sales_lines(txn_lines: DataFrame, header: str = DEFAULT_HEADER) -> DataFrame:
    """One `value` row per non-header line, as the strict cleaning reads them."""
    return sales_lines(txn_lines, header, keep=False)
