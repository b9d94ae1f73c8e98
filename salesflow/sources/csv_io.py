"""Outputs: the cleaned table, finished reports, raw sales lines and Parquet tables.

Writers produce standard CSV with a header: nulls as empty fields, text
holding commas, quotes or line breaks quoted with doubled quotes, nothing
trimmed, money as plain decimal text. Any CSV reader finds the output at its
path, a folder of part files written by the executors; a rerun replaces it as
a whole (see `outputs`). Parquet tables are kept as versions (see `versions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.schema import CLEANED_COLUMNS, CLEANED_SCHEMA, DEFAULT_HEADER, SALES_COLUMNS, SALES_TEXT_SCHEMA
from salesflow.sources.outputs import replace_output
from salesflow.sources.tables import path_exists
from salesflow.sources.versions import latest_version, new_version

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On reading, an unquoted empty field is null and a quoted one ("") is the
# empty string. Spark maps both to null when nullValue is the empty string,
# so nullValue is set to a character that never occurs in a field.
READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write `df` as CSV with a header at `path`, replacing earlier output."""
    out = df.coalesce(1) if single_file else df
    replace_output(df.sparkSession, path, out.write.options(**WRITE_OPTIONS).csv)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by `write_csv`; empty when there is none."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def write_cleaned_csv(cleaned: DataFrame, path: str) -> None:
    """Write the 15 cleaned columns as CSV with a header, replacing earlier output."""
    write_csv(cleaned.select(*CLEANED_COLUMNS), path)


def read_cleaned_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned table written by `write_cleaned_csv`."""
    return read_csv(spark, path, CLEANED_SCHEMA)


def write_report_csv(report: DataFrame, root: str, name: str) -> None:
    """Write a finished report under `root/name`, keeping its row order.

    Reports are aggregates, small by construction, so each is written as a
    single file; a sorted report is merged in partition order, which keeps
    its order.
    """
    write_csv(report, f"{root.rstrip('/')}/{name}", single_file=True)


def read_report_csv(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Read a report back by name; a report never written reads as empty with its columns."""
    return read_csv(spark, f"{root.rstrip('/')}/{name}", schema)


def _csv_field(col: F.Column) -> F.Column:
    """One field as CSV text: null empty; quoted with doubled quotes when it holds , \" or a line break."""
    text = F.coalesce(col.cast("string"), F.lit(""))
    needs_quotes = text.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)


def raw_csv_lines(records: DataFrame) -> DataFrame:
    """The 14 fields of each record joined into one CSV `line`, header order."""
    return records.select(F.concat_ws(",", *[_csv_field(F.col(c)) for c in SALES_COLUMNS]).alias("line"))


def write_raw_csv(records: DataFrame, path: str, header: str = DEFAULT_HEADER) -> None:
    """Write records as raw sales lines: a header line first, then one line per record.

    The header is its own first part file, so readers that take files in
    name order see it first; the data lines are written by the executors.
    """
    head = records.sparkSession.createDataFrame([(header,)], "line string").coalesce(1)
    replace_output(records.sparkSession, path, head.unionByName(raw_csv_lines(records)).write.text)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the records that `write_raw_csv` wrote, as `line`; one whose field holds a line break is one line."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], "line string")
    fields = spark.read.schema(SALES_TEXT_SCHEMA).options(**READ_OPTIONS | {"header": "false"}).csv(path)
    # The header lies in the first part alone.
    return raw_csv_lines(fields.where(~F.startswith(F.col("_metadata.file_name"), F.lit("part-00000-"))))


def write_parquet(df: DataFrame, path: str) -> str:
    """Write `df` as Parquet as the new version of the dataset at `path`."""
    version = new_version(path)
    df.write.parquet(version)
    return version


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read the current version of a Parquet dataset written by `write_parquet`; None when none."""
    version = latest_version(spark, path)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version)


def write_text_lines(numbered: DataFrame, path: str, header: str = DEFAULT_HEADER) -> None:
    """Write numbered (line_no, line) rows as one text dataset: the header line, then lines in order.

    The lines are range-partitioned by line_no, so part files follow each
    other in line order behind the header's own first part.
    """
    head = numbered.sparkSession.createDataFrame([(header,)], "line string").coalesce(1)
    replace_output(numbered.sparkSession, path, head.unionByName(numbered.orderBy("line_no").select("line")).write.text)
