"""salesflow: retail sales cleaning and reporting as Spark DataFrame jobs.

Raw sales files land as text lines; salesflow parses, validates and
deduplicates them into one typed table with per-row revenue, then reports
revenue by category, product, customer, place, payment method, order status
and month. It also ingests product catalogue responses, applies a looser
cleaning policy for quick revenue reports, generates repeatable test data,
and keeps cleaned tables current as new files land, in batch or as a stream.

Every operator takes and returns lazy DataFrames built from Spark's own
expressions, so Catalyst prunes columns, pushes filters to the scan and
plans partial aggregation; nothing runs row by row in Python.
"""

__version__ = "0.1.0"
