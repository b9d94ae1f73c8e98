"""The Spark jobs against plain Python restatements of the same rules, line by line, on the odd tables."""

import collections
import csv
import math
from decimal import Decimal

import pytest

from conftest import data_dir
from salesflow.operators import cleaning, lenient
from salesflow.schema import DEFAULT_HEADER, REQUIRED_COLUMNS, SALES_COLUMNS
from salesflow.sources.lines import scan_sales_lines


@pytest.fixture(scope="module")
def raw(spark):
    return spark.read.parquet(f"{data_dir('odd')}/txn_lines.parquet")


@pytest.fixture(scope="module")
def values(raw):
    out = []
    for r in raw.select("line").collect():
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if line != DEFAULT_HEADER:
            out.append(line)
    return out


def _int(s):
    if not s.isascii():
        return None
    try:
        v = int(s)
    except ValueError:
        return None
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def _float(s):
    if not s.isascii():
        return None
    try:
        return float(s)
    except ValueError:
        return None


def python_clean(values):
    kept = set()
    for line in values:
        parts = line.split(",")
        if len(parts) != 14:
            continue
        row = dict(zip(SALES_COLUMNS, (p.strip() for p in parts)))
        q, p = _int(row["quantity"]), _float(row["unit_price"])
        d = 0.0 if row["discount"] == "" else _float(row["discount"])
        r = None if row["rating"] == "" else _float(row["rating"])
        if any(row[c] == "" for c in REQUIRED_COLUMNS) or q is None or p is None or d is None:
            continue
        if not (q >= 1 and math.isfinite(p) and p > 0 and 0 <= d <= 1):
            continue
        if r is not None and not (1 <= r <= 5):
            continue
        revenue = round(q * p * (1 - d), 2)
        if not math.isfinite(revenue) or abs(revenue) >= 1e16:
            continue
        typed = tuple(row[c] for c in SALES_COLUMNS[:6]) + (q, p, d) + tuple(row[c] for c in SALES_COLUMNS[9:13]) + (r,)
        kept.add(typed + (Decimal(f"{revenue:.2f}"),))
    return kept


def test_clean_sales_equals_python_rules(raw, values):
    got = {tuple(x) for x in cleaning.clean_sales(raw).collect()}
    assert len(got) == cleaning.clean_sales(raw).count()
    assert got == python_clean(values)


def test_csv_reading_equals_python_csv(raw, values):
    expected = collections.Counter(tuple((next(csv.reader([v])) + [""] * 14)[:14]) for v in values if v)
    got = collections.Counter(tuple(x) for x in lenient.scan_sales_csv(scan_sales_lines(raw)).collect())
    assert got == expected


def python_lenient(values):
    rows = []
    for v in values:
        if not v:
            continue
        rec = dict(zip(SALES_COLUMNS, (next(csv.reader([v])) + [""] * 14)[:14]))
        if not (rec["date"] and rec["quantity"] and rec["unit_price"]):
            continue
        nums = [_float(rec["quantity"].strip()), _float(rec["unit_price"].strip()),
                0.0 if rec["discount"] == "" else _float(rec["discount"].strip())]
        if any(x is None or not math.isfinite(x) for x in nums):
            continue
        rows.append((rec, nums[0] * nums[1] * (1 - nums[2])))
    return rows


def test_lenient_policy_equals_python_rules(raw, values):
    expected = python_lenient(values)
    kept = lenient.lenient_sales(lenient.scan_sales_csv(scan_sales_lines(raw)))
    (summary,) = lenient.lenient_summary(kept).collect()
    assert summary["row_count"] == len(expected)
    assert summary["total_revenue"] == pytest.approx(round(sum(r for _, r in expected), 2), abs=0.011)
    by_state = collections.defaultdict(float)
    for rec, r in expected:
        by_state[rec["state"]] += r
    top = sorted(by_state.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    got = [(x["state"], x["total_revenue"]) for x in lenient.lenient_top_states(kept).collect()]
    assert [s for s, _ in got] == [s for s, _ in top]
    assert [v for _, v in got] == pytest.approx([v for _, v in top], abs=0.01)
