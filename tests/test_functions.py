"""Number parsing, rounding and text expressions agree with Python's own rules."""

import math
import random
from decimal import ROUND_HALF_EVEN, Decimal

from salesflow.functions.numbers import money, parse_double, parse_double_sql, parse_long, parse_long_sql, round_half_even
from salesflow.functions.text import WHITESPACE, strip, strip_sql, title_case


def _py_float(s):
    try:
        return float(s)
    except ValueError:
        return None


def _py_int(s):
    if not s.isascii():
        return None
    try:
        v = int(s)
    except ValueError:
        return None
    return v if -(2 ** 63) <= v < 2 ** 63 else None


TEXTS = [
    "2", "+5", "-0", "007", "2.0", "2.5", "1e2", "1E+02", ".5", "5.", "1_000", "1__0", "_1", "1_",
    "1.5d", "1f", "0x1p3", "nan", "NaN", "-nan", "inf", "-Infinity", "infinity", "+inf", "abc", "",
    "1e999", "-1e-400", "9223372036854775807", "9223372036854775808", "-9223372036854775808",
    "1.2.3", "--1", "+-1", "e5", ".", "+", "1e", "1_0.5_0", "12345678.9", "0.1", "0.10",
    "0X1P3", "0x10", "1.5D", "1D5", "/5", ",5", "5/", "5\x01", "\x015", "1 2", "+.5", "-5.", "1e5.", "5.e1", "+", "-", "1-2", "3.-",
]


def test_parse_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    rows = df.select("t", parse_double("t").alias("d"), parse_long("t").alias("q")).collect()
    for r in rows:
        expect = _py_float(r["t"])
        if expect is None or r["d"] is None:
            assert expect is None and r["d"] is None, r["t"]
        elif math.isnan(expect):
            assert math.isnan(r["d"]), r["t"]
        else:
            assert r["d"] == expect, r["t"]
        assert r["q"] == _py_int(r["t"]), r["t"]


def test_money_matches_python_round(spark):
    rnd = random.Random(7)
    prices = [p + 0.99 for p in range(1, 300)]
    values = [q * p * (1 - d / 100) for q in range(1, 6) for p in prices for d in range(0, 35, 5)]
    values += [rnd.uniform(-1e6, 1e6) for _ in range(2000)] + [0.125, 0.375, 2.675, 1.005, 679.625, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", money("x").alias("m"), round_half_even("x", 1).alias("r1")).collect()
    for r in got:
        assert float(r["m"]) == round(r["x"], 2), r["x"]
        assert r["r1"] == round(r["x"], 1), r["x"]


def test_money_edges(spark):
    df = spark.createDataFrame([(1e20,), (float("nan"),), (float("inf"),), (None,)], "x double")
    assert [r["m"] for r in df.select(money("x").alias("m")).collect()] == [None] * 4


def test_strip_and_title_case(spark):
    padded = WHITESPACE + "a b" + WHITESPACE
    df = spark.createDataFrame([(padded, "home-decoration"), ("x", "pet supplies"), ("y", "x2y"),
                                ("z", "ÉLAN vital"), ("w", None)], "s string, c string")
    rows = df.select(strip("s").alias("s"), title_case("c").alias("c")).collect()
    assert rows[0]["s"] == "a b"
    assert [r["c"] for r in rows] == ["Home-Decoration", "Pet Supplies", "X2Y", "Élan Vital", None]
    assert sorted(WHITESPACE) == sorted(chr(c) for c in range(0x110000) if chr(c).isspace())


def test_money_is_exact_for_large_amounts(spark):
    draw = random.Random(5)
    amounts = [1234567890123456.75, -0.125, -1234567890123.125, 0.005]
    amounts += [draw.uniform(-1, 1) * 10 ** draw.randint(0, 15) for _ in range(2000)]
    got = [r[0] for r in spark.createDataFrame([(a,) for a in amounts], "x double").select(money("x")).collect()]
    assert got == [Decimal(a).quantize(Decimal("0.01"), ROUND_HALF_EVEN) for a in amounts]


def test_plain_fields_are_checked_by_comparing_bytes():
    # Mapping characters and taking their codes cost more than all the rest of parsing a line.
    for sql in (strip_sql("x"), parse_double_sql("x"), parse_long_sql("x")):
        assert "translate(" not in sql and "ascii(" not in sql


def test_strip_decides_by_both_ends(spark):
    inner = ["", "!", "~", "a", "é", "\x7f", "\x01", "日本", "a b", "~~", "\U0001f600"]
    texts = [a + t + b for t in inner for a in ("", " ", "\t", "\u3000") for b in ("", " ", "\x1c", "\xa0")]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip("t").alias("s")).collect()
    assert [r["s"] for r in rows] == [r["t"].strip() for r in rows]


def test_money_next_to_half_cents(spark):
    draw = random.Random(9)
    halves = [(draw.randint(-10 ** 11, 10 ** 11) + 0.5) / 100 for _ in range(2000)] + [draw.randint(0, 10 ** 5) / 200 for _ in range(500)]
    amounts = [b for a in halves for b in (a, math.nextafter(a, math.inf), math.nextafter(a, -math.inf), a + 1e-6, a - 1e-6)]
    got = [r[0] for r in spark.createDataFrame([(a,) for a in amounts], "x double").select(money("x")).collect()]
    assert got == [Decimal(a).quantize(Decimal("0.01"), ROUND_HALF_EVEN) for a in amounts]
