"""Number parsing and rounding that agree with Python's int, float and round.

Spark's casts accept forms Python rejects ('1.5d', '0x1p3') and reject forms
Python accepts ('1_000'), so every cast is guarded first. Python's round()
works on the exact binary value of a double with ties to even; Spark's
round() and bround() do not, but format_number with a plain pattern does
(java.text.DecimalFormat, HALF_EVEN on the exact value).

Each function takes a Spark SQL expression (a column name is the simplest)
and is built as one SQL expression, so a wide parsing projection costs a
handful of calls to the JVM rather than thousands. The `*_sql` variants
return the SQL text for composing larger expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then ASCII digits with single underscores between digits.
INTEGER_PATTERN = r"^[+-]?[0-9](_?[0-9])*$"

# Optional sign, digits with an optional point and fraction (or a point and
# fraction alone), then an optional exponent; underscores only between digits.
DECIMAL_PATTERN = (
    r"^[+-]?([0-9](_?[0-9])*(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)"
    r"([eE][+-]?[0-9](_?[0-9])*)?$"
)

# Special values a double may be written as, in any letter case.
SPECIAL_PATTERN = r"^(?i)[+-]?(nan|inf|infinity)$"


def _lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _starts_as_number_sql(x: str) -> str:
    """Whether text starts with one of `+,-./` or a digit; bytes are compared, which costs little."""
    return f"{x} >= '+' AND {x} < ':'"


def parse_long_sql(x: str) -> str:
    """Text to bigint: sign and ASCII digits within 64 bits, else null.

    Text that starts and ends like an integer, without a point or underscore,
    goes straight to the cast, which then accepts the same as Python; only text
    holding underscores is checked against the full pattern.
    """
    return (
        f"CASE WHEN {_starts_as_number_sql(x)} AND right({x}, 1) BETWEEN '0' AND '9' AND NOT contains({x}, '.') AND NOT contains({x}, '_') "
        f"THEN try_cast({x} AS BIGINT) "
        f"WHEN contains({x}, '_') AND {x} RLIKE {_lit(INTEGER_PATTERN)} "
        f"THEN try_cast(replace({x}, '_', '') AS BIGINT) END"
    )


def parse_double_sql(x: str) -> str:
    """Text to double as Python's float() reads it, else null.

    Accepts decimal and exponent notation and nan, inf or infinity in any
    case; anything else, including Java suffixes like '1.5d', is null. Text
    that starts like a number and ends with a digit or point follows the same
    grammar in Java and Python, unless it is hexadecimal or has underscores, so
    it goes straight to the cast; the patterns are evaluated only for the rare
    other text.
    """
    return (
        f"CASE WHEN {x} = '' THEN NULL "
        f"WHEN {_starts_as_number_sql(x)} AND right({x}, 1) BETWEEN '.' AND '9' AND NOT contains({x}, '_') AND NOT contains({x}, 'x') AND NOT contains({x}, 'X') "
        f"THEN try_cast({x} AS DOUBLE) "
        f"WHEN contains({x}, '_') AND {x} RLIKE {_lit(DECIMAL_PATTERN)} "
        f"THEN try_cast(replace({x}, '_', '') AS DOUBLE) "
        f"WHEN {x} RLIKE {_lit(SPECIAL_PATTERN)} THEN CASE WHEN contains(lower({x}), 'nan') THEN double('NaN') "
        f"WHEN startswith({x}, '-') THEN double('-Infinity') ELSE double('Infinity') END END"
    )


def _finite_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND abs({x}) != double('Infinity'))"


def money_sql(x: str) -> str:
    """A double amount rounded to cents as decimal(18,2), exactly as round(x, 2).

    Null when the amount is null, not finite, or does not fit decimal(18,2).
    Below a billion, the hundredfold is off by less than 0.0001, so unless it is
    that close to a half, its nearest integer is the right number of cents and
    nothing needs to be formatted.
    """
    hundredfold = f"(({x}) * 100.0D)"
    near = f"CAST(CAST(rint({hundredfold}) AS BIGINT) * 0.01BD AS DECIMAL(18,2))"
    clear = f"abs({x}) < 1e9D AND abs({hundredfold} - rint({hundredfold})) < 0.4999D"
    cents = "try_cast(format_number({}, '0.00') AS DECIMAL(18,2))".format
    # Of large amounts only the fraction is formatted, which is exact; formatting the whole would round its last digits.
    large = f"try_cast(CAST(floor({x}) AS DECIMAL(20,0)) + {cents(f'({x}) - floor({x})')} AS DECIMAL(18,2))"
    return f"CASE WHEN NOT {_finite_sql(x)} THEN NULL WHEN {clear} THEN {near} WHEN abs({x}) < 1e12D THEN {cents(x)} ELSE {large} END"


def round_half_even_sql(x: str, digits: int) -> str:
    """A double rounded to `digits` decimals from its exact binary value, ties to even."""
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return f"CASE WHEN {_finite_sql(x)} THEN try_cast(format_number({x}, '{pattern}') AS DOUBLE) END"


def parse_long(x: str) -> Column:
    """Column form of `parse_long_sql` over the SQL expression `x`."""
    return F.expr(parse_long_sql(x))


def parse_double(x: str) -> Column:
    """Column form of `parse_double_sql` over the SQL expression `x`."""
    return F.expr(parse_double_sql(x))


def money(x: str) -> Column:
    """Column form of `money_sql` over the SQL expression `x`."""
    return F.expr(money_sql(x))


def round_half_even(x: str, digits: int) -> Column:
    """Column form of `round_half_even_sql`: what Python's round(x, digits) gives; null when not finite."""
    return F.expr(round_half_even_sql(x, digits))
