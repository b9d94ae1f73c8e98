"""Text expressions, taking and giving Spark SQL expressions like `numbers`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when fields are stripped: the ASCII
# controls TAB, LF, VT, FF, CR, the separators FS, GS, RS, US, SPACE, then
# NEL, NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD..HAIR SPACE (U+2000-U+200A),
# LINE and PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL
# SPACE and IDEOGRAPHIC SPACE.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20"
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WS_LITERAL = "'" + "".join(f"\\u{ord(c):04x}" for c in WHITESPACE) + "'"


def col_sql(name: str) -> str:
    """A column name quoted for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def strip_sql(x: str) -> str:
    """Remove leading and trailing white space, Unicode spaces included.

    Text that starts and ends with a printable ASCII character (never white
    space) is returned as is, which skips the slower set-based trim for
    almost every field. Its ends are compared as text, which costs less than
    taking character codes. `x` is referenced several times, so pass a column or
    another cheap expression.
    """
    return (f"CASE WHEN {x} >= '!' AND {x} < '\\u007f' AND right({x}, 1) BETWEEN '!' AND '~' "
            f"THEN {x} ELSE btrim({x}, {_WS_LITERAL}) END")


def strip(x: str) -> Column:
    """Column form of `strip_sql`."""
    return F.expr(strip_sql(x))


def title_case_sql(x: str) -> str:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Any non-letter ends a run, so 'home-decoration' becomes 'Home-Decoration'
    and 'x2y' becomes 'X2Y' (Spark's initcap only starts words after spaces).
    """
    runs = f"regexp_extract_all({x}, '(\\\\p{{L}}+|\\\\P{{L}}+)', 1)"
    cased = f"transform({runs}, r -> concat(upper(substring(r, 1, 1)), lower(substring(r, 2))))"
    return f"CASE WHEN {x} IS NOT NULL THEN array_join({cased}, '') END"


def title_case(x: str) -> Column:
    """Column form of `title_case_sql`."""
    return F.expr(title_case_sql(x))


def pad_id(prefix: str, col: Column, width: int) -> Column:
    """`prefix` followed by an integer zero-padded to at least `width` digits.

    Unlike lpad, longer numbers are kept whole: pad_id('P', 12345, 4) is P12345.
    """
    return F.format_string(f"{prefix}%0{width}d", col)
