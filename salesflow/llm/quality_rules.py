"""Quality rules: a table of thresholds over counts of words, symbols and lines.

`measure` counts, `verdict_sql` compiles a threshold table into one Boolean
expression, `filter_documents` keeps what passes. Everything is built from Spark's
own functions, so it runs inside the JVM beside the scan, without a shuffle.

Defined results for odd input: a null or empty text has no words and is
rejected; a document that repeats another is judged alike; other columns of
the input, whatever their names, are neither read nor changed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space between words: the ASCII space and the controls from tab to carriage return.
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "as", "on", "was", "by", "are", "be",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "en", "dans", "pour", "est", "au", "sur",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "für", "ist", "im", "ein", "eine", "nicht",
    "el", "los", "las", "y", "se", "del", "por", "con", "no", "su", "para", "es", "al", "lo", "como",
)


class Threshold(NamedTuple):
    """A document passes when `low <= measure <= high`; `measure` is SQL over the counts `m`."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    where: str = "true"  # documents that the rule applies to


THRESHOLDS = (
    Threshold("enough_words", "m.n_words", low=50),
    Threshold("repeated_words_percent", "100 * m.n_repeat_words / m.n_words", high=50),
    Threshold("mean_word_length", "m.word_chars / m.n_words", low=3, high=10),
    Threshold("symbols_per_word", "m.n_symbols / m.n_words", high=0.1),
    Threshold("repeated_lines_share", "m.n_dup_lines / m.n_lines", high=0.5),
    # A short text can lack stop words by chance.
    Threshold("stop_words_share", "m.n_stop_words / m.n_words", low=0.01, where="m.n_words >= 100"),
)



def bind(name: str, value: str, body: str) -> str:
    """SQL for `body`, in which `name` stands for `value`, computed once per row wherever Spark moves it."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def counts_sql(text: str = "text") -> str:
    """SQL for a struct of counts over a text column.

    n_dup_lines counts lines with a word that equal an earlier line;
    n_repeat_words counts the words covered by three-word windows that occur
    at least twice in the text. Windows are compared by a 64-bit hash within
    one text.
    """
    stop = ", ".join(f"'{w}'" for w in STOP_WORDS)
    words = bind("s", f"trim(BOTH '{SPACES}' FROM t)",
                 "if(s = '', cast(array() AS array<string>), split(s, '[\\\\x20\\\\x09-\\\\x0D]+'))")
    lines = f"filter(split(t, '\\n'), x -> trim(BOTH '{SPACES}' FROM x) != '')"
    # Sorted by hash, equal windows are neighbours.
    windows = ("sort_array(slice(transform(words, (w, i) -> named_struct("
               "'h', xxhash64(w, get(words, i + 1), get(words, i + 2)), 'i', i)), 1, greatest(size(words) - 2, 0)))")
    repeated = bind("ws", windows,
                    "size(array_distinct(flatten(transform("
                    "filter(ws, (x, i) -> x.h = get(ws, i - 1).h OR x.h = get(ws, i + 1).h),"
                    " x -> array(x.i, x.i + 1, x.i + 2)))))")
    counts = {
        "n_words": "size(words)",
        "word_chars": f"length(translate(t, '{SPACES}', ''))",
        "n_symbols": f"length(t) - length(translate(t, '{SYMBOLS}', ''))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": repeated,
        "n_stop_words": f"size(filter(words, w -> lower(w) IN ({stop})))",
    }
    struct = f"named_struct({', '.join(f"'{k}', cast({v} AS bigint)" for k, v in counts.items())})"
    return bind("t", f"coalesce(`{text}`, '')", bind("words", words, bind("lines", lines, struct)))


def verdict_sql(thresholds: tuple[Threshold, ...] = THRESHOLDS) -> str:
    """SQL for the threshold table as one Boolean over the counts `m`; never null."""
    tests = []
    for rule in thresholds:
        bounds = [f"({rule.measure}) >= {rule.low}"] * (rule.low is not None)
        bounds += [f"({rule.measure}) <= {rule.high}"] * (rule.high is not None)
        tests.append(f"(NOT ({rule.where}) OR ({' AND '.join(bounds) or 'true'}))")
    # A text without words has no ratios and fails before they are taken.
    return f"CASE WHEN m.n_words = 0 THEN false ELSE coalesce({' AND '.join(tests) or 'true'}, true) END"


def measure(docs: DataFrame) -> DataFrame:
    """(row, m): each document as a struct, and its counts."""
    return docs.select(F.struct("*").alias("row"), F.expr(counts_sql()).alias("m"))


def filter_documents(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """The documents that pass every threshold, with their columns unchanged."""
    return docs.where(F.expr(bind("m", counts_sql(), verdict_sql(thresholds))))
