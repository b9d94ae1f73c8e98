"""Secret scans through a trigram inverted index.

From each rule's regular expression a Boolean query over trigrams is derived:
three-letter strings that every match must contain. Each Arrow batch of
documents gets an inverted index of the trigrams that the rules ask for; a
rule's query intersects and unites posting lists, and only the documents left
are searched with the expression itself. A rule without mandatory trigrams
searches every document. Batches are independent, so nothing is shuffled.

Defined results for odd input: null and empty texts hold no secrets; texts
are scanned whole, whatever their length; equal rows are scanned alike.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The standard library's own parser of regular expressions.
from re import _constants as op
from re import _parser as regex_parser


class Rule(NamedTuple):
    """Matches of `pattern`, leftmost and not overlapping, of which `group` has `min_chars` code points."""

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

SPANS = "array<struct<kind:string,start:int,end:int>>"
# Sets of strings longer than this are no longer spelled out.
MAX_STRINGS = 32


class Query(NamedTuple):
    """`all` of some trigrams and queries, or `any` of them; an empty `all` admits every document."""

    kind: str
    parts: frozenset


EVERY = Query("all", frozenset())


def both(a: Query, b: Query) -> Query:
    parts = [q.parts if q.kind == "all" else {q} for q in (a, b)]
    return Query("all", frozenset().union(*parts))


def either(queries: list[Query]) -> Query:
    if EVERY in queries:
        return EVERY
    return queries[0] if len(set(queries)) == 1 else Query("any", frozenset(queries))


def strings_query(strings: set[str]) -> Query:
    """What a text with at least one of `strings` contains."""
    return either([Query("all", frozenset(s[i:i + 3] for i in range(len(s) - 2))) for s in sorted(strings)])


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of `pattern` contains."""
    strings, query = _walk(regex_parser.parse(pattern))
    return both(query, strings_query(strings)) if strings else query


def _walk(items) -> tuple[set[str] | None, Query]:
    """All strings that `items` can match, or None if they are too many, and what must hold besides."""
    query, run, whole = EVERY, {""}, True
    for kind, value in items:
        strings, inner = _item(kind, value)
        query = both(query, inner)
        if strings and len(run) * len(strings) <= MAX_STRINGS:
            run = {a + b for a in run for b in strings}
        else:
            # The strings so far end here; what follows starts anew.
            query, run, whole = both(query, strings_query(run)), strings or {""}, False
    return (run, query) if whole else (None, both(query, strings_query(run)))


def _item(kind, value) -> tuple[set[str] | None, Query]:
    if kind is op.LITERAL:
        return {chr(value).lower()}, EVERY
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}, EVERY
    if kind is op.SUBPATTERN:
        return _walk(value[3])
    if kind is op.BRANCH:
        found = [_walk(x) for x in value[1]]
        if all(s for s, _ in found):
            return set().union(*(s for s, _ in found)), EVERY
        return None, either([both(q, strings_query(s)) if s else q for s, q in found])
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT):
        least, most, body = value
        strings, inner = _walk(body)
        if strings and (least, most) == (0, 1):
            return strings | {""}, EVERY
        if least:
            return None, both(inner, strings_query(strings)) if strings else inner
    return None, EVERY  # any character, classes, look-around: nothing is certain


def trigrams(query: Query) -> set[str]:
    return set().union(*({p} if isinstance(p, str) else trigrams(p) for p in query.parts))


def lookup(query: Query, postings: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    """The rows that satisfy a query, by intersecting and uniting posting lists."""
    lists = [postings[p] if isinstance(p, str) else lookup(p, postings, rows)
             for p in sorted(query.parts, key=str)]
    if query.kind == "any":
        return reduce(np.union1d, lists)
    return reduce(lambda a, b: np.intersect1d(a, b, assume_unique=True), lists, rows)


def find(texts: pd.Series, rules: tuple[Rule, ...]) -> list[list[tuple[int, int, int]]]:
    """For each text its (start, rule number, end) in order; offsets count code points."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    column = pc.fill_null(pa.array(texts, pa.large_string()), "")
    folded = pc.ascii_lower(column)
    queries = [trigram_query(r.pattern) for r in rules]
    rows = np.arange(len(column))
    postings = {t: np.flatnonzero(pc.match_substring(folded, t).to_numpy(zero_copy_only=False))
                for t in set().union(*map(trigrams, queries))}
    for number, (rule, query) in enumerate(zip(rules, queries)):
        search = re.compile(rule.pattern, re.ASCII).finditer
        for i in lookup(query, postings, rows):
            for m in search(column[int(i)].as_py()):
                if m.end(rule.group) - m.start(rule.group) >= rule.min_chars:
                    found[i].append((m.start(), number, m.end()))
    for spans in found:
        spans.sort()
    return found


def secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """An array of (kind, start, end) per text, by start, then in the order of the rules; never null."""
    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in spans]
                          for spans in find(texts, rules)])

    return scan(text)


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in `text` replaced by `mark`; overlapping secrets become one mark.

    All rows and columns stay. `n_chars`, where there is one, is the new
    length of a text that changed; clean texts, null ones too, stay as they are.
    """
    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, find(texts, rules)):
            pieces, at = [], 0
            for start, _, end in spans:
                if start >= at:
                    pieces += [text[at:start], mark]
                at = max(at, end)
            out.append("".join([*pieces, text[at:]]) if spans else text)
        return pd.Series(out, dtype=object)

    clean = docs.select(F.struct("*").alias("row"), hide("text").alias("clean"))
    columns = []
    for i, name in enumerate(docs.columns):
        old = F.col("row")[name]
        if name == "text":
            columns.append(F.col("clean").alias(name))
        elif name == "n_chars":
            same = F.col("clean").eqNullSafe(F.col("row")["text"])
            columns.append(F.when(same, old).otherwise(F.length("clean")).cast(docs.schema[i].dataType).alias(name))
        else:
            columns.append(old.alias(name))
    return clean.select(columns)
