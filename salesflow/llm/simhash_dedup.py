"""SimHash near-duplicates, found by a hierarchical index in Gray order.

Each document gets a 64-bit fingerprint of its word shingles. Two fingerprints
that differ in at most `max_bits` bits agree in at least one of `max_bits + 1`
bit blocks, so fingerprints are dealt out by the value of each block. Within
such a group they are sorted by Gray rank, and every eight neighbours get a
node above them that keeps the bits they all share; nodes get nodes above them
in turn. A search walks down pairs of nodes and drops a pair as soon as its
shared bits already differ too often, with all the fingerprints below it.

Copies cost nothing: the index holds distinct fingerprints, and a group of
linked fingerprints leaves its task as one star, not as all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.llm.components import connected_components
from salesflow.llm.storage import written

SEED = 42
FAN_OUT = 8
# Rows that a task compares at once; larger groups are split into pairs of parts.
GROUP_ROWS = 100_000
# Pairs of nodes that the walk holds at once.
FRONTIER = 200_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of one text; 0 without words.

    Words are runs without ASCII white space, with A-Z lower-cased. A bit is
    set when it is set in over half of the XXH64 hashes of all shingles,
    repeats included. A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else iter([b" ".join(words)])
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        size = min(65536, n - at)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), SEED) for _ in range(size)), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """`fingerprint` of a text column as a signed long."""
    @F.pandas_udf(T.LongType())
    def of(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return of(text)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    component_id is the smallest doc_id that a chain of links reaches, the
    document itself included. Documents without words share fingerprint 0 and
    are linked like others. Rows without a doc_id get a fingerprint and join
    the component of their fingerprint; rows that share a doc_id are one
    document.
    """
    prints = written(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")),
                     "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(_links(distinct.where("first_id IS NOT NULL"), max_bits)
                                 .union(_shared_ids(prints, distinct)))
    groups = (distinct.join(roots, F.col("first_id") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The document with the smallest doc_id of each component, all columns kept; rows without doc_id stay."""
    first = (near_duplicates(docs, shingle_words, max_bits).where("doc_id = component_id")
             .select(F.col("component_id").alias("kept_id")).distinct())
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    found = rows.join(first, F.col("id") == F.col("kept_id"), "left_semi")
    # Rows that share a doc_id lie side by side after the join, which sorted them.
    ranked = found.selectExpr("*", "row_number() OVER (PARTITION BY id ORDER BY id) AS copy")
    return ranked.where("copy = 1").select("row.*").union(rows.where("id IS NULL").select("row.*"))


def _shared_ids(prints: DataFrame, distinct: DataFrame) -> DataFrame:
    """Links between the groups of one doc_id that stands at several texts; empty where ids are unique."""
    several = prints.groupBy("doc_id").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y"))
    several = several.where("x != y AND doc_id IS NOT NULL").select("doc_id")
    rows = prints.join(several, "doc_id").join(distinct, "fingerprint")
    return rows.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Stars (a, b) over first_id that connect all fingerprints at most `max_bits` apart."""
    width = 64 // (max_bits + 1)
    blocks = [f"named_struct('block', {i}, 'value', shiftrightunsigned(fingerprint, {i * width}) & {(1 << width) - 1})"
              for i in range(max_bits + 1)]
    keyed = distinct.selectExpr("fingerprint", "first_id", f"inline(array({', '.join(blocks)}))")
    # At most (max_bits + 1) * 2^width rows, and only the crowded values among them.
    crowded = keyed.groupBy("block", "value").count().where(F.col("count") > GROUP_ROWS)
    crowded = crowded.select("block", "value", F.ceil(F.col("count") / GROUP_ROWS).alias("parts"))
    dealt = keyed.join(crowded, ["block", "value"], "left").selectExpr(
        "*", "pmod(xxhash64(fingerprint), coalesce(parts, 1)) AS part").selectExpr(
        "block", "value", "fingerprint", "first_id",
        "inline(transform(sequence(0, coalesce(parts, 1) - 1), p -> "
        "named_struct('low', least(p, part), 'high', greatest(p, part))))")
    keys = ["block", "value", "low", "high"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            prints = table["fingerprint"].to_numpy().view(np.uint64)
            ids = table["first_id"].to_numpy()
            same = np.ones(len(ids), bool)
            for k in keys:
                column = table[k].to_numpy()
                same[1:] &= column[1:] == column[:-1]
            same[0] = False
            label = GrayIndex(prints, np.cumsum(~same), max_bits).components()
            tied = label != np.arange(len(label))
            yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[label[tied]])], ["a", "b"])

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "a long, b long")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Join sorted batches so that no group of equal `keys` is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch[k][-1] for k in keys]
        changes = np.zeros(batch.num_rows, bool)
        for k, v in zip(keys, last):
            changes |= batch[k].to_numpy(zero_copy_only=False) != v.as_py()
        cut = int(np.flatnonzero(changes)[-1]) + 1 if changes.any() else 0
        if held and (cut or [held[-1][k][-1] for k in keys] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


class GrayIndex:
    """Nodes over fingerprints in Gray order; each keeps the bits that all below it share."""

    def __init__(self, prints: np.ndarray, group: np.ndarray, max_bits: int):
        """`group` numbers the fingerprints' groups in ascending order; only members of one are compared."""
        rank = prints.copy()
        for shift in (1, 2, 4, 8, 16, 32):  # the rank of a code in Gray order: prefix parities of its bits
            rank ^= rank >> np.uint64(shift)
        self.order, self.max_bits = np.lexsort((rank, group)), max_bits
        ones = zeros = prints[self.order]
        group = group[self.order]
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(ones, zeros, np.arange(len(prints) + 1))]
        while len(group) > 1 and (group[1:] == group[:-1]).any():
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            place = np.arange(len(group)) - np.repeat(first, np.diff(np.r_[first, len(group)]))
            start = np.flatnonzero(place % FAN_OUT == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, start), np.bitwise_or.reduceat(zeros, start)
            self.levels.append((ones, zeros, np.r_[start, len(group)]))
            group = group[start]

    def components(self) -> np.ndarray:
        """For each fingerprint the position of one member of its component, the same for all of them."""
        n = len(self.order)
        self.label = np.arange(n)
        top = len(self.levels) - 1
        each = np.arange(len(self.levels[top][0]))
        stack = [(top, each[i:i + FRONTIER // 64], each[i:i + FRONTIER // 64]) for i in range(0, len(each), FRONTIER // 64)]
        while stack:
            level, a, b = stack.pop()
            if level:
                a, b = self._below(level, a, b)
                # The nearest pairs last, so that they are taken first and settle most of the others.
                far = np.argsort(a - b, kind="stable")
                step = FRONTIER // 64 if level > 1 else FRONTIER
                stack += [(level - 1, a[far[i:i + step]], b[far[i:i + step]]) for i in range(0, len(far), step)]
            else:
                self._tie(a, b)
        out = np.empty(n, np.int64)
        out[self.order] = self.order[self.label]
        return out

    def _below(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of children of the node pairs that may still hold fingerprints near each other."""
        low, high = self._settled(level)
        open_ = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
        a, b = a[open_], b[open_]
        start = self.levels[level][2]
        i, j = np.divmod(np.arange(FAN_OUT * FAN_OUT), FAN_OUT)
        x, y = start[a][:, None] + i, start[b][:, None] + j
        real = (x < start[a + 1][:, None]) & (y < start[b + 1][:, None]) & ((a != b)[:, None] | (x <= y))
        x, y = x[real], y[real]
        ones, zeros, _ = self.levels[level - 1]
        # Bits that all below x have and all below y lack, or the other way round.
        differ = np.bitwise_count((ones[x] & ~zeros[y]) | (ones[y] & ~zeros[x]))
        near = (differ <= self.max_bits) & ((x != y) | (level > 1))
        return x[near], y[near]

    def _settled(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The smallest and largest label below each node; two nodes with one label need no search."""
        low = high = self.label
        for _, _, start in self.levels[1:level + 1]:
            low, high = np.minimum.reduceat(low, start[:-1]), np.maximum.reduceat(high, start[:-1])
        return low, high

    def _tie(self, a: np.ndarray, b: np.ndarray) -> None:
        """Give linked fingerprints the smallest label among them."""
        label = self.label
        while (apart := label[a] != label[b]).any():
            a, b = a[apart], b[apart]
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            np.minimum.at(label, high, low)
            while (label[label] != label).any():
                label[:] = label[label]
