"""Packing documents into token sequences with a steady mixture of sources.

Each source is a queue of documents. In every round each source is granted
tokens in proportion to its share of the target mixture and hands over the
documents that its grant covers; what is left over is carried to the next
round. A document therefore leaves in the first round whose summed grants
reach the end of the document in its queue, which running sums give for all
documents at once. The stream in that order is cut every `length` tokens, so
only the last sequence has room left.

Queues and rounds are summed in two steps, within buckets and over bucket
totals, so a source with most of the documents is spread over many tasks.

Defined results for odd input: a null or empty text is its end token alone; a
null source is a source of its own; repeated rows are packed as often as they
occur; an empty table gives no pieces.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.storage import written
from salesflow.llm.token_cache import load_encoder, narrow, widen

LENGTH = 4096
# Buckets of a queue, and of the rounds: each is summed by one task, and as many totals by another.
BUCKETS = 1024


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, source, ids, n): ids as little-endian 16-bit or 32-bit integers, the end token included."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder, end = load_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        return pd.Series([narrow(encoder.ids(t or "") + end) for t in texts])

    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), encode("text").alias("ids"))
    # The first byte tells the width.
    return rows.withColumn("n", F.expr("(length(ids) - 1) div if(substring(ids, 1, 1) = X'02', 2, 4)"))


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH,
         mixture: dict[str, float] | None = None) -> DataFrame:
    """One row per piece of a document: where it stands in which sequence, with its ids.

    Columns: doc_id, start (tokens of the document before the piece), ids
    (little-endian 32-bit integers), doc_tokens, sequence_id, offset. `mixture` gives the weight of
    each source, 1 for sources that it doesn't name; by default sources are
    weighted by their tokens, so all queues last equally long.
    """
    # Row numbers are fixed once written; they tell rows with equal doc_id apart.
    table = written(tokenized(docs, tokenizer, end_id).withColumn("row_id", F.monotonically_increasing_id()), "tokens")
    plan = _positions(table.select("row_id", "source", "n"), length, mixture)

    @F.pandas_udf("array<struct<start:bigint,ids:binary,sequence_id:bigint,offset:bigint>>")
    def cut(ids: pd.Series, position: pd.Series) -> pd.Series:
        out = []
        for x, at in zip(map(widen, ids), position.tolist()):
            ends = [*range(length - at % length, len(x), length), len(x)]
            out.append([{"start": a, "ids": x[a:b].tobytes(), "sequence_id": (at + a) // length, "offset": (at + a) % length}
                        for a, b in zip([0, *ends], ends)])
        return pd.Series(out)

    pieces = table.join(plan, "row_id").select("doc_id", F.col("n").alias("doc_tokens"),
                                               F.explode(cut("ids", "position")).alias("piece"))
    return pieces.select("doc_id", "piece.start", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset")


def sequences(pieces: DataFrame, length: int = LENGTH, pad_id: int = 0) -> DataFrame:
    """(sequence_id, n_tokens, ids): sequences of bounded size, padded to `length`, ids as in `pack`."""
    parts = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.selectExpr("sequence_id", "unhex(array_join(transform(parts, p -> hex(p.ids)), '')) AS ids").selectExpr(
        "sequence_id", "length(ids) div 4 AS n_tokens",
        f"rpad(ids, {4 * length}, X'{pad_id.to_bytes(4, 'little').hex()}') AS ids")


def _positions(lengths: DataFrame, length: int, mixture: dict[str, float] | None) -> DataFrame:
    """(row_id, position): the tokens before each document in the mixed stream."""
    keyed = lengths.select("row_id", "n", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source"))
    queued = running_sum(keyed.withColumn("bucket", F.expr(f"pmod(xxhash64(row_id), {BUCKETS})")),
                         ["source"], ["row_id"], "queued")
    shares = keyed.groupBy("source").agg(F.sum("n").alias("tokens"))
    weight = F.col("tokens").cast("double")
    if mixture is not None:
        known = F.create_map(*(F.lit(x) for k, v in mixture.items() for x in (f"={k}", float(v)))) if mixture else None
        weight = F.coalesce(known[F.col("source")], F.lit(1.0)) if known is not None else F.lit(1.0)
    total = shares.select(weight.alias("w"), "tokens").agg(F.sum("w").alias("w"), F.sum("tokens").alias("t")).first()
    grants = shares.select("source", (weight / (total.w or 1) * length).alias("grant"))
    rounds = queued.join(grants, "source").withColumn("round", F.expr("cast(ceil(queued / grant) AS bigint)"))
    # As many buckets as there are at most, of equally many rounds; grants that run dry early only leave some empty.
    each = max(1, math.ceil((total.t or 0) / length / BUCKETS))
    mixed = running_sum(rounds.withColumn("bucket", F.expr(f"round div {each}")),
                        [], ["round", "source", "queued", "row_id"], "reached")
    return mixed.select("row_id", (F.col("reached") - F.col("n")).alias("position"))


def running_sum(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Add `name`: the sum of `n` up to and including each row, by `bucket`, then `order`, within `group`."""
    group_by = ", ".join(f"`{c}`" for c in group)
    totals = rows.groupBy(*group, "bucket").agg(F.sum("n").alias("total"))
    before = totals.selectExpr(*group, "bucket", (
        f"sum(total) OVER ({f'PARTITION BY {group_by} ' if group else ''}ORDER BY bucket) - total AS before"))
    within = rows.selectExpr("*", f"sum(n) OVER (PARTITION BY {', '.join([*group, 'bucket'])} ORDER BY {', '.join(order)}"
                                  " ROWS UNBOUNDED PRECEDING) AS within")
    return (within.join(before, [*group, "bucket"]).withColumn(name, F.col("before") + F.col("within"))
            .drop("before", "within", "bucket"))
