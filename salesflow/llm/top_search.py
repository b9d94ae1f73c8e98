"""Exact top-k search by branch and bound over columns of dimensions.

Vectors are dealt into blocks, and each task scores one block of queries
against one block of candidates. Candidates lie dimension by dimension, the
heaviest dimensions first. After every few dimensions a bound on what the
others can still add (the product of the remaining masses) drops candidates
that can't reach a query's k best, and the survivors are moved together.
Only k rows per query and block leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUERY_ROWS, CANDIDATE_ROWS = 1024, 16384
DIMENSIONS = 16  # added between two prunings


def top_matches(vectors: DataFrame, k: int, is_query: str, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` largest inner products of every query with all other rows.

    `vectors` has vec_id and embedding; `is_query` is SQL over vec_id. Each
    component x counts as floor(scale * x), and scores must fit into a long.
    Ties go to the smaller vec_id. Vectors that are null or hold a null or
    non-finite component, and rows without vec_id, take no part; of vectors
    of different length the shorter counts as padded with zeros. Rows that
    share a vec_id are candidates each, and no match of one another.
    """
    finite = ("vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> "
              "x IS NOT NULL AND NOT isnan(x) AND abs(x) != double('infinity'))")
    whole = vectors.where(finite).selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * cast(x AS double))) AS v", f"({is_query}) AS is_query")
    sizes = whole.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    q_blocks, c_blocks = math.ceil(sizes.queries / QUERY_ROWS), math.ceil(sizes.rows / CANDIDATE_ROWS)
    block = "pmod(xxhash64(vec_id), {})"
    # Every query block meets every candidate block; both sides are copied once per block of the other.
    queries = whole.where("is_query").selectExpr(
        "vec_id", "v", "true AS asks", f"{block.format(max(1, q_blocks))} AS q", f"explode(sequence(0, {max(1, c_blocks) - 1})) AS c")
    candidates = whole.selectExpr(
        "vec_id", "v", "false AS asks", f"explode(sequence(0, {max(1, q_blocks) - 1})) AS q", f"{block.format(max(1, c_blocks))} AS c")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        width = max(map(len, group["v"]), default=0)
        matrix = np.zeros((len(group), width), np.int64)
        for i, v in enumerate(group["v"]):
            matrix[i, :len(v)] = v
        ids = group["vec_id"].to_numpy()
        found = [(query, i, s) for query, best in best_of(matrix[asks], ids[asks], matrix[~asks], ids[~asks], k)
                 for i, s in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    both = queries.unionByName(candidates.select("vec_id", "v", "asks", F.col("q").cast("bigint"), F.col("c").cast("bigint")))
    found = both.groupBy("q", "c").applyInPandas(search, "query_id long, vec_id long, score long")
    return found.selectExpr("query_id", "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank",
                            "vec_id", "score").where(F.col("rank") <= k)


def best_of(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
            k: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """For each query its best (id, score) among `rows`, ties to the smaller id."""
    if not len(queries) or not len(rows):
        return
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    heavy = np.argsort(-(rows.astype(float) ** 2).sum(0), kind="stable")
    largest = float(abs(rows).max(initial=0)) * float(abs(queries).max(initial=0)) * max(1, rows.shape[1])
    kind = np.float64 if largest < 2**53 else np.int64  # floats multiply faster and are exact up to there
    columns, queries = np.ascontiguousarray(rows.T[heavy], kind), queries[:, heavy].astype(kind)
    cuts = [*range(0, len(heavy), DIMENSIONS), len(heavy)]
    masses = [(np.sqrt((columns[c:].astype(float) ** 2).sum(0)), np.sqrt((queries[:, c:].astype(float) ** 2).sum(1)))
              for c in cuts[1:]]
    for number, (query, query_id) in enumerate(zip(queries, query_ids.tolist())):
        alive = np.flatnonzero(ids != query_id)
        scores, block = np.zeros(len(alive), kind), columns if len(alive) == len(ids) else columns[:, alive]
        for at, (begin, end) in enumerate(zip(cuts, cuts[1:])):
            scores = scores + query[begin:end] @ block[begin:end]
            if end == len(heavy) or len(alive) <= k:
                continue
            rest = masses[at][0][alive] * masses[at][1][number] * (1 + 1e-9)
            # The k-th best of what is certain; what can't reach it goes.
            least = np.partition(scores - rest, len(alive) - k)[len(alive) - k]
            stay = scores + rest >= least
            if 2 * stay.sum() < len(alive):
                alive, scores, block = alive[stay], scores[stay], block[:, stay]
        if len(alive) > k:
            least = np.partition(scores, len(alive) - k)[len(alive) - k]
            alive, scores = alive[scores >= least], scores[scores >= least]
        # Rows ascend by id, and a stable sort keeps them so among equals.
        best = np.argsort(-scores, kind="stable")[:k]
        yield query_id, [(int(ids[alive[i]]), int(scores[i])) for i in best]
