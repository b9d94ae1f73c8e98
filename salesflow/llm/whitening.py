"""Embedding whitening with distributed block matrices.

Vectors become whole numbers, so equal ones are equal exactly, and each
distinct vector counts once in the fit. Centred rows are indexed into the
blocks of a BlockMatrix; its transpose times itself is the scatter matrix, whose
eigenvectors are found on the driver, since its size depends on the number of
dimensions alone. The blocks times the whitening matrix project all rows.

Defined results for odd input: a vector that is null or holds a null or
non-finite entry is left out; shorter vectors count as padded with zeros; rows
that share a vec_id are projected each; directions without any spread can't be
scaled and are left out; an empty table gives no rows.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.storage import numbered

BLOCK_ROWS = 1024
# Pairs of blocks that one task multiplies and adds up.
PAIRS_PER_TASK = 8


class Whitening(NamedTuple):
    """What a fit has learned: `matrix` has one column per component, already divided by its standard deviation."""

    n: int
    sums: list[int]
    variances: np.ndarray
    total_variance: float
    matrix: np.ndarray


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, x): each entry c as floor(scale * c), for the vectors whose entries are all finite."""
    finite = "embedding IS NOT NULL AND forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) != double('infinity'))"
    return vectors.where(finite).selectExpr("vec_id", f"transform(embedding, c -> floor({scale} * cast(c AS double))) AS x")


def fit(distinct: DataFrame, components: int) -> Whitening | None:
    """Fit on `distinct(row_no, x)`, rows counted from 0; None without rows or dimensions."""
    entries = distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("s"))
    sums = [r.s for r in entries.orderBy("at").collect()]  # one row per dimension
    n = distinct.count()
    if not sums:
        return None
    rows = centred_blocks(distinct, n, sums)
    splits = math.ceil(n / BLOCK_ROWS / PAIRS_PER_TASK)
    # The wrapper's own multiply() has no argument for the splits, without which one task would get all blocks.
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    scatter = BlockMatrix(product, len(sums), len(sums)).toLocalMatrix().toArray()
    values, directions = np.linalg.eigh((scatter + scatter.T) / (2 * n))
    best = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > values.max() * len(sums) * 1e-15]
    return Whitening(n, sums, values[best], float(values.clip(0).sum()), directions[:, best] / np.sqrt(values[best]))


def project(rows: DataFrame, model: Whitening) -> DataFrame:
    """(row_no, whitened): every row of `rows(row_no, x)` along each component."""
    matrix = Matrices.dense(*model.matrix.shape, model.matrix.ravel(order="F"))
    local = rows.sparkSession.sparkContext.parallelize([((0, 0), matrix)], 1)
    product = centred_blocks(rows, model.n, model.sums).multiply(
        BlockMatrix(local, len(model.sums), model.matrix.shape[1], *model.matrix.shape))
    # As a DataFrame, without a detour through Python objects.
    indexed = callMLlibFunc("getIndexedRows", product.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return indexed.select(F.col("index").alias("row_no"), vector_to_array("vector").alias("whitened"))


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """One row per vector and component (vec_id, component, n, deviation, whitened, explained, identity_error).

    n counts the distinct vectors. deviation is the squared distance of a
    vector from their mean, times n squared: exact, or null where a long can't
    hold it. explained is the component's share of all variance;
    identity_error tells how far the covariance of the whitened distinct
    vectors is from the identity.
    """
    whole = whole_numbers(vectors, scale)
    distinct = numbered(whole.select("x").distinct(), "distinct-vectors")
    model = fit(distinct, components)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = numbered(whole, "vectors")
    share = F.array(*map(F.lit, (model.variances / model.total_variance).tolist()))
    deviation = F.aggregate(from_mean(model.n, model.sums), F.lit(0).cast("bigint"),
                            lambda total, d: F.call_function("try_add", total, F.call_function("try_multiply", d, d)))
    return rows.select("row_no", "vec_id", deviation.alias("deviation")).join(project(rows, model), "row_no").select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        share[F.col("at")].alias("explained"), F.lit(identity_error(project(distinct, model), len(model.variances))).alias("identity_error"))


def from_mean(n: int, sums: list[int]) -> Column:
    """n * x - sums, dimension by dimension: n times the distance from the mean, exact; null where it overflows."""
    total = F.array(*(F.lit(s).cast("bigint") for s in sums))
    return F.zip_with("x", total, lambda x, s: F.call_function(
        "try_subtract", F.call_function("try_multiply", F.coalesce(x, F.lit(0)), F.lit(n).cast("bigint")), s))


def centred_blocks(rows: DataFrame, n: int, sums: list[int]) -> BlockMatrix:
    """`rows(row_no, x)` less the mean, as blocks of rows."""
    mean = F.array(*(F.lit(s / n) for s in sums))
    centred = rows.select("row_no", array_to_vector(
        F.zip_with("x", mean, lambda x, m: F.coalesce(x, F.lit(0)).cast("double") - m)).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector")).toBlockMatrix(BLOCK_ROWS, len(sums))


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute entry of the covariance of `whitened`, less the identity."""
    column = [F.col("whitened")[i] for i in range(components)]
    entries = [F.abs(F.covar_pop(column[i], column[j]) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return max(whitened.agg(*entries).first())
