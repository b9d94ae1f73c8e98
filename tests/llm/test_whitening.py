"""Whitening against numpy, on small odd rows written for these tests."""

import math

import numpy as np

from salesflow.llm import whitening


def test_whitened_rows_are_those_of_numpy(spark):
    draw = np.random.default_rng(5)
    rows = [(i, [float(x) for x in draw.normal(size=6) * [3, 2, 1, 1, 0.5, 0.1]]) for i in range(200)]
    rows += [(200, rows[0][1])] * 40 + [(None, rows[1][1]), (201, rows[2][1][:3]), (202, [])]
    odd = [(203, None), (204, [1.0, None]), (205, [math.nan]), (206, [math.inf])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id bigint, embedding array<double>, part string, row_no int")
    found = whitening.whiten(table, components=4).collect()

    whole = np.floor(256 * np.array([v + [0.0] * (6 - len(v)) for _, v in rows]))
    distinct = np.unique(whole, axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert {r.n for r in found} == {len(distinct)} and len(found) == 4 * len(rows)
    assert max(r.identity_error for r in found) < 1e-9
    deviations = ((len(distinct) * whole - distinct.sum(0)) ** 2).sum(1)
    for k in range(1, 5):
        own = [r for r in found if r.component == k]
        assert math.isclose(own[0].explained, values[-k] / values.sum(), rel_tol=1e-9)
        want = (whole - distinct.mean(0)) @ directions[:, -k] / math.sqrt(values[-k])
        got = sorted((-1 if r.vec_id is None else r.vec_id, r.deviation, r.whitened) for r in own)
        ids = [-1 if i is None else i for i, _ in rows]
        fits = [np.allclose(got, sorted(zip(ids, deviations, sign * want)), atol=1e-8) for sign in (1, -1)]
        assert any(fits)


def test_tables_without_spread_give_no_rows(spark):
    schema = "vec_id bigint, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [2.0, 1.0]), (2, [2.0, 1.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0


def test_directions_without_spread_are_left_out(spark):
    table = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0]) for i in range(9)], "vec_id bigint, embedding array<float>")
    assert [r.component for r in whitening.whiten(table).collect()] == [1] * 9
