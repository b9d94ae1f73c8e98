"""Segments, churn and product pairs: quality limits, repeatability and odd customers."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from salesflow.operators import cleaning, customers
from salesflow.sources.tables import read_table, stored

CUTOFF = dt.date(2024, 9, 30)


@pytest.fixture(scope="module")
def cleaned(spark):
    return stored(cleaning.clean_sales(read_table(spark, data_dir("sf0.01"), "txn_lines")), "cleaned")


def ranked_above(score, churned):
    """The chance that a churned customer scores higher than another, ties counting half."""
    order, place, size = np.unique(score, return_inverse=True, return_counts=True)
    rank = (np.cumsum(size) - (size - 1) / 2)[place]
    n = churned.sum()
    return (rank[churned].sum() - n * (n + 1) / 2) / (n * (len(churned) - n))


def test_churn_is_predicted_within_limits_from_earlier_sales_alone(cleaned):
    found = customers.predict_churn(cleaned, CUTOFF).toPandas().sort_values("customer_id")
    day = customers.sale_day()
    before = cleaned.where(day <= F.lit(CUTOFF))
    counts = before.groupBy("customer_id").count().toPandas().sort_values("customer_id")
    churned, likely = found["churned"].to_numpy(), found["churn_probability"].to_numpy()
    assert found["customer_id"].tolist() == counts["customer_id"].tolist() and len(found) >= 2000
    assert likely.min() >= 0 and likely.max() <= 1
    assert ranked_above(likely, churned) >= ranked_above(-counts["count"].to_numpy(), churned) - 0.03
    share = churned.mean()
    assert ((likely - churned) ** 2).mean() <= 1.03 * share * (1 - share)
    # Without later sales, and in another order, the probabilities are the same.
    again = customers.predict_churn(before.repartition(7, "product_name"), CUTOFF).toPandas().sort_values("customer_id")
    assert again["churn_probability"].tolist() == found["churn_probability"].tolist() and again["churned"].all()


def test_churn_without_history_or_customers(cleaned):
    first = cleaned.agg(F.min(customers.sale_day())).first()[0]
    early = customers.predict_churn(cleaned, first).collect()
    assert early and len({r.churn_probability for r in early}) == 1
    assert customers.predict_churn(cleaned.limit(0), CUTOFF).count() == 0


def test_segments_are_near_the_least_sum_of_squares_and_repeatable(cleaned):
    features = customers.customer_features(cleaned)
    found = customers.segment_customers(features, k=3).toPandas().sort_values("customer_id")
    days = found["last_date"].map(lambda d: d.toordinal()).to_numpy(float)
    points = np.column_stack([np.log(found["transaction_count"]), np.log1p(found["total_revenue"]), days])
    points = (points - points.mean(0)) / points.std(0)
    segment = found["segment"].to_numpy()
    centres = np.array([points[segment == s].mean(0) for s in (1, 2, 3)])
    away = ((points[:, None] - centres) ** 2).sum(2)
    least = min(((points[:, None] - customers.best_centres(points, 3, np.random.default_rng(s))) ** 2).sum(2).min(1).sum() for s in range(5))
    assert away[np.arange(len(points)), segment - 1].sum() <= 1.05 * least
    assert (away.argmin(1) + 1 != segment).mean() <= 0.01
    means = found.groupby("segment")["total_revenue"].mean()
    assert means.is_monotonic_decreasing
    again = customers.segment_customers(features.repartition(5, "last_date"), k=3).toPandas().sort_values("customer_id")
    assert again["segment"].tolist() == segment.tolist()


def test_segments_of_few_and_equal_customers(spark):
    schema = "customer_id string, transaction_count bigint, total_revenue double, last_date date"
    day = dt.date(2024, 1, 1)
    rows = [("a", 1, 5.0, day), ("b", 1, 5.0, day), ("c", 9, 900.0, None), ("d", 9, 900.0, None)]
    found = {r.customer_id: r.segment for r in customers.segment_customers(spark.createDataFrame(rows, schema), k=3).collect()}
    assert found == {"a": 2, "b": 2, "c": 1, "d": 1}
    assert {r.segment for r in customers.segment_customers(spark.createDataFrame(rows[:2], schema)).collect()} == {1}
    assert customers.segment_customers(spark.createDataFrame([], schema)).count() == 0


def test_a_customer_with_very_many_products_is_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(customers, "PAIRED_AT_ONCE", 4)
    draw = random.Random(3)
    baskets = {f"c{i}": draw.sample(range(30), 3) for i in range(20)} | {"all": list(range(30))}
    rows = [(c, f"p{p:02}") for c, products in baskets.items() for p in products * 2]
    found = customers.products_bought_together(spark.createDataFrame(rows, "customer_id string, product_name string"), 2 / 21).collect()
    want = {}
    for products in baskets.values():
        for a in products:
            for b in products:
                if a < b:
                    want[f"p{a:02}", f"p{b:02}"] = want.get((f"p{a:02}", f"p{b:02}"), 0) + 1
    assert {(r.product_a, r.product_b): r.customers_both for r in found} == {k: n for k, n in want.items() if n >= 2}
