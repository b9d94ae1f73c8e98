"""What customers buy: features, cohorts, products bought together, segments and churn.

All of it starts from the cleaned sales table. Sales are summed per customer and
product, category or month before anything is compared, so a customer with a
large share of the rows is combined on every task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.dates import sale_day
from salesflow.schema import COMPLETED_STATUSES
from salesflow.sources.tables import stored


def customer_features(cleaned: DataFrame) -> DataFrame:
    """One row per customer: counts, exact revenue, favourite category, mean rating and first and last day.

    The favourite category is the one with the largest revenue, the first by name
    among equals. Dates that are no real day count for neither first nor last.
    """
    per_product = cleaned.select("*", sale_day().alias("day")).groupBy("customer_id", "category", "product_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("order_status").isin(*COMPLETED_STATUSES)).alias("completed"),
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"),
        F.sum("rating").alias("ratings"), F.count("rating").alias("rated"),
        F.min("day").alias("first_date"), F.max("day").alias("last_date"))
    per_category = per_product.groupBy("customer_id", "category").agg(
        *(F.sum(c).alias(c) for c in ("n", "completed", "quantity", "revenue", "ratings", "rated")),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    products = per_product.groupBy("customer_id").agg(F.count_distinct("product_name").alias("product_count"))
    whole = per_category.groupBy("customer_id").agg(
        F.sum("n").alias("transaction_count"), F.sum("completed").alias("completed_count"),
        F.sum("quantity").alias("total_quantity"), F.sum("revenue").cast("double").alias("total_revenue"),
        F.min(F.struct((-F.col("revenue")).alias("less"), "category")).alias("top"),
        F.expr("try_divide(sum(ratings), sum(rated))").alias("avg_rating"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    return whole.join(products, "customer_id").select(
        "customer_id", "transaction_count", "completed_count", "total_quantity", "total_revenue", "product_count",
        F.col("top.category").alias("top_category"), "avg_rating", "first_date", "last_date")


def retention_cohorts(cleaned: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: customers who came back, their share, and what they spent."""
    months = cleaned.select("customer_id", "revenue", F.trunc(sale_day(), "month").alias("month")).where("month IS NOT NULL")
    active = months.groupBy("customer_id", "month").agg(F.sum("revenue").alias("revenue"))
    cohorts = active.select("*", F.min("month").over(Window.partitionBy("customer_id")).alias("cohort"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = cohorts.groupBy("cohort", since.cast("bigint").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("double").alias("total_revenue"))
    # All of a cohort bought in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return counts.select(F.substring(F.col("cohort").cast("string"), 1, 7).alias("cohort_month"), "months_since", "active_customers",
                         size.alias("cohort_size"), (F.col("active_customers") / size).alias("retention"), "total_revenue")


# Products of one customer that one task pairs with the customer's others.
PAIRED_AT_ONCE = 1000


def products_bought_together(cleaned: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Pairs of products that at least `min_share` of all customers have bought both of, with their lift.

    Products that fewer customers have bought can't be in such a pair and go first. A
    customer with very many products is dealt over several tasks.
    """
    baskets = stored(cleaned.select("customer_id", "product_name").distinct(), "baskets")
    customers = float(baskets.agg(F.count_distinct("customer_id")).first()[0] or 1)
    popular = baskets.groupBy("product_name").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") / customers >= min_share)
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("customer_id")) / PAIRED_AT_ONCE)
    kept = baskets.join(popular, "product_name").select("*", parts.alias("parts"))
    left = kept.withColumn("part", F.expr("pmod(xxhash64(product_name), parts)"))
    right = kept.withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
    pairs = left.alias("a").join(right.alias("b"), ["customer_id", "part"]).where("a.product_name < b.product_name")
    counts = pairs.groupBy(F.col("a.product_name").alias("product_a"), F.col("b.product_name").alias("product_b")).agg(
        F.count(F.lit(1)).alias("customers_both"), F.max("a.customers").alias("customers_a"), F.max("b.customers").alias("customers_b"))
    return counts.where(F.col("customers_both") / customers >= min_share).withColumn(
        "lift", F.col("customers_both") * customers / (F.col("customers_a") * F.col("customers_b")))


# Segments ------------------------------------------------------------------------

# Customers that the first centres are looked for among, and how often.
SAMPLE, STARTS = 20_000, 20
# Coordinates are whole numbers of millionths, whose sums don't depend on the order of adding.
MICRO = 1_000_000
MOST_ROUNDS = 200


def segment_customers(features: DataFrame, k: int = 3, seed: int = 0) -> DataFrame:
    """Group customers into at most `k` segments of similar activity, spending and recency, by k-means.

    Takes the columns of `customer_features`. The logarithms of transactions and
    revenue and the last day, each scaled to mean 0 and deviation 1, place a
    customer. Centres come from the best of several starts on a sample of fixed
    size, chosen by a hash of customer_id, and are then moved over all customers
    until they rest. Segments are numbered by mean revenue, the largest first. The
    same customers give the same segments however they are stored.
    """
    day = f"datediff(last_date, DATE '1970-01-01') * {MICRO}L"
    points = stored(features.selectExpr(
        "customer_id", "transaction_count", "total_revenue", "last_date",
        f"cast(round(ln(transaction_count) * {MICRO}) AS bigint) AS x0",
        f"cast(round(ln(1 + total_revenue) * {MICRO}) AS bigint) AS x1", f"{day} AS x2"), "customer-points")
    axes = ["x0", "x1", "x2"]
    wide = {x: F.col(x).cast("decimal(38,0)") for x in axes}
    sums = points.agg(F.count(F.lit(1)).alias("n"), F.count("x2").alias("dated"), *(F.sum(wide[x]).alias(x) for x in axes),
                      *(F.sum(wide[x] * wide[x]).alias(f"{x}_squared") for x in axes)).first()
    if not sums.n:
        return points.select("customer_id", F.lit(1).cast("bigint").alias("segment"), "transaction_count", "total_revenue", "last_date")
    known = {"x0": sums.n, "x1": sums.n, "x2": sums.dated}
    mean = {x: int(sums[x]) / known[x] if known[x] else 0.0 for x in axes}
    # Customers without a day stand at the mean, which leaves the sum of squared distances as it is.
    spread = {x: math.sqrt(max(0, known[x] * int(sums[f"{x}_squared"]) - int(sums[x]) ** 2) / known[x] / sums.n) if known[x] else 0.0 for x in axes}
    scale = [1 / spread[x] if spread[x] else 0.0 for x in axes]
    points = points.withColumn("x2", F.coalesce("x2", F.lit(round(mean["x2"]))))

    share = min(1.0, SAMPLE / sums.n)
    order = F.xxhash64("customer_id", F.lit(seed))
    sample = points.where(F.pmod(order, F.lit(MICRO)) < share * MICRO).orderBy(order, "customer_id").select(*axes).toPandas().to_numpy(float)
    centres = best_centres((sample if len(sample) else np.array([list(mean.values())])) * scale, k, np.random.default_rng(seed))

    def nearest(centres: np.ndarray) -> Column:
        away = [" + ".join(f"power({x} * {s!r}D - ({c!r}D), 2)" for x, s, c in zip(axes, scale, centre)) for centre in centres.tolist()]
        return F.expr(f"array_min(array({', '.join(f'struct({d} AS d, {i} AS i)' for i, d in enumerate(away))})).i")

    for _ in range(MOST_ROUNDS):
        found = points.groupBy(nearest(centres).alias("i")).agg(F.count(F.lit(1)).alias("n"), *(F.sum(wide[x]).alias(x) for x in axes),
                                                                F.sum(F.col("total_revenue").cast("decimal(38,2)")).alias("revenue")).collect()
        found.sort(key=lambda r: (-r.revenue / r.n, r.i))  # one row per segment
        moved = np.array([[int(r[x]) / r.n * s for x, s in zip(axes, scale)] for r in found])
        if moved.shape == centres.shape and np.allclose(moved, centres, rtol=0, atol=1e-9):
            break
        centres = moved
    return points.select("customer_id", (nearest(centres) + 1).cast("bigint").alias("segment"), "transaction_count", "total_revenue", "last_date")


def best_centres(points: np.ndarray, k: int, draw: np.random.Generator) -> np.ndarray:
    """Centres with the least sum of squared distances over several starts, each spread out at first."""
    def distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(2)

    best = (math.inf, points[:1])
    for _ in range(STARTS):
        centres = points[draw.integers(len(points), size=1)]
        while len(centres) < k and (far := distances(centres).min(1)).sum() > 0:
            centres = np.vstack([centres, points[draw.choice(len(points), p=far / far.sum())]])
        for _ in range(MOST_ROUNDS):
            own = distances(centres).argmin(1)
            moved = np.array([points[own == i].mean(0) for i in np.unique(own)])
            if moved.shape == centres.shape and np.allclose(moved, centres, rtol=0, atol=1e-9):
                break
            centres = moved
        best = min(best, (distances(centres).min(1).sum(), centres), key=lambda b: b[0])
    return best[1]


# Churn ------------------------------------------------------------------------------

# Sales of a customer beyond this number make no further difference.
MANY_SALES = 50


def predict_churn(cleaned: DataFrame, cutoff: dt.date = dt.date(2024, 9, 30), horizon: int = 92) -> DataFrame:
    """For every customer with a sale up to `cutoff`, whether they buy again within `horizon` days, and how likely not.

    The model learns how customers went on after an earlier cutoff, one horizon
    before, so no sale after `cutoff` has a part in it. Both times it sees the same
    length of history. It is a logistic regression on the number of recent
    sales and the weeks since the last, fitted to counts of alike customers: few
    rows in a fixed order, so equal sales give equal probabilities.
    """
    days = stored(cleaned.select("customer_id", sale_day().alias("day")).where("day IS NOT NULL").groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("n")), "sale-days")
    earlier = cutoff - dt.timedelta(days=horizon)
    first = days.where(F.col("day") <= F.lit(cutoff)).agg(F.min("day")).first()[0]
    history = (earlier - first).days if first is not None and first < earlier else horizon

    def customers(at: dt.date) -> DataFrame:
        ago = F.datediff(F.lit(at), "day")
        sales = days.groupBy("customer_id").agg(
            F.min(F.when(ago >= 0, ago)).alias("last"), F.sum(F.when(ago.between(0, history), F.col("n"))).alias("n"),
            (F.count_if(ago.between(-horizon, -1)) == 0).alias("churned")).where("last IS NOT NULL")
        return sales.select("customer_id", "churned", F.least(F.coalesce("n", F.lit(0)), F.lit(MANY_SALES)).cast("double").alias("sales"),
                            F.least(F.floor(F.col("last") / 7), F.lit(history // 7 + 1)).cast("double").alias("weeks"))

    shape = ["sales", "few", "weeks"]
    shaped = VectorAssembler(inputCols=shape, outputCol="features")

    def with_features(rows: DataFrame) -> DataFrame:
        return shaped.transform(rows.withColumn("few", F.log1p("sales")))

    alike = customers(earlier).groupBy("sales", "weeks", F.col("churned").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    totals = {r.label: r.weight for r in alike.groupBy("label").agg(F.sum("weight").alias("weight")).collect()}
    now = customers(cutoff)
    if len(totals) < 2:  # nothing to tell apart
        likely = F.lit((totals.get(1.0, 0.0) + 1) / (sum(totals.values()) + 2))
        return now.select("customer_id", "churned", likely.alias("churn_probability"))
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(
        with_features(alike.coalesce(1).sortWithinPartitions("sales", "weeks", "label")))
    return model.transform(with_features(now)).select(
        "customer_id", "churned", F.round(vector_to_array("probability")[1], 9).alias("churn_probability"))
