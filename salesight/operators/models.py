"""Statistical models over the joined sales and the weather snapshot.

Fits are expressed as aggregates wherever the model allows it: least squares
and correlation need only second moments, which Spark's ``covar_pop`` and
``var_pop`` compute in one distributed pass with numerically stable merges,
and the 2x2 solve happens in column expressions on that one-row result. The
forecast is an exponentially weighted sum per product, so it needs neither a
dense month grid nor a sequential pass. k-means and the repeat-purchase
classifier use Spark MLlib.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesight.functions import month_label, month_start, to_money

KMEANS_K = 4
KMEANS_SEED = 7
SMOOTHING = 0.5


# -- k-means segmentation --------------------------------------------------------------


def customer_features(m: DataFrame) -> DataFrame:
    """Per customer (``m``: measures at customer grain): log spending and log line count."""
    spend = F.greatest(F.coalesce(to_money("value"), F.lit(0.0)), F.lit(0.0))
    return m.select("customer_id", F.log1p(spend).alias("x_spend"), F.log1p(F.col("n_rows").cast("double")).alias("x_rows"))


def _assign(points: DataFrame, centers: list[tuple[float, float]]) -> DataFrame:
    dist = [
        (F.col("x_spend") - F.lit(cx)) * (F.col("x_spend") - F.lit(cx)) + (F.col("x_rows") - F.lit(cy)) * (F.col("x_rows") - F.lit(cy))
        for cx, cy in centers
    ]
    best = F.least(*dist)
    cluster = F.coalesce(*[F.when(d == best, F.lit(i)) for i, d in enumerate(dist)])
    return points.withColumn("cluster", cluster.cast("int"))


def customer_kmeans(features: DataFrame, k: int = KMEANS_K, seed: int = KMEANS_SEED) -> DataFrame:
    """Assigns each customer to one of ``k`` clusters of (x_spend, x_rows).

    MLlib's k-means seeds and fits the centers; then Lloyd steps (assign to
    the nearest mean, recompute the means) run until no customer moves, so
    every customer ends nearest to its own cluster's mean. The points are
    checkpointed once to the shared folder, so each step reads them instead of
    recomputing them; only the ``k`` means travel to the driver between steps.
    """
    points = features.select("customer_id", "x_spend", "x_rows").checkpoint(eager=True)
    assembled = VectorAssembler(inputCols=["x_spend", "x_rows"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0).fit(assembled)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    assigned = _assign(points, centers)
    while True:
        means = assigned.groupBy("cluster").agg(F.avg("x_spend").alias("cx"), F.avg("x_rows").alias("cy"))
        by_cluster = {r.cluster: (r.cx, r.cy) for r in means.collect()}
        empty = [i for i in range(k) if i not in by_cluster]
        if empty:
            # An emptied cluster starts anew at a point far from the mean it belongs to.
            gap = F.pow(F.col("x_spend") - F.col("cx"), 2) + F.pow(F.col("x_rows") - F.col("cy"), 2)
            far = assigned.join(means, "cluster").select("x_spend", "x_rows", gap.alias("gap")).distinct()
            far = far.orderBy(F.desc("gap"), "x_spend", "x_rows").limit(len(empty)).collect()
            by_cluster |= {i: (p.x_spend, p.x_rows) for i, p in zip(empty, far)}
        centers = [by_cluster.get(i, centers[i]) for i in range(k)]
        moved = _assign(assigned.withColumnRenamed("cluster", "before"), centers).where("cluster <> before")
        if moved.isEmpty():
            break
        assigned = _assign(points, centers)
    return assigned.select("customer_id", "cluster", "x_spend", "x_rows")


# -- regression and correlation ---------------------------------------------------------


def quantity_regression(rows: DataFrame) -> DataFrame:
    """Ordinary least squares of quantity on an intercept, price and temperature (``rows``: y, price, temp)."""
    m = rows.agg(
        F.count("*").alias("n"),
        F.avg("y").alias("my"),
        F.avg("price").alias("mp"),
        F.avg("temp").alias("mt"),
        F.var_pop("price").alias("vpp"),
        F.var_pop("temp").alias("vtt"),
        F.covar_pop("price", "temp").alias("vpt"),
        F.covar_pop("price", "y").alias("cpy"),
        F.covar_pop("temp", "y").alias("cty"),
        F.var_pop("y").alias("vyy"),
    )
    det = F.col("vpp") * F.col("vtt") - F.col("vpt") * F.col("vpt")
    unique = (F.col("n") >= 3) & (F.col("vpp") > 0) & (F.col("vtt") > 0) & (det > F.lit(1e-12) * F.col("vpp") * F.col("vtt"))
    b_p = (F.col("vtt") * F.col("cpy") - F.col("vpt") * F.col("cty")) / det
    b_t = (F.col("vpp") * F.col("cty") - F.col("vpt") * F.col("cpy")) / det
    intercept = F.col("my") - b_p * F.col("mp") - b_t * F.col("mt")
    r2 = F.when(F.col("vyy") > 0, (b_p * F.col("cpy") + b_t * F.col("cty")) / F.col("vyy"))
    return m.select(
        F.col("n").cast("bigint"),
        F.when(unique, intercept).alias("intercept"),
        F.when(unique, b_p).alias("coef_price"),
        F.when(unique, b_t).alias("coef_temp"),
        F.when(unique, r2).alias("r2"),
    )


def correlation(rows: DataFrame, x: str, y: str) -> DataFrame:
    """Row count and Pearson correlation, NULL when n < 2 or either variance is 0."""
    agg = rows.agg(F.count("*").alias("n"), F.corr(x, y).alias("c"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return agg.select(F.col("n").cast("bigint"), F.when(ok, F.col("c")).alias("corr"))


# -- repeat purchase ---------------------------------------------------------------------


def customer_months(active: DataFrame, last_month) -> DataFrame:
    """Every (customer, month) from a customer's first purchase month to ``last_month``.

    ``active`` holds (customer_id, month_start, value, n_rows) for months with
    purchases. Each customer expands to at most the number of months in the
    history, so the grid grows with customers, not with sale lines.
    """
    first = active.groupBy("customer_id").agg(F.min("month_start").alias("first_month"))
    grid = first.select(
        "customer_id",
        F.explode(F.sequence("first_month", F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
    )
    return grid.join(active, ["customer_id", "month_start"], "left").fillna({"n_rows": 0})


def purchase_features(active: DataFrame, snapshot: DataFrame, last_month) -> DataFrame:
    """Features per (customer, month) and the label: did the customer buy in the following month."""
    grid = customer_months(active, last_month)
    history = Window.partitionBy("customer_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    ordered = Window.partitionBy("customer_id").orderBy("month_start")
    bought = (F.col("n_rows") > 0).cast("double")
    feats = grid.select(
        "customer_id",
        "month_start",
        bought.alias("bought_now"),
        F.log1p(F.col("n_rows").cast("double")).alias("log_rows_now"),
        F.log1p(F.sum("n_rows").over(history).cast("double")).alias("log_rows"),
        F.sum(bought).over(history).alias("months_active"),
        F.log1p(F.greatest(F.coalesce(to_money(F.sum("value").over(history)), F.lit(0.0)), F.lit(0.0))).alias("log_spend"),
        F.months_between("month_start", F.max(F.when(F.col("n_rows") > 0, F.col("month_start"))).over(history)).alias("months_since"),
        F.row_number().over(ordered).cast("double").alias("tenure"),
        F.lead(bought).over(ordered).alias("label"),
    )
    return feats.join(snapshot.select("customer_id", F.coalesce("main_temp", F.lit(0.0)).alias("temp")), "customer_id", "left").fillna(
        {"temp": 0.0}
    )


FEATURES = ["bought_now", "log_rows_now", "log_rows", "months_active", "log_spend", "months_since", "tenure", "temp"]


def fit_repeat_purchase(train: DataFrame):
    """A logistic regression on standardized features; returns the fitted pipeline."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(train)


def score(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("p_buy", vector_to_array("probability").getItem(1))


def auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``p_buy`` against ``label``."""
    return BinaryClassificationEvaluator(rawPredictionCol="p_buy", labelCol="label").evaluate(scored)


# -- forecasting ---------------------------------------------------------------------------


def smoothed_forecast(monthly: DataFrame, last_month, alpha: float = SMOOTHING) -> DataFrame:
    """Next-month forecast per product by simple exponential smoothing.

    ``monthly`` holds (product_id, month_start, value) for months with sales;
    months without sales count as 0. With the level started at the first
    month's value, the level after month T is the weighted sum
    ``(1-a)^(T-f) x_f + sum_{i>f} a (1-a)^(T-i) x_i``, so it is one grouped
    sum with weights from the month distance; zero months add nothing.
    """
    first = Window.partitionBy("product_id")
    rows = monthly.withColumn("first_month", F.min("month_start").over(first))
    age = F.months_between(F.lit(last_month), F.col("month_start")).cast("int")
    decay = F.pow(F.lit(1.0 - alpha), age)
    weight = F.when(F.col("month_start") == F.col("first_month"), decay).otherwise(F.lit(alpha) * decay)
    return rows.groupBy("product_id").agg(
        F.sum(to_money("value") * weight).alias("forecast"),
        (F.months_between(F.lit(last_month), F.min("month_start")).cast("int") + 1).alias("n_months"),
        F.sum(F.when(F.col("month_start") == F.lit(last_month), to_money("value"))).alias("last_value"),
    ).select(
        "product_id",
        month_label(F.add_months(F.lit(last_month), 1)).alias("forecast_month"),
        "forecast",
        "n_months",
        F.coalesce("last_value", F.lit(0.0)).alias("last_value"),
    )


__all__ = [
    "customer_features",
    "customer_kmeans",
    "quantity_regression",
    "correlation",
    "purchase_features",
    "fit_repeat_purchase",
    "score",
    "auc",
    "smoothed_forecast",
    "month_start",
]


# Reference SQL (DuckDB) for the correlation.

WEATHER_SPEND_CORRELATION_SQL = """
WITH uw AS (
  SELECT customer_id, CAST(json_extract(body, '$.main.temp') AS DOUBLE) AS t FROM weather_replies
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) = 1),
r AS (SELECT uw.t, CAST(CAST(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS VARCHAR) AS DECIMAL(18,2))
                   * quantity AS DOUBLE) AS v
      FROM sale_records s JOIN uw USING (customer_id)
      WHERE s.customer_id IN (SELECT id FROM user_records))
SELECT COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND var_pop(t) > 0 AND var_pop(v) > 0 THEN corr(t, v) END AS corr
FROM r WHERE t IS NOT NULL AND v IS NOT NULL
"""
