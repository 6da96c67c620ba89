"""How well a model would have done: ranked scores against outcomes, and forecasts from past months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesight.functions import month_label, to_money
from salesight.operators.models import SMOOTHING
from salesight.operators.ranks import with_position

DECILES = 10


def judged_scores(scored: DataFrame) -> DataFrame:
    """Calibration per score decile, the highest scores first, and the area under the ROC curve in each row.

    ``scored`` has a ``score`` and ``bought`` (boolean) per customer. The first
    deciles take one customer more where they can't be equal; equal scores fall on
    either side of a border. The area is the share of pairs of a buyer and another
    customer in which the buyer scores higher, equal scores counting half: the
    sum of the buyers' mean ranks tells it without forming pairs.
    """
    ranked = with_position(scored.select("score", "bought"), F.col("score")).checkpoint()
    ties = ranked.groupBy("score").agg(F.avg("position").alias("rank"), F.count_if("bought").alias("buyers"), F.count("*").alias("n"))
    total = ties.agg(F.sum("n").alias("n"), F.sum("buyers").alias("buyers"), F.sum(F.col("rank") * F.col("buyers")).alias("ranks")).first()
    if not total.n:
        return ranked.select(*[F.lit(None).cast(t).alias(c) for c, t in COLUMNS.items()])
    pairs = total.buyers * (total.n - total.buyers)
    auc = (total.ranks - total.buyers * (total.buyers + 1) / 2) / pairs if pairs else None

    size, larger = divmod(total.n, DECILES)
    place = F.lit(total.n) - F.col("position")  # from 0, the highest score first
    in_larger = F.floor(place / (size + 1))
    decile = F.when(place < larger * (size + 1), in_larger).otherwise(larger + F.floor((place - larger * (size + 1)) / max(size, 1))) + 1
    return ranked.groupBy(decile.cast("int").alias("decile")).agg(
        F.count("*").alias("n_customers"),
        F.count_if("bought").alias("n_buyers"),
        F.avg("score").alias("mean_score"),
        (F.count_if("bought") / F.count("*")).alias("buyer_rate"),
        F.lit(auc).cast("double").alias("auc"),
    )


COLUMNS = {"decile": "int", "n_customers": "bigint", "n_buyers": "bigint", "mean_score": "double", "buyer_rate": "double", "auc": "double"}


def backtest(monthly: DataFrame, months: list[dt.date], alpha: float = SMOOTHING) -> DataFrame:
    """For each month: the error of exponential smoothing from the months before it, and of repeating the last one.

    ``monthly`` holds ``product_id, month_start, value`` (cents) for months with
    sales; others count as 0. Every month is forecast in the same pass: a product's
    history goes to each of ``months`` that it precedes.
    """
    first = monthly.groupBy("product_id").agg(F.min("month_start").alias("first_month"))
    targets = F.array(*[F.lit(m) for m in months])
    history = monthly.join(first, "product_id").withColumn("month", F.explode(F.filter(targets, lambda m: m > F.col("month_start"))))
    age = F.months_between("month", "month_start").cast("int") - 1
    weight = F.pow(F.lit(1.0 - alpha), age) * F.when(F.col("month_start") == F.col("first_month"), 1.0).otherwise(alpha)
    value = F.coalesce(to_money("value"), F.lit(0.0))
    forecasts = history.groupBy("product_id", "month").agg(
        F.sum(weight * value).alias("forecast"), F.sum(F.when(age == 0, value).otherwise(0.0)).alias("naive")
    )
    actual = monthly.select("product_id", F.col("month_start").alias("month"), value.alias("actual"))
    both = forecasts.join(actual, ["product_id", "month"], "left").fillna({"actual": 0.0})
    error = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual"), 2)))
    judged = both.groupBy("month").agg(
        F.count("*").alias("n_products"),
        F.sum("actual").alias("actual_sum"),
        F.sum("forecast").alias("forecast_sum"),
        error("forecast").alias("rmse"),
        error("naive").alias("naive_rmse"),
    )
    return judged.select(month_label("month").alias("month"), "n_products", F.col("actual_sum").alias("actual"), F.col("forecast_sum").alias("forecast"), "rmse", "naive_rmse")
