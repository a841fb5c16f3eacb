"""A model of which customers will stop buying, learned from their orders of the year before."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.config import VALID_STATUSES
from basketry.functions.money import cents
from basketry.operators.kpi import valid_orders

HORIZON_DAYS = 180
FEATURES = ["recency", "tenure", "orders", "revenue", "recent_orders", "year_orders", "pace"]


def buying_habits(orders: DataFrame, day: dt.date, valid_statuses=VALID_STATUSES) -> DataFrame:
    """What was known of every purchasing customer on `day`, from orders before it."""
    age = F.datediff(F.lit(day), "order_date")
    per = valid_orders(orders, valid_statuses).where(F.col("order_date") < F.lit(day)).groupBy("customer_id").agg(
        F.min(age).alias("last"), F.max(age).alias("first"), F.count(F.lit(1)).alias("n"),
        F.sum(cents(F.col("total_amount"))).alias("spent"), F.count_if(age <= HORIZON_DAYS).alias("n_recent"), F.count_if(age <= 365).alias("n_year"))
    log = lambda c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))
    return per.select("customer_id", log("last").alias("recency"), log("first").alias("tenure"), log("n").alias("orders"),
                      log("spent").alias("revenue"), log("n_recent").alias("recent_orders"), log("n_year").alias("year_orders"),
                      # Silence measured in the customer's own usual gaps between orders.
                      F.log1p(F.col("last") * F.col("n") / F.greatest(F.col("first"), F.lit(30))).alias("pace"))


def with_outcome(habits: DataFrame, orders: DataFrame, day: dt.date, valid_statuses=VALID_STATUSES) -> DataFrame:
    """`habits` with `churned`: no valid order within `HORIZON_DAYS` from `day` on."""
    back = valid_orders(orders, valid_statuses).where(
        (F.col("order_date") >= F.lit(day)) & (F.col("order_date") < F.lit(day + dt.timedelta(HORIZON_DAYS)))).select(
        "customer_id").distinct().withColumn("_back", F.lit(True))
    return habits.join(back, "customer_id", "left").withColumn("churned", F.col("_back").isNull()).drop("_back")


def learn(orders: DataFrame, day: dt.date, valid_statuses=VALID_STATUSES) -> PipelineModel:
    """Fit on the same season one year before `day`, whose outcome is known by then; later orders aren't used.

    The customers of a growing shop get older from year to year, but about the same share of them leaves. So the model is fitted
    again with the churned weighted to make the mean probability on `day` last year's share. Where all customers of that time did
    the same, or there were none, one made-up customer of each kind keeps the model undecided.
    """
    past = (day - dt.timedelta(day.day == 29 and day.month == 2)).replace(year=day.year - 1)
    known = with_outcome(buying_habits(orders, past, valid_statuses), orders, past, valid_statuses).withColumn(
        "label", F.col("churned").cast("double"))
    if known.select("churned").distinct().count() < 2:
        known = known.unionByName(known.sparkSession.range(2).select(
            F.lit("").alias("customer_id"), *[F.lit(0.0).alias(c) for c in FEATURES], (F.col("id") == 1).alias("churned"), F.col("id").cast("double").alias("label")))
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
             LogisticRegression(labelCol="label", weightCol="weight", regParam=1e-3, maxIter=50)]
    first = Pipeline(stages=steps).fit(known.withColumn("weight", F.lit(1.0)))
    p = F.col("churn_probability")
    mean, slope = score(first, buying_habits(orders, day, valid_statuses)).agg(F.avg(p), F.avg(p * (1 - p))).first()
    share = known.agg(F.avg("label")).first()[0]
    weight = math.exp((share - mean) / slope) if slope else 1.0
    return Pipeline(stages=steps).fit(known.withColumn("weight", F.when(F.col("churned"), weight).otherwise(1.0)))


def score(model: PipelineModel, habits: DataFrame) -> DataFrame:
    """`habits` with `churn_probability`."""
    return model.transform(habits).withColumn("churn_probability", vector_to_array("probability")[1])


def ranking_quality(scored: DataFrame) -> DataFrame:
    """One row: customers, mean probability, share churned, and the share of (churned, other) pairs ranked right.

    Probabilities are grouped to thousandths first, so that any number of customers leaves few rows to rank.
    """
    steps = scored.groupBy(F.round(F.col("churn_probability"), 3).alias("p")).agg(
        F.count_if("churned").alias("gone"), F.count_if(~F.col("churned")).alias("back"),
        F.sum("churn_probability").alias("sum_p"))
    other = steps.select(F.col("p").alias("q"), F.col("back").alias("below"))
    right = steps.join(F.broadcast(other), F.col("q") <= F.col("p")).agg(F.sum(
        F.col("gone") * F.col("below") * F.when(F.col("q") == F.col("p"), 0.5).otherwise(1.0))).scalar()
    n = F.sum("gone") + F.sum("back")
    return steps.agg(n.alias("customers"), (F.sum("sum_p") / n).alias("mean_probability"), (F.sum("gone") / n).alias("churned_share"),
                     F.try_divide(right, F.sum("gone") * F.sum("back")).alias("ranked_right"))
