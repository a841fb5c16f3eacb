"""The churn model ranks customers it hasn't seen, from orders before the day alone."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from basketry.operators import churn
from basketry.plans import jobs
from basketry.plans.shop import Shop

DAY = dt.date(2025, 7, 5)


def test_scores_rank_customers_and_use_the_past_only(spark, data_dir, tmp_path):
    orders = Shop.from_extracts(spark, f"{data_dir}/sf0.01").orders.select("customer_id", "order_date", "order_status", "total_amount")
    orders.write.parquet(f"{tmp_path}/orders")
    shop = Shop.from_clean(spark, {"orders": spark.read.parquet(f"{tmp_path}/orders")})
    scores = jobs.churn_model(shop, f"{tmp_path}/a", DAY)
    quality = spark.read.parquet(f"{tmp_path}/a/quality").first()
    assert quality.ranked_right >= 0.74 and abs(quality.mean_probability - quality.churned_share) <= 0.1
    before = shop.orders.where(F.col("order_date") < F.lit(DAY))
    model = PipelineModel.load(f"{tmp_path}/a/model")
    again = churn.score(model, churn.buying_habits(before, DAY)).select("customer_id", F.col("churn_probability").alias("p"))
    assert scores.join(again, "customer_id").where(F.abs(F.col("p") - F.col("churn_probability")) > 1e-9).count() == 0
    blind = churn.score(churn.learn(before, DAY), churn.buying_habits(before, DAY)).select("customer_id", F.col("churn_probability").alias("p"))
    assert scores.join(blind, "customer_id").where(F.abs(F.col("p") - F.col("churn_probability")) > 0.01).count() == 0


def test_shop_without_a_year_of_orders(spark):
    rows = [("C1", dt.date(2024, 1, 5), "Completed", 10.0), ("C2", dt.date(2024, 2, 1), "Shipped", 5.0)]
    orders = spark.createDataFrame(rows, "customer_id string, order_date date, order_status string, total_amount double")
    leap_day = dt.date(2024, 2, 29)
    scores = churn.score(churn.learn(orders, leap_day), churn.buying_habits(orders, leap_day)).collect()
    assert [round(r.churn_probability, 3) for r in scores] == [0.5, 0.5]
    assert churn.score(churn.learn(orders, dt.date(2025, 2, 1)), churn.buying_habits(orders, dt.date(2025, 2, 1))).count() == 2
    churn.learn(orders.limit(0), leap_day)


def test_share_ranked_right(spark):
    scored = spark.createDataFrame([(0.9, True), (0.5, True), (0.5, False), (0.1, False)], "churn_probability double, churned boolean")
    assert churn.ranking_quality(scored).first().ranked_right == (1 + 1 + 0.5 + 1) / 4
