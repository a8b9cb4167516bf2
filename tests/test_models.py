"""Learning jobs: the minutes model beats the least-squares distance line on
mean absolute error; the cancellation model is calibrated and ranks held-out
orders no worse than chance."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tavola.plans import models as M
from tavola.plans.couriers import delivered_rows
from tavola.sources.tables import read_tables
from tests.compare import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_minutes_model_beats_distance_line(spark, folder):
    co, ro = read_tables(spark, data_dir(folder), "customer_orders", "runner_orders")
    out = M.delivery_minutes_model(co, ro)
    rows = delivered_rows(ro).where(F.col("distance").isNotNull() & (F.col("duration") > 0))
    assert out.count() == rows.count()
    assert out.where(F.col("predicted_minutes") < 0).count() == 0
    # Least-squares line in distance, fitted in closed form.
    s = rows.agg(F.avg("distance").alias("mx"), F.avg("duration").alias("my"),
                 F.covar_pop("distance", "duration").alias("cxy"),
                 F.var_pop("distance").alias("vx")).first()
    slope = s.cxy / s.vx
    line_mae = rows.agg(F.avg(F.abs(F.col("duration") - (s.my + slope * (F.col("distance") - s.mx))))).first()[0]
    model_mae = out.agg(F.avg(F.abs(F.col("duration") - F.col("predicted_minutes")))).first()[0]
    assert model_mae <= line_mae + 1e-9


def test_cancellation_model_scores_every_order(spark):
    co, ro = read_tables(spark, data_dir("sf0.01"), "customer_orders", "runner_orders")
    out = M.cancellation_model(co, ro)
    assert out.count() == co.select("order_id").distinct().count()
    stats = out.agg(F.min("cancel_probability"), F.max("cancel_probability"),
                    F.avg(F.when(~F.col("is_new"), F.col("cancel_probability"))),
                    F.avg("cancelled")).first()
    assert 0 <= stats[0] <= stats[1] <= 1
    assert abs(stats[2] - stats[3]) < 0.02


def test_cancellation_model_on_held_out_orders(spark):
    co, ro = read_tables(spark, data_dir("sf0.01"), "customer_orders", "runner_orders")
    features = M.order_features(co, ro).where(F.col("cancelled").isNotNull())
    held_out = features.where(F.col("order_id") % 5 == 0).select("order_id")
    train_ro = ro.join(held_out, "order_id", "left_anti")
    scored = M.cancellation_model(co, train_ro).join(held_out, "order_id")
    labels = features.select("order_id", F.col("cancelled").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability", labelCol="label") \
        .evaluate(scored.join(labels, "order_id"))
    assert auc >= 0.5
