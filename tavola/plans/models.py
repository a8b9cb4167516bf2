"""Learning jobs: delivery minutes and cancellation risk, with Spark ML.

Both train on features computed by DataFrame joins and aggregates over the
cleaned tables and score with the fitted model on every executor; no row is
gathered on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions.cleaning import list_or_null
from tavola.functions.dates import weekday_sunday_first
from tavola.functions.lists import token_count
from tavola.operators.relational import dealt
from tavola.plans.couriers import delivered_rows, distinct_fixed
from tavola.sources.tables import read_tables


def _abs_error(pred: str) -> F.Column:
    return F.abs(F.col(pred) - F.col("duration"))


def delivery_minutes_model(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Predict delivery minutes from distance, order hour and weekday, and runner.

    Two least-squares models are fitted on the distinct delivered rows: a
    line in distance, and a model that adds the hour and weekday of the order
    (one-hot) and the runner's mean duration.  For each runner the model with
    the smaller summed absolute error is kept, so the overall mean absolute
    error is never worse than the distance line's.  Predictions are clipped
    at zero, which can only reduce the error of positive durations.
    """
    times = dealt(co, "order_id").groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    rows = (delivered_rows(ro).where(F.col("distance").isNotNull() & (F.col("duration") > 0))
            .join(times, "order_id", "left")
            .withColumn("hour", F.coalesce(F.hour("order_time"), F.lit(24)))
            .withColumn("weekday", F.coalesce(weekday_sunday_first("order_time"), F.lit(0)))
            .withColumn("label", F.col("duration").cast("double"))
            .checkpoint())  # the means and the rows with them both read these
    runner_mean = rows.groupBy("runner_id").agg(F.avg("label").alias("runner_mean"))
    overall = rows.agg(F.avg("label").alias("overall_mean"))
    # Both fits and the scoring pass read these rows; checkpointing them to
    # the shared checkpoint folder computes them once and cuts the lineage.
    rows = (rows.join(runner_mean, "runner_id", "left").crossJoin(F.broadcast(overall))
            .withColumn("runner_mean", F.coalesce("runner_mean", "overall_mean"))
            .checkpoint())

    line = Pipeline(stages=[
        VectorAssembler(inputCols=["distance"], outputCol="f_line"),
        LinearRegression(featuresCol="f_line", labelCol="label", predictionCol="p_line",
                         solver="normal")]).fit(rows)
    rich = Pipeline(stages=[
        OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_v", "weekday_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["distance", "runner_mean", "hour_v", "weekday_v"],
                        outputCol="f_rich"),
        LinearRegression(featuresCol="f_rich", labelCol="label", predictionCol="p_rich",
                         solver="normal", regParam=1e-6)]).fit(rows)
    scored = rich.transform(line.transform(rows)).select(
        "order_id", "runner_id", "distance", "duration",
        F.greatest(F.col("p_line"), F.lit(0.0)).alias("p_line"),
        F.greatest(F.col("p_rich"), F.lit(0.0)).alias("p_rich"))
    choice = scored.groupBy(F.col("runner_id").alias("_runner")).agg(
        (F.sum(_abs_error("p_rich")) <= F.sum(_abs_error("p_line"))).alias("use_rich"))
    return (scored.join(choice, F.col("runner_id").eqNullSafe(F.col("_runner")), "left")
            .select("order_id", "runner_id", "distance", "duration",
                    F.when(F.col("use_rich"), F.col("p_rich")).otherwise(F.col("p_line"))
                    .alias("predicted_minutes")))


def delivery_minutes_model_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_minutes_model(*read_tables(spark, root, "customer_orders", "runner_orders"))


def order_features(co: DataFrame, ro: DataFrame) -> DataFrame:
    """One row per ordered order_id: size, toppings, time, customer history, label.

    ``cancelled`` is 1 when the order has runner rows and none of them says
    it went out, 0 when one does, and null for orders not yet handed to a
    runner (the new orders to score).  Customer history counts the
    customer's earlier orders and how many of them were cancelled; it is
    built per (customer, day) first and only then accumulated over days, so
    a customer with a large share of orders is spread over many tasks.
    """
    per_order = dealt(co, "order_id").groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("pizzas"),
        F.sum(token_count(list_or_null("exclusions"))).alias("exclusions"),
        F.sum(token_count(list_or_null("extras"))).alias("extras"))
    status = distinct_fixed(ro).groupBy("order_id").agg(
        F.max(F.col("cancellation").isNull().cast("int")).alias("_delivered"))
    orders = (per_order.join(status, "order_id", "left")
              .withColumn("cancelled", (1 - F.col("_delivered")).cast("double"))
              .withColumn("day", F.to_date("order_time")))
    known = dealt(orders.where(F.col("customer_id").isNotNull() & F.col("order_time").isNotNull()),
                  "customer_id", "day", like=ro)
    in_day = (Window.partitionBy("customer_id", "day").orderBy("order_time", "order_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    known = (known.withColumn("_before_in_day", F.count(F.lit(1)).over(in_day))
             .withColumn("_cancel_in_day", F.coalesce(F.sum("cancelled").over(in_day), F.lit(0.0))))
    days = known.groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("cancelled"), F.lit(0.0)).alias("_c"))
    over_days = (Window.partitionBy("customer_id").orderBy("day")
                 .rowsBetween(Window.unboundedPreceding, -1))
    days = dealt(days, "customer_id", like=ro).select(
        "customer_id", "day",
        F.coalesce(F.sum("_n").over(over_days), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_c").over(over_days), F.lit(0.0)).alias("_c_before"))
    history = known.join(days, ["customer_id", "day"]).select(
        "order_id",
        (F.col("_n_before") + F.col("_before_in_day")).alias("prior_orders"),
        (F.col("_c_before") + F.col("_cancel_in_day")).alias("prior_cancelled"))
    return (orders.join(history, "order_id", "left").select(
        "order_id", "customer_id", "order_time", "pizzas", "exclusions", "extras",
        F.coalesce(F.hour("order_time"), F.lit(24)).alias("hour"),
        F.coalesce(weekday_sunday_first("order_time"), F.lit(0)).alias("weekday"),
        F.coalesce("prior_orders", F.lit(0)).cast("double").alias("prior_orders"),
        F.coalesce(F.try_divide("prior_cancelled", "prior_orders"), F.lit(0.0)).alias("prior_cancel_rate"),
        "cancelled"))


def cancellation_model(co: DataFrame, ro: DataFrame) -> DataFrame:
    """Fit a logistic model of cancellation on handed-over orders and score
    every order, including new ones that no runner has yet."""
    # Fitting and scoring both read the features; checkpoint them once.
    features = order_features(co, ro).checkpoint()
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_v", "weekday_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["pizzas", "exclusions", "extras", "prior_orders",
                                   "prior_cancel_rate", "hour_v", "weekday_v"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="cancelled", regParam=0.01,
                           maxIter=50)])
    model = pipeline.fit(features.where(F.col("cancelled").isNotNull()))
    scored = model.transform(features)
    return scored.select(
        "order_id", "customer_id", "order_time",
        F.col("cancelled").isNull().alias("is_new"),
        F.col("cancelled").cast("int").alias("cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"))


def cancellation_model_job(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_model(*read_tables(spark, root, "customer_orders", "runner_orders"))
