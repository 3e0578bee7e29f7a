"""Learned models: return propensity of sales lines and weekly demand per stocked pair.

Both train and score on the executors. The return model is a Spark ML pipeline
(distributed logistic regression fitted on aggregated input cells); the demand
forecast is simple exponential smoothing written as a weighted sum, so fitting
it is one aggregation.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expr import week_start
from shelfwise.operators.dims import attach

UNKNOWN = "(unknown)"


# ---------------------------------------------------------------- return propensity

def _text(c: str):
    """A text input with null as its own value."""
    return F.coalesce(F.col(c), F.lit(UNKNOWN))


PRICE_BIN_RATIO = 1.25   # unit price bins grow geometrically by 25%
DISCOUNT_BIN = 0.05      # discount rate bins of five points


def return_features(sales: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Model inputs per sales line; nulls become their own category or an indicator, never a dropped row.

    All inputs are categorical or binned (price on a geometric grid, discount in
    five-point steps), so lines with the same inputs form one cell of the design."""
    lines = attach(sales, sku_dim, "sku", ["category", "brand"])
    price = F.col("unit_price").cast("double")
    price_bin = F.when(price > 0, F.floor(F.log(price) / F.lit(math.log(PRICE_BIN_RATIO))).cast("string"))
    discount_bin = F.round(F.col("discount_rate").cast("double") / F.lit(DISCOUNT_BIN)).cast("int").cast("string")
    return lines.select(
        "order_id", "sku", "store", "order_date", "return_flag",
        _text("channel").alias("f_channel"), _text("category").alias("f_category"),
        F.concat_ws("|", _text("channel"), _text("category")).alias("f_channel_category"),
        F.lower(F.trim(_text("brand"))).alias("f_brand"),
        F.coalesce(F.month("order_date").cast("string"), F.lit(UNKNOWN)).alias("f_month"),
        F.coalesce(F.col("units").cast("string"), F.lit(UNKNOWN)).alias("f_units"),
        F.coalesce(price_bin, F.lit(UNKNOWN)).alias("f_price"),
        F.coalesce(discount_bin, F.lit(UNKNOWN)).alias("f_discount"))


FEATURES = ["f_channel", "f_category", "f_channel_category", "f_brand", "f_month", "f_units", "f_price",
            "f_discount"]


def return_propensity_pipeline(reg_param: float = 1e-4, tol: float = 1e-4) -> Pipeline:
    """One-hot encoded cell inputs and a weighted logistic regression."""
    idx = StringIndexer(inputCols=FEATURES, outputCols=[f"{c}_i" for c in FEATURES], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in FEATURES], outputCols=[f"{c}_v" for c in FEATURES],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in FEATURES], outputCol="features")
    # A tolerance of 1e-4 leaves AUC and calibration unchanged on these inputs while
    # needing about half the optimizer passes of the 1e-6 default.
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=reg_param,
                            maxIter=100, tol=tol)
    return Pipeline(stages=[idx, ohe, vec, lr])


def training_cells(features: DataFrame) -> DataFrame:
    """Lines with a known return flag, reduced to one weighted row per (input cell, label).

    Weighted logistic regression on the cells has the same likelihood as on the
    lines, so training cost depends on the number of distinct cells, not on the
    number of lines."""
    labelled = features.where(F.col("return_flag").isNotNull())
    return labelled.groupBy(*FEATURES, F.col("return_flag").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))


def fit_return_propensity(sales: DataFrame, sku_dim: DataFrame) -> PipelineModel:
    """Fit the logistic return model on the labelled lines of ``sales``."""
    # The cell table is small (bounded by the distinct input combinations) and is
    # read once per optimizer iteration, so it is cached for the fit.
    cells = training_cells(return_features(sales, sku_dim)).cache()
    try:
        return return_propensity_pipeline().fit(cells)
    finally:
        cells.unpersist()


def score_returns(model: PipelineModel, sales: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Return score in [0, 1] for every line of ``sales`` (a map over the lines, no shuffle
    beyond the SKU attribute join)."""
    feats = return_features(sales, sku_dim).withColumn("weight", F.lit(1.0)).withColumn("label", F.lit(0.0))
    return model.transform(feats).select("order_id", "sku", "store", "order_date", "return_flag",
                                         vector_to_array("probability")[1].alias("return_score"))


def return_propensity_model(sales: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Fit the return model on all labelled lines and score every line."""
    return score_returns(fit_return_propensity(sales, sku_dim), sales, sku_dim)


# ---------------------------------------------------------------- weekly demand

def weekly_demand_forecast(sales: DataFrame, openings: DataFrame, cutoff: dt.date = dt.date(2024, 12, 2),
                           horizon_weeks: int = 4, alpha: float = 0.3) -> DataFrame:
    """Forecast weekly units per stocked pair for ``horizon_weeks`` Monday weeks from ``cutoff``.

    Simple exponential smoothing over the pair's weekly units before ``cutoff``
    (weeks without sales count as 0, the series starting at the first week of
    the history). Its level is a weighted sum of weekly totals with weight
    alpha * (1 - alpha)^age and (1 - alpha)^age for the first week, so weeks with
    no sales need no rows and the fit is a single grouped sum."""
    hist = sales.where(F.col("order_date") < F.lit(cutoff))
    first = hist.agg(F.min("order_date")).first()[0]
    pairs = openings.select("sku", "store").distinct()
    last_week = cutoff - dt.timedelta(days=7)
    if first is None:
        level = pairs.withColumn("level", F.lit(0.0))
    else:
        start = first - dt.timedelta(days=first.weekday())
        weekly = hist.groupBy("sku", "store", week_start("order_date").alias("wk")).agg(
            F.coalesce(F.sum("units"), F.lit(0)).cast("double").alias("u"))
        age = (F.datediff(F.lit(last_week), "wk") / 7).cast("int")
        weight = F.when(F.col("wk") == F.lit(start), F.pow(F.lit(1 - alpha), age)).otherwise(
            F.lit(alpha) * F.pow(F.lit(1 - alpha), age))
        level = weekly.groupBy("sku", "store").agg(F.sum(F.col("u") * weight).alias("level"))
        level = pairs.join(level, ["sku", "store"], "left")
    weeks = F.sequence(F.lit(cutoff), F.lit(cutoff + dt.timedelta(days=7 * (horizon_weeks - 1))),
                       F.expr("interval 7 days"))
    return level.select("sku", "store", F.explode(weeks).alias("week_start"),
                        F.greatest(F.coalesce("level", F.lit(0.0)), F.lit(0.0)).alias("forecast_units"))
