"""Predictions from models trained on the loaded history."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans import learning
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast demand per product for the last week, which is held out from training."""
    return learning.train_forecast(Inputs(spark, folder), Lake.scratch(spark))


def stockout_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the next-day stockout probability of each in-stock SKU, scored on the last week."""
    return learning.train_stockout_risk(Inputs(spark, folder), Lake.scratch(spark))


def learned_demand_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes and drops relative to each product's level, trend and weekly seasonality."""
    return learning.find_anomalies(Inputs(spark, folder))
