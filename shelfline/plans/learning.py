"""Train and save the models with the last week as a holdout set, and run batch inference."""

import datetime as dt
import logging
from collections.abc import Collection
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.models.demand import DemandModel
from shelfline.models.stockout import (
    LOOKBACK_DAYS,
    StockoutModel,
    evaluate_predictions,
    build_stockout_examples,
)
from shelfline.operators.business_dates import date_range
from shelfline.operators.demand import daily_demand, daily_balance_from_orders
from shelfline.operators.frames import create_local_df
from shelfline.session import checkpoint_dataframe, run_concurrently
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs

log = logging.getLogger(__name__)

TEST_DAYS = 7


def train_forecast(inputs: Inputs, lake: Lake) -> DataFrame:
    """Fit and save the demand model, and return its forecasts for the holdout week.

    The model is evaluated against ``baseline``, the demand seven days earlier.
    """
    demand = checkpoint_dataframe(daily_demand(inputs.orders()))
    test_dates = _get_test_dates(demand)
    train_df = _filter_known_products(demand, inputs).filter(
        ~F.col("business_date").isin(test_dates)
    )
    model = DemandModel(lake.demand_models.log(DemandModel.fit(train_df).parameters))

    def get_lagged_demand(lag_days: int, column_name: str) -> DataFrame:
        shifted_date = F.date_add("business_date", lag_days).alias("business_date")
        lagged = demand.select(
            "sku", shifted_date, F.greatest("total_demand", F.lit(0)).alias(column_name)
        )
        return lagged.filter(F.col("business_date").isin(test_dates))

    predictions = (
        model.forecast(test_dates)
        .join(get_lagged_demand(0, "actual"), ["sku", "business_date"], "left")
        .join(get_lagged_demand(7, "baseline"), ["sku", "business_date"], "left")
        .fillna(0, ["actual", "baseline"])
        .select("sku", "business_date", "actual", "baseline", "forecast")
    )
    metrics = predictions.agg(
        F.count("*").alias("forecasts"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("model_error"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
    )
    log.info(
        "Demand forecast test: %s", lake.forecast_quality.log(metrics).first().asDict()
    )
    return predictions


def forecast_demand(lake: Lake, dates: list[dt.date]) -> DataFrame:
    """Forecast ``dates`` with the latest saved model, without reading any history."""
    return DemandModel(lake.demand_models.latest()).forecast(dates)


def find_anomalies(inputs: Inputs) -> DataFrame:
    """Return the days on which a product's demand was an outlier for that product."""
    demand = checkpoint_dataframe(
        _filter_known_products(daily_demand(inputs.orders()), inputs)
    )
    return DemandModel.fit_ordinary_days(demand).unusual_days(demand)


def train_stockout_risk(inputs: Inputs, lake: Lake) -> DataFrame:
    """Fit and save the stock-out model, and return its scores for the holdout week."""
    stock = inputs.stock()
    examples = build_stockout_examples(
        daily_balance_from_orders(inputs.orders(), stock)
    )
    labelled, test_dates = run_concurrently(
        inputs.spark,
        lambda: checkpoint_dataframe(examples.filter(F.col("ran_out").isNotNull())),
        lambda: _get_test_dates(stock.filter(F.col("sku").isNotNull())),
    )
    is_holdout = F.date_add("business_date", 1).isin(test_dates)
    model = StockoutModel.fit(labelled.filter(~is_holdout))
    model_table = lake.stockout_models
    model_table.log(create_local_df(inputs.spark, [asdict(model)], model_table.schema))
    predictions = model.score(labelled.filter(is_holdout))
    metrics = lake.stockout_quality.log(evaluate_predictions(predictions))
    log.info("Stock-out risk test: %s", metrics.first().asDict())
    return predictions


def score_stockout_risk(
    inputs: Inputs, lake: Lake, dates: Collection[dt.date]
) -> DataFrame:
    """Score the SKUs in stock on ``dates`` with the latest saved model, using only recent data."""
    model = StockoutModel(**lake.stockout_models.latest().first().asDict())
    input_dates = date_range(
        min(dates) - dt.timedelta(LOOKBACK_DAYS), max(dates) + dt.timedelta(1)
    )
    examples = build_stockout_examples(
        daily_balance_from_orders(inputs.orders(input_dates), inputs.stock(input_dates))
    )
    return model.score(examples.filter(F.col("business_date").isin(list(dates))))


def _get_test_dates(df: DataFrame) -> list[dt.date]:
    max_date = df.agg(F.max("business_date")).first()[0]
    return (
        date_range(max_date - dt.timedelta(TEST_DAYS - 1), max_date) if max_date else []
    )


def _filter_known_products(demand: DataFrame, inputs: Inputs) -> DataFrame:
    return demand.join(
        inputs.products(), F.col("sku") == F.col("product_id"), "left_semi"
    )
