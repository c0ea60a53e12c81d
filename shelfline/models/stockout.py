"""Logistic regression for the probability that an in-stock SKU is out of stock the next day."""

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.quantities import zero_if_null
from shelfline.session import cached

FEATURES = (
    "log_stock",
    "usual_stock",
    "peak_stock",
    "usual_fall",
    "last_fall",
    "usual_demand",
    "last_demand",
    "days_out",
)

LOOKBACK_DAYS = 28


def build_stockout_examples(balance: DataFrame) -> DataFrame:
    """Return the in-stock rows of a ``daily_balance`` with ``FEATURES`` and the label ``ran_out``.

    Features use only the current and earlier days. The label is null if the next day has no stock
    count.
    """
    sku_window = Window.partitionBy("sku").orderBy(F.unix_date("business_date"))
    lookback_window = sku_window.rangeBetween(1 - LOOKBACK_DAYS, 0)
    stock = F.col("stock")
    depletion = F.col("fall")
    demand = F.greatest("total_demand", F.lit(0))

    def stock_at_offset(days: int) -> Column:
        return F.max(stock).over(sku_window.rangeBetween(days, days))

    def normalise_by_stock(amount: Column) -> Column:
        return zero_if_null(F.try_divide(amount, amount + stock))

    features = {
        "log_stock": F.log1p(stock),
        "usual_stock": normalise_by_stock(F.avg(stock).over(lookback_window)),
        "peak_stock": normalise_by_stock(F.max(stock).over(lookback_window)),
        "usual_fall": normalise_by_stock(F.avg(depletion).over(lookback_window)),
        "last_fall": normalise_by_stock(depletion),
        "usual_demand": normalise_by_stock(F.avg(demand).over(lookback_window)),
        "last_demand": normalise_by_stock(demand),
        "days_out": F.count_if(stock == 0).over(lookback_window)
        / (F.count(stock).over(lookback_window) + 2),
    }
    counted_stock = F.when(
        F.col("counted"), F.greatest("available_stock", F.lit(0)).cast("double")
    )
    return (
        balance.withColumn("stock", counted_stock)
        .withColumn(
            "fall", F.when(stock_at_offset(-1) > stock, stock_at_offset(-1) - stock)
        )
        .withColumns({**features, "ran_out": stock_at_offset(1) == 0})
        .filter(stock > 0)
        .select("business_date", "sku", "available_stock", "ran_out", *FEATURES)
    )


@dataclass(frozen=True)
class StockoutModel:
    """Linear model of the log odds of a stock-out: an intercept and one weight per feature."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> "StockoutModel":
        """Fit on labelled examples. If either class is missing, fit only the smoothed base rate."""
        label = F.col("ran_out")
        positives, negatives = examples.agg(
            F.count_if(label), F.count_if(~label)
        ).first()
        if not positives or not negatives:
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        assembled = VectorAssembler(
            inputCols=[*FEATURES], outputCol="features"
        ).transform(examples)
        # Iteratively reweighted least squares needs a few passes over the data; L-BFGS needs dozens.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-4
        )
        with cached(
            assembled.select("features", label.cast("double").alias("label"))
        ) as training:
            model = regression.fit(training)
        # Round for reproducibility: task completion order affects the last digits.
        weights = (round(float(weight), 6) for weight in model.coefficients)
        return cls(round(model.intercept, 6), dict(zip(FEATURES, weights)))

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` and drop the feature columns."""
        terms = (F.col(name) * weight for name, weight in sorted(self.weights.items()))
        log_odds = sum(terms, F.lit(self.intercept))
        return examples.withColumn("probability", 1 / (1 + F.exp(-log_odds))).drop(
            *FEATURES
        )


def evaluate_predictions(predictions: DataFrame, num_bins: int = 10_000) -> DataFrame:
    """Return one row with the approximate ROC AUC, mean probability and observed stock-out rate.

    Probabilities are grouped into ``num_bins`` bins, and those in the same bin count as ties.
    """
    label = F.col("ran_out")
    positives = F.col("positives")
    negatives = F.col("negatives")
    bins = predictions.groupBy(
        F.floor(F.col("probability") * num_bins).alias("level")
    ).agg(
        F.count_if(label).alias("positives"),
        F.count_if(~label).alias("negatives"),
        F.sum("probability").alias("expected"),
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    example_count = F.sum(positives + negatives)
    pair_count = F.sum(positives) * F.sum(negatives).cast("double")
    return bins.withColumn("outranked", negatives_below).agg(
        zero_if_null(example_count).alias("examples"),
        F.try_divide(F.sum(positives * F.col("outranked")), pair_count).alias(
            "estimated_roc_area"
        ),
        F.try_divide(F.sum("expected"), example_count).alias("mean_probability"),
        F.try_divide(F.sum(positives), example_count).alias("share_ran_out"),
    )
