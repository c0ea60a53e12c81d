"""Baseline demand model per SKU, with a level, a trend and weekly seasonality.

The model uses the square root of demand, which limits the influence of bulk orders and stabilises
the variance across high- and low-volume days. All SKUs are fitted at once with grouped
aggregations over one row per SKU and date, and the fitted parameters are stored as a DataFrame.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.quantities import zero_if_null
from shelfline.operators.business_dates import date_array
from shelfline.policy import DEFAULT_THRESHOLDS
from shelfline.session import checkpoint_dataframe

# Values are clipped to this many standard deviations from the SKU's mean before fitting.
_CLIP_THRESHOLD = 2.5
# Slopes within this many standard errors of zero are set to zero; larger ones are shrunk.
_MIN_TREND_T_STATISTIC = 2.0
# Weeks of history at which SKU-level and chain-wide weekday seasonality have equal weight.
_PRIOR_WEEKS = 10
# Lower bound on demand noise: the standard deviation of the square root of a Poisson count.
_MIN_STDDEV = 0.5
# Converts the median absolute deviation (MAD) of normal noise to its standard deviation.
_MAD_TO_STDDEV = 1.4826
# Days more than this many robust standard deviations from the SKU's median are outliers.
_OUTLIER_THRESHOLD = 3.0
# Square-root demand above this multiple of the SKU's median is excluded from weekday seasonality.
_WEEKDAY_OUTLIER_THRESHOLD = 2.5
# Weight of the standard deviation pooled across all SKUs, in days of a SKU's own history.
_PRIOR_DAYS = 3


@dataclass(frozen=True)
class DemandModel:
    """Fitted ``parameters``, one row per SKU: ``days, centre, level, slope, weekdays, spread``."""

    parameters: DataFrame

    @classmethod
    def fit(cls, demand: DataFrame) -> "DemandModel":
        """Fit on ``business_date, sku, total_demand``, treating missing or negative demand as 0."""
        return cls._fit(
            _deseasonalise(
                _build_daily_series(demand), _compute_weekday_seasonality(demand)
            )
        )

    @classmethod
    def fit_ordinary_days(cls, demand: DataFrame) -> "DemandModel":
        """Like ``fit``, but exclude outliers such as promotions and outages so they can be detected.

        Outliers are identified with medians, which requires most days to be normal. The standard
        deviation of a SKU with a short history is shrunk towards the average across all SKUs.
        """
        sku_window = Window.partitionBy("sku")
        value = F.col("value")
        stddev = F.col("spread")
        series = _build_daily_series(demand)
        deviation = F.abs(value - F.col("median"))
        # With intermittent demand, a sale of typical size should not count as an outlier.
        zero_fraction = F.avg((value == 0).cast("int")).over(sku_window)
        median_sale = F.median(F.when(value > 0, value)).over(sku_window)
        min_stddev = F.greatest(zero_fraction * median_sale / 2, F.lit(_MIN_STDDEV))
        inliers = (
            _deseasonalise(series, _compute_median_weekday_seasonality(series))
            .withColumns(
                {"median": F.median(value).over(sku_window), "least_spread": min_stddev}
            )
            .withColumn("scale", _MAD_TO_STDDEV * F.median(deviation).over(sku_window))
            .filter(
                deviation <= _OUTLIER_THRESHOLD * F.greatest("scale", "least_spread")
            )
        )
        sku_params = checkpoint_dataframe(cls._fit(inliers).parameters)
        days = F.col("days")
        pooled_stddev = sku_params.agg(F.avg(stddev.cast("decimal(18,6)"))).scalar()
        variance = (days * stddev**2 + _PRIOR_DAYS * pooled_stddev**2) / (
            days + _PRIOR_DAYS
        )
        return cls(sku_params.withColumn("spread", F.sqrt(variance)))

    @classmethod
    def _fit(cls, deseasonalised: DataFrame) -> "DemandModel":
        sku_window = Window.partitionBy("sku")
        weekday_window = Window.partitionBy("sku", "weekday")
        day = F.col("day")
        value = F.col("value")
        chain_factor = F.col("chain_factor")
        mean = F.avg(value).over(sku_window)
        max_deviation = _CLIP_THRESHOLD * F.stddev_pop(value).over(sku_window)
        clipped = F.greatest(F.least(value, mean + max_deviation), mean - max_deviation)
        series = deseasonalised.withColumn("value", clipped)
        with_trend = series.withColumns(
            {
                "days": F.count("*").over(sku_window),
                "centre": F.avg(day).over(sku_window),
                "level": mean,
                "slope": _shrunk_slope(value, day, sku_window),
            }
        ).withColumn("trend", _trend(day))

        prior = _PRIOR_WEEKS * F.col("level")
        observed, expected = (
            F.sum(name).over(weekday_window) + prior for name in ("value", "trend")
        )
        sku_factor = F.col("own_factor")
        residual = (value - F.col("trend") * sku_factor) * chain_factor
        factors = F.map_from_entries(
            F.collect_set(F.struct("weekday", sku_factor * chain_factor))
        )
        return cls(
            with_trend.withColumn(
                "own_factor", F.coalesce(F.try_divide(observed, expected), F.lit(1.0))
            )
            .groupBy("sku", "days", "centre", "level", "slope")
            .agg(
                factors.alias("weekdays"),
                F.greatest(F.sqrt(F.avg(residual**2)), F.max("least_spread")).alias(
                    "spread"
                ),
            )
        )

    def forecast(self, dates: Sequence[dt.date]) -> DataFrame:
        """Forecast baseline demand for every SKU on each of ``dates``."""
        forecast_date = F.explode(F.lit(list(dates)).cast("array<date>"))
        return self.parameters.withColumn("business_date", forecast_date).select(
            "sku",
            "business_date",
            F.round(_expected_sqrt_units() ** 2, 4).alias("forecast"),
        )

    def unusual_days(self, demand: DataFrame, threshold: float = 4.0) -> DataFrame:
        """Score every SKU and day, and return those whose absolute z-score exceeds ``threshold``."""
        units, z_score = F.col("units"), F.col("score")
        return (
            _build_daily_series(demand)
            .join(self.parameters, "sku")
            .withColumn(
                "score", (F.sqrt(units) - _expected_sqrt_units()) / F.col("spread")
            )
            .filter(F.abs(z_score) > threshold)
            .select(
                "business_date",
                "sku",
                units.alias("total_demand"),
                F.round(_expected_sqrt_units() ** 2, 4).alias("expected_demand"),
                F.round(z_score, 4).alias("score"),
                F.when(z_score > 0, "SPIKE").otherwise("DROP").alias("direction"),
                (units <= DEFAULT_THRESHOLDS.high_demand).alias("missed_by_threshold"),
            )
        )


def _build_daily_series(demand: DataFrame) -> DataFrame:
    """Return each SKU's zero-filled ``units`` per trading day since its first sale, in date order."""
    sale = F.struct(
        "business_date", F.greatest("total_demand", F.lit(0)).alias("units")
    )
    sale_dates = F.col("sales.business_date")
    missing_dates = F.filter(
        F.array_except("calendar", sale_dates), lambda day: day > F.col("first_day")
    )
    zero_sales = F.transform(
        missing_dates,
        lambda day: F.struct(day.alias("business_date"), F.lit(0).alias("units")),
    )
    return (
        demand.groupBy("sku")
        .agg(
            F.collect_list(sale).alias("sales"),
            F.min("business_date").alias("first_day"),
        )
        .withColumn("calendar", date_array(demand))
        .select("sku", F.inline(F.sort_array(F.concat("sales", zero_sales))))
    )


def _compute_weekday_seasonality(demand: DataFrame) -> DataFrame:
    """Compute one seasonal factor per observed weekday across all SKUs; 1 is an average day."""
    # Decimal sums don't depend on row order, which keeps the forecasts deterministic.
    sqrt_demand = F.sqrt(F.greatest("total_demand", F.lit(0))).cast("decimal(18,6)")
    volume = F.col("busyness")
    # Add one so that no factor is 0, even for a weekday with only returns.
    return (
        demand.groupBy("business_date")
        .agg((F.sum(sqrt_demand) + 1).alias("busyness"))
        .groupBy(_weekday().alias("weekday"))
        .agg(F.avg(volume).alias("busyness"))
        .agg(F.avg(volume).alias("mean"), F.collect_list(F.struct("*")).alias("week"))
        .select("mean", F.inline("week"))
        .select(
            "weekday", (volume.cast("double") / F.col("mean")).alias("chain_factor")
        )
    )


def _compute_median_weekday_seasonality(series: DataFrame) -> DataFrame:
    """Like ``_compute_weekday_seasonality``, but use medians: per SKU, then per weekday."""
    sqrt_units = F.sqrt("units")
    observed, expected = (
        F.sum(value.cast("decimal(18,6)")) + 1 for value in (sqrt_units, F.col("usual"))
    )
    return (
        series.withColumn("usual", F.median(sqrt_units).over(Window.partitionBy("sku")))
        .filter(sqrt_units <= _WEEKDAY_OUTLIER_THRESHOLD * F.col("usual"))
        .groupBy("business_date")
        .agg((observed / expected).alias("busyness"))
        .groupBy(_weekday().alias("weekday"))
        .agg(F.median("busyness").alias("chain_factor"))
    )


def _deseasonalise(series: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Add ``value``, the square root of ``units`` divided by the chain-wide weekday factor."""
    return (
        series.withColumns({"day": F.unix_date("business_date"), "weekday": _weekday()})
        .join(F.broadcast(seasonality), "weekday", "left")
        .fillna(1.0, "chain_factor")
        .withColumn("value", F.sqrt("units") / F.col("chain_factor"))
        .withColumn("least_spread", F.lit(_MIN_STDDEV))
    )


def _shrunk_slope(value: Column, day: Column, sku_window: Window) -> Column:
    """Return the OLS slope, shrunk to 0 as its t-statistic falls to ``_MIN_TREND_T_STATISTIC``."""
    slope = F.try_divide(
        F.covar_pop(value, day).over(sku_window), F.var_pop(day).over(sku_window)
    )
    explained_var = slope**2 * F.var_pop(day).over(sku_window)
    residual_var = F.greatest(
        F.var_pop(value).over(sku_window) - explained_var, F.lit(0.0)
    )
    inverse_t_squared = F.try_divide(
        residual_var, explained_var * (F.count("*").over(sku_window) - 2)
    )
    return zero_if_null(
        slope
        * F.greatest(1 - _MIN_TREND_T_STATISTIC**2 * inverse_t_squared, F.lit(0.0))
    )


def _weekday() -> Column:
    return F.weekday("business_date")


def _trend(day: Column) -> Column:
    return F.greatest(
        F.col("level") + F.col("slope") * (day - F.col("centre")), F.lit(0.0)
    )


def _expected_sqrt_units() -> Column:
    factor = F.coalesce(F.try_element_at("weekdays", _weekday()), F.lit(1.0))
    return _trend(F.unix_date("business_date")) * factor
