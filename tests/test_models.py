"""Tests for the ML models: holdout accuracy, data leakage and reuse of saved models."""

import datetime as dt
import random

import pytest

from shelfline.plans import learning
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs
from tests import awkward
from tests.shop import MON, ShopFixture, collect_sorted_rows

DAYS = [MON + dt.timedelta(n) for n in range(42)]


def add_daily_sales(shop: ShopFixture, units_fn) -> None:
    """Add one order per day in ``DAYS``; ``units_fn(n, day)`` returns units per SKU for day n."""
    sales = ((day, units_fn(n, day)) for n, day in enumerate(DAYS))
    shop.add(
        "pos_orders",
        *(
            (
                None,
                "P1",
                None,
                [(*line, 1.0) for line in units.items()],
                f"pos_1_{day}.json",
            )
            for day, units in sales
        ),
    )


def test_forecast_outperforms_previous_week_baseline(spark, data_dir):
    lake = Lake.scratch(spark)
    rows = learning.train_forecast(
        Inputs(spark, str(data_dir / "sf0.01")), lake
    ).collect()
    total_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert len(rows) >= 1000 and min(row.forecast for row in rows) >= 0
    assert total_error < 0.8 * sum(abs(row.baseline - row.actual) for row in rows)
    assert lake.forecast_quality.latest().first().model_error == pytest.approx(
        total_error / len(rows)
    )


def test_forecast_captures_trend_and_weekly_seasonality_without_leakage(shop):
    for sku in ("rising", "weekend", "new"):
        shop.product(sku)
    add_daily_sales(
        shop, lambda n, day: {"rising": 100 + 5 * n, "weekend": 50 + 50 * (n % 7 == 5)}
    )
    shop.sell(DAYS[-1], new=5, unknown=5)
    columns = ("sku", "business_date", "forecast")
    holdout_rows = collect_sorted_rows(
        learning.train_forecast(shop.inputs, shop.lake), *columns
    )
    rising = [row[2] for row in holdout_rows[:7]]
    weekend = [row[2] for row in holdout_rows[7:]]
    assert sum(rising) == pytest.approx(
        sum(100 + 5 * n for n in range(35, 42)), rel=0.1
    )
    assert len(weekend) == 7 and max(weekend) == weekend[5] > 1.3 * min(weekend)

    assert (
        collect_sorted_rows(learning.forecast_demand(shop.lake, DAYS[-7:]), *columns)
        == holdout_rows
    )
    shop.sell(DAYS[-7], rising=90_000)
    assert (
        collect_sorted_rows(learning.train_forecast(shop.inputs, shop.lake), *columns)
        == holdout_rows
    )


def test_flags_spikes_and_drops_but_not_weekly_seasonality(shop):
    rng = random.Random(2)
    injected_anomalies = {("A", 16): 400, ("B", 22): 0}

    def generate_units(n: int, day: dt.date) -> dict:
        baseline = {
            sku: (100 + n) * (3 if day.weekday() == 5 else 1) for sku in "ABCDEFGH"
        }
        return {
            sku: injected_anomalies.get((sku, n), u + rng.randint(-12, 12))
            for sku, u in baseline.items()
        }

    for sku in "ABCDEFGH":
        shop.product(sku)
    add_daily_sales(shop, generate_units)
    anomalies_df = learning.find_anomalies(shop.inputs)
    assert collect_sorted_rows(
        anomalies_df, "sku", "business_date", "direction", "missed_by_threshold"
    ) == [
        ("A", DAYS[16], "SPIKE", True),
        ("B", DAYS[22], "DROP", True),
    ]


def test_flags_every_day_of_promotions_lasting_up_to_a_week(shop):
    rng = random.Random(3)
    skus = [f"S{days}" for days in range(8)]
    promotions = {
        (sku, DAYS[18 + n]) for days, sku in enumerate(skus) for n in range(days)
    }

    def generate_units(n: int, day: dt.date) -> dict:
        baseline = {
            sku: 100 * (day.weekday() == 5) + rng.randint(85, 115) for sku in skus
        }
        return {
            sku: u * 4 if (sku, day) in promotions else u for sku, u in baseline.items()
        }

    for sku in skus:
        shop.product(sku)
    add_daily_sales(shop, generate_units)
    assert collect_sorted_rows(
        learning.find_anomalies(shop.inputs), "sku", "business_date"
    ) == sorted(promotions)


@pytest.mark.parametrize(("days", "spikes"), [(13, [6]), (42, [20, 21, 22, 23, 24])])
def test_flags_anomalies_for_single_product_even_with_short_history(shop, days, spikes):
    shop.product("A")
    for n in range(days):
        shop.sell(DAYS[n], A=1_900 if n in spikes else 10)
    anomalies = collect_sorted_rows(
        learning.find_anomalies(shop.inputs), "business_date", "expected_demand"
    )
    assert anomalies == [(DAYS[n], pytest.approx(10)) for n in spikes]


def test_does_not_flag_typical_intermittent_demand(shop):
    shop.product("slow")
    shop.product("steady")
    add_daily_sales(
        shop,
        lambda n, day: {"steady": 9, "slow": {0: 12, 11: 12, 25: 12, 30: 400}.get(n)},
    )
    assert collect_sorted_rows(
        learning.find_anomalies(shop.inputs), "business_date"
    ) == [(DAYS[30],)]


def test_stockout_risk_has_high_auc_and_is_calibrated(spark, data_dir):
    inputs = Inputs(spark, str(data_dir / "sf0.01"))
    lake = Lake.scratch(spark)
    scored_df = learning.train_stockout_risk(inputs, lake)
    rows = scored_df.collect()
    positives = [row.probability for row in rows if row.ran_out]
    negatives = [row.probability for row in rows if not row.ran_out]
    auc = sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )
    assert len(positives) >= 50 and auc > 0.8
    assert sum(positives + negatives) / len(rows) == pytest.approx(
        len(positives) / len(rows), abs=0.03
    )
    metrics = lake.stockout_quality.latest().first()
    assert metrics.estimated_roc_area == pytest.approx(auc, abs=1e-3)

    rescored_df = learning.score_stockout_risk(
        inputs, lake, {row.business_date for row in rows}
    )
    assert collect_sorted_rows(
        rescored_df.filter("ran_out IS NOT NULL")
    ) == collect_sorted_rows(scored_df)


def test_stockout_risk_does_not_use_future_data(shop):
    for n, day in enumerate(DAYS[:21]):
        shop.count(day, **{sku: (20 - n + k) % 5 * 10 for k, sku in enumerate("ABC")})
    columns = ("business_date", "sku", "probability")
    before = collect_sorted_rows(
        learning.train_stockout_risk(shop.inputs, shop.lake), *columns
    )
    first_day = DAYS[13]
    shop.count(DAYS[14], A=5000, B=-5000)
    shop.sell(DAYS[14], A=700, B=700, C=700)
    after = collect_sorted_rows(
        learning.train_stockout_risk(shop.inputs, shop.lake), *columns
    )
    assert before[0][0] == first_day and before != after
    assert [r for r in before if r[0] == first_day] == [
        r for r in after if r[0] == first_day
    ]


@pytest.mark.parametrize(
    "fill", [lambda shop: None, awkward.fill], ids=["empty", "awkward"]
)
def test_models_handle_empty_and_edge_case_data(shop, fill):
    fill(shop)
    forecasts = collect_sorted_rows(
        learning.train_forecast(shop.inputs, shop.lake), "forecast"
    )
    risks = collect_sorted_rows(
        learning.train_stockout_risk(shop.inputs, shop.lake), "probability"
    )
    assert all(0 <= forecast < float("inf") for (forecast,) in forecasts)
    assert all(0 <= risk <= 1 for (risk,) in risks)
    scores = collect_sorted_rows(learning.find_anomalies(shop.inputs), "score")
    assert all(4 <= abs(score) < float("inf") for (score,) in scores)
