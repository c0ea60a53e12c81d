"""Tests for exception case tracking: incremental loads, reprocessing and failure recovery."""

import datetime as dt
from unittest.mock import Mock

import pytest

from shelfline.cli import main
from shelfline.plans import tracking
from tests.shop import MON, THU, TUE, WED, collect_sorted_rows

FRI = THU + dt.timedelta(1)
SAT = THU + dt.timedelta(2)
# With a demand of 100, a stock level of 20 is HIGH, 5 is CRITICAL and 90 is not flagged.
STOCK_BY_DAY = {MON: 20, TUE: 5, THU: 20, FRI: 90, SAT: 5}
EXPECTED_CASES = [
    (MON, THU, 3, FRI, "RESOLVED", "HIGH", "HIGH", TUE, f"exception_report_{THU}.json"),
    (
        SAT,
        SAT,
        1,
        None,
        "OPEN",
        "CRITICAL",
        "CRITICAL",
        None,
        f"exception_report_{SAT}.json",
    ),
]


@pytest.fixture
def track(shop):
    """Provide a function that tracks the given dates and returns the low-stock cases.

    The test product has no replenishment rule.
    """
    shop.product("A", supplier=None)
    shop.sell(WED, A=100)
    for day, on_hand in STOCK_BY_DAY.items():
        shop.sell(day, A=100)
        shop.count(day, A=on_hand)

    def track_low_stock_cases(*dates: dt.date) -> list[tuple]:
        cases_df = tracking.track_cases(shop.inputs, shop.lake, dates)
        return collect_sorted_rows(
            cases_df.filter("type = 'LOW_STOCK'").drop("sku", "rule_id", "type")
        )

    return track_low_stock_cases


def test_handles_out_of_order_dates(track):
    for day in (MON, TUE, SAT, THU):
        track(day)
    assert track(FRI) == EXPECTED_CASES


def test_reprocessing_a_date_replaces_previous_results(shop, track):
    assert (
        main(["track-cases", "--base", str(shop.base), "--lake", str(shop.lake_path)])
        == 0
    )
    assert list(shop.files("logs/exceptions/report")) == [
        f"business_date={day}/exception_report_{day}.json" for day in STOCK_BY_DAY
    ]
    resolved_files = shop.files(f"tables/exception_cases/resolved_on={FRI}")
    assert track(SAT) == EXPECTED_CASES
    assert (
        shop.files(f"tables/exception_cases/resolved_on={FRI}") == resolved_files != {}
    )

    shop.sell(FRI, A=300)
    assert track(FRI) == [
        (
            MON,
            SAT,
            5,
            None,
            "OPEN",
            "HIGH",
            "CRITICAL",
            TUE,
            f"exception_report_{SAT}.json",
        )
    ]


def test_next_run_recovers_from_failed_run(track, monkeypatch):
    track(MON)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tracking, "follow_cases", Mock(side_effect=OSError))
        track(TUE, THU)
    assert track(FRI, SAT) == EXPECTED_CASES
