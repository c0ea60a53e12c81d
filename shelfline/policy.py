"""Business rule thresholds and defaults."""

from dataclasses import dataclass

# Calendar days from the order date to the requested delivery date; also the fallback lead time.
DEFAULT_LEAD_DAYS = 2

# A purchase order above this many units is HIGH or MEDIUM priority.
HIGH_PRIORITY_UNITS = 5000
MEDIUM_PRIORITY_UNITS = 2000

# Orders above this value require a manager's approval.
APPROVAL_VALUE = 10000

# A sale below this fraction of the list price counts as discounted.
DISCOUNT_PRICE_SHARE = 0.9

# Defaults for rules submitted without a minimum order quantity or safety stock.
DEFAULT_MOQ = 1
DEFAULT_SAFETY_STOCK = 0


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the exception rules. All comparisons use strict inequality."""

    high_demand: int = 2000
    critical_demand_factor: float = 1.5
    low_stock_ratio: float = 0.3
    critical_stock_ratio: float = 0.1
    high_value_units: int = 5000
    gap_ratio: float = 3.0

    @property
    def critical_demand(self) -> float:
        return self.high_demand * self.critical_demand_factor


DEFAULT_THRESHOLDS = Thresholds()
