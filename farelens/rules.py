"""Business rule thresholds shared by the batch and streaming jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class AlertRules:
    """Thresholds for triggering price drop alerts and buy signals."""

    # An offer triggers a drop alert at or below this fraction of the lowest known price.
    drop_factor: float = 0.95
    same_day_drop_factor: float = 0.98
    # Minimum number of priced checks before buy rules apply; also the lookback window size for the "flat" rule.
    min_checks: int = 6
    # Flat: the price range over the lookback window is below this fraction of the window's mean.
    flat_spread: float = 0.01
    # Tick-up: the price exceeds `tick_up_factor` times the previous price, which was within a factor of
    # `tick_up_near_low` of the historical minimum.
    tick_up_factor: float = 1.02
    tick_up_near_low: float = 1.05
    # Urgency: departure is within this many days and the price is within this factor of the historical minimum.
    urgency_days: int = 3
    urgency_near_low: float = 1.10


@dataclass(frozen=True)
class DigestRules:
    """Date ranges, trend thresholds and minimum sample sizes for the fare digest."""

    # Departures from today to today + N days, inclusive.
    horizon_days: int = 20
    near_days: int = 5
    # A trend compares the mean of the last `trend_checks` checks with that of the preceding window of the same size.
    trend_checks: int = 3
    falling_factor: float = 0.98
    rising_factor: float = 1.02
    # Minimum number of routes or flight dates required to include a comparison.
    min_routes: int = 2
    min_dates: int = 3


ALERT_RULES = AlertRules()
DIGEST_RULES = DigestRules()
