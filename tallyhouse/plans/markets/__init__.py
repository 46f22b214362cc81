"""Per-security metrics: quotes, technical indicators, risk, splits and options."""

from tallyhouse.plans.markets.indicators import (
    macd_daily_series,
    technical_indicator_snapshot,
)
from tallyhouse.plans.markets.quotes import option_moneyness, quote_snapshot
from tallyhouse.plans.markets.risk import (
    rolling_price_statistics,
    security_risk_metrics,
)
from tallyhouse.plans.markets.splits import split_adjusted_prices

__all__ = [
    "macd_daily_series",
    "option_moneyness",
    "quote_snapshot",
    "rolling_price_statistics",
    "security_risk_metrics",
    "split_adjusted_prices",
    "technical_indicator_snapshot",
]
