"""Account-level metrics: P&L, valuation, risk, entitlements, settlement and trading activity."""

from tallyhouse.plans.portfolio.activity import (
    top_securities_per_country,
    trading_streaks,
)
from tallyhouse.plans.portfolio.back_office import (
    back_office_reports,
    settlement_netting,
)
from tallyhouse.plans.portfolio.balances import fund_nav_and_fees, margin_exposure
from tallyhouse.plans.portfolio.bonds import bond_coupon_schedule
from tallyhouse.plans.portfolio.corporate_actions import fct_corporate_actions_load
from tallyhouse.plans.portfolio.cost_basis import average_cost_pnl
from tallyhouse.plans.portfolio.currency import trades_in_base_currency
from tallyhouse.plans.portfolio.dividends import dividend_entitlements
from tallyhouse.plans.portfolio.revaluation import (
    daily_mark_to_market,
    portfolio_value_at_risk,
)

__all__ = [
    "average_cost_pnl",
    "back_office_reports",
    "bond_coupon_schedule",
    "daily_mark_to_market",
    "dividend_entitlements",
    "fct_corporate_actions_load",
    "fund_nav_and_fees",
    "margin_exposure",
    "portfolio_value_at_risk",
    "settlement_netting",
    "top_securities_per_country",
    "trades_in_base_currency",
    "trading_streaks",
]
