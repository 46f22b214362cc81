"""The brokerage star schema: four dimensions, two fact tables, the position mart and downstream reports."""

from tallyhouse.plans.star.dimensions import (
    dim_account_merge,
    dim_date_merge,
    dim_security_merge,
)
from tallyhouse.plans.star.facts import fct_daily_prices_load, fct_trades_load
from tallyhouse.plans.star.load import star_schema_load
from tallyhouse.plans.star.marts import (
    monthly_notional_by_segment,
    portfolio_pnl_mart,
    sector_exposure,
)
from tallyhouse.plans.star.monthly_prices import price_fact_partition_reload
from tallyhouse.plans.star.published import catalog_tables_publish

__all__ = [
    "catalog_tables_publish",
    "dim_account_merge",
    "dim_date_merge",
    "dim_security_merge",
    "fct_daily_prices_load",
    "fct_trades_load",
    "monthly_notional_by_segment",
    "portfolio_pnl_mart",
    "price_fact_partition_reload",
    "sector_exposure",
    "star_schema_load",
]
