"""Average cost basis and the resulting realised and unrealised P&L.

The standard calculation processes a position's trades sequentially, which would put all trades for a hot key
into one task. This module uses running sums instead:

* The holding before each trade is a running sum of shares. It determines how many of the trade's shares *open*
  (start or increase the position) and the *survival fraction*, the fraction of existing shares the trade retains.
* Under average costing, a reduction removes the same fraction of every earlier opening trade. An opening trade's
  weight in the final holding is therefore its shares times the product of all later survival fractions, computed
  as a running sum of logarithms.
* The average cost is the weighted mean of the opening prices. Realised P&L is then the net trading cash flow plus
  the cost basis of the remaining shares.

Consecutive trades can be combined into one position update with its own opened shares and survival fraction, so
hot keys are aggregated in two stages: within each block, then across blocks. Other positions need only one window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import present
from tallyhouse.functions.numbers import zero_if_null, percent, safe_divide
from tallyhouse.operators.ordered import with_window_measures, running_sum
from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans.markets.prices import get_latest_closes
from tallyhouse.plans.portfolio.trades import current_trades, join_on_ticker
from tallyhouse.sources.raw import read_table

_POSITION_KEYS = ("account_id", "ticker")
_TRADE_ORDER_COLUMNS = ("trade_date", "trade_id")
_ADDITIVE_COLUMNS = (
    "log_survival",
    "shares",
    "closed",
    "invested",
    "proceeds",
    "commission",
)


def _to_position_updates(trades: DataFrame) -> DataFrame:
    """Convert each trade to a position update, using the post-trade holding in ``after``."""
    after = F.col("after")
    before = F.col("after") - F.col("shares")
    price = F.col("price")
    sign_changed = F.signum(after) != F.signum(before)
    opened = F.when(sign_changed, F.abs(after)).otherwise(
        F.greatest(F.abs(after) - F.abs(before), F.lit(0))
    )
    log_survival = (
        F.when(sign_changed, float("-inf"))
        .when(opened == 0, F.log(after / before))
        .otherwise(0.0)
    )
    return trades.withColumns(
        {
            "open_shares": opened.cast("double"),
            "open_cost": opened * price.cast("double"),
            "log_survival": log_survival,
            "invested": opened * price.cast("double"),
            "closed": F.abs("shares") - opened,
            "proceeds": -F.col("shares") * price,
        }
    )


def _combine_updates(
    updates: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Combine each key's ordered position updates into one equivalent update."""
    later_rows = (
        Window.partitionBy(*keys)
        .orderBy(*map(F.desc, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        updates.withColumn(
            "survival", F.exp(zero_if_null(F.sum("log_survival").over(later_rows)))
        )
        .groupBy(*keys)
        .agg(
            *[
                F.sum(F.col(name) * F.col("survival")).alias(name)
                for name in ("open_shares", "open_cost")
            ],
            *[F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS],
        )
    )


def _reduce_trades_by_position(trades: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Reduce each position's trades to one update, aggregating hot keys in two stages."""
    is_hot = hot_keys.parts(*_POSITION_KEYS) > 1
    window = Window.partitionBy(*_POSITION_KEYS).orderBy(*_TRADE_ORDER_COLUMNS)
    holdings = trades.filter(~is_hot).withColumn("after", F.sum("shares").over(window))
    positions = _combine_updates(
        _to_position_updates(holdings), _POSITION_KEYS, _TRADE_ORDER_COLUMNS
    )
    if not hot_keys.parts_by_hash:
        return positions
    holdings = with_window_measures(
        trades.filter(is_hot),
        _POSITION_KEYS,
        _TRADE_ORDER_COLUMNS,
        keep_block=True,
        after=running_sum("shares"),
    )
    blocks = _combine_updates(
        _to_position_updates(holdings),
        [*_POSITION_KEYS, "_block"],
        _TRADE_ORDER_COLUMNS,
    )
    return positions.union(_combine_updates(blocks, _POSITION_KEYS, ["_block"]))


def compute_average_cost_positions(
    raw_trades: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute average cost and P&L per account and ticker, for both long and short positions.

    Trades are applied by date, then id, and only if they have a price and a positive quantity. A trade that crosses
    zero closes the position and opens the opposite one at the trade price. ``invested`` is the cost of all shares
    ever opened, and the denominator of ``return_pct``.
    """
    trades = (
        current_trades(raw_trades)
        .filter((F.col("quantity") > 0) & present("price"))
        .select(*_POSITION_KEYS, *_TRADE_ORDER_COLUMNS, "shares", "price", "commission")
    )
    hot_keys = HotKeys.of(
        raw_trades.withColumn("ticker", F.upper("ticker")), _POSITION_KEYS
    )
    positions = _reduce_trades_by_position(trades, hot_keys).withColumns(
        {
            "net_quantity": F.col("shares"),
            "avg_cost": safe_divide("open_cost", "open_shares"),
        }
    )
    quantity = F.col("net_quantity")
    cost = F.col("avg_cost")
    realized_gross = F.when(F.col("closed") == 0, 0.0).otherwise(
        F.col("proceeds") + zero_if_null(quantity * cost)
    )
    realized_net = realized_gross - F.col("commission")
    unrealized = F.when(quantity == 0, 0.0).otherwise(
        quantity * (F.col("last_close") - cost)
    )
    return join_on_ticker(positions, get_latest_closes(prices), raw_trades).select(
        *_POSITION_KEYS,
        "net_quantity",
        "avg_cost",
        "invested",
        realized_gross.alias("realized_gross"),
        realized_net.alias("realized_net"),
        unrealized.alias("unrealized"),
        percent(realized_net + unrealized, "invested").alias("return_pct"),
    )


def average_cost_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average cost, realised and unrealised P&L, and return of every position."""
    return compute_average_cost_positions(
        read_table(spark, data_dir, "raw_trades"),
        read_table(spark, data_dir, "raw_prices"),
    )
