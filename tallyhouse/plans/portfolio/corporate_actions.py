"""Adjust positions for splits and post each ex-date's effect on shares and cash."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.columns import record
from tallyhouse.functions.numbers import VALUATION, zero_if_null
from tallyhouse.plans.markets.prices import corporate_actions
from tallyhouse.plans.portfolio.trades import (
    current_trades,
    aggregate_daily_flows,
    join_on_ticker,
    net_flow,
)
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import write_tables

# Holdings within this tolerance of zero are treated as rounding error on a closed position.
FLAT_POSITION_TOLERANCE = 0.000001

_POSTINGS_SCHEMA = f"""array<struct<
    ex_date date, split_ratio double, per_share {VALUATION}, shares_before double, shares_after double>>"""


def build_action_calendar(listings: DataFrame, last_ex_date: date) -> DataFrame:
    """Return each ticker's date-sorted ``actions`` (``split_ratio``, ``per_share``) through ``last_ex_date``."""
    is_split = F.col("action_type") == "SPLIT"
    amount = F.col("amount")
    return (
        listings.select(
            "ticker",
            F.inline(
                F.concat(corporate_actions("SPLIT"), corporate_actions("DIVIDEND"))
            ),
        )
        .filter(F.col("ex_date") <= last_ex_date)
        .groupBy("ticker", "ex_date")
        .agg(
            F.coalesce(F.product(F.when(is_split, amount)), F.lit(1.0)).alias(
                "split_ratio"
            ),
            zero_if_null(F.sum(F.when(~is_split, amount)))
            .cast(VALUATION)
            .alias("per_share"),
        )
        .groupBy("ticker")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("ex_date", "split_ratio", "per_share"))
            ).alias("actions")
        )
    )


def _shares_held(postings: Column, before: Column | None = None) -> Column:
    """Return the last posting's shares plus net trades on or after its ex-date, which are already post-split."""
    last_posting = F.try_element_at(postings, F.lit(-1))
    return zero_if_null(last_posting.shares_after) + net_flow(
        last_posting.ex_date, before
    )


def _append_posting(postings: Column, action: Column) -> Column:
    shares = _shares_held(postings, action.ex_date)
    fields = {name: action[name] for name in ("ex_date", "split_ratio", "per_share")}
    return F.array_append(
        postings,
        record(
            **fields, shares_before=shares, shares_after=shares * action.split_ratio
        ),
    )


def apply_corporate_actions(raw_trades: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each long or short position with its ``postings`` and current ``shares``, keeping fractional shares."""
    positions = join_on_ticker(
        aggregate_daily_flows(current_trades(raw_trades), "ticker"),
        calendar,
        raw_trades,
    )
    posted = positions.withColumn(
        "postings",
        F.aggregate("actions", F.array().cast(_POSTINGS_SCHEMA), _append_posting),
    )
    return posted.select(
        "account_id",
        "ticker",
        "postings",
        _shares_held(F.col("postings")).alias("shares"),
    )


def fct_corporate_actions_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_ex_date: date = AS_OF.date(),
) -> DataFrame:
    """Rebuild the fact table of splits and dividends per position, and the split-adjusted ``restated_positions``.

    Dividends are paid on the shares held before any same-day split. Short positions owe the dividend.
    """
    calendar = build_action_calendar(
        read_table(spark, data_dir, "security_ref"), last_ex_date
    )
    positions = materialize(
        apply_corporate_actions(read_table(spark, data_dir, "raw_trades"), calendar)
    )
    postings = positions.select("account_id", "ticker", F.inline("postings"))
    postings = postings.filter(F.abs("shares_before") > FLAT_POSITION_TOLERANCE)
    return write_tables(
        resolve_output_dir(spark, output_dir),
        fct_corporate_actions=postings.withColumn(
            "dividend_cash", F.col("shares_before") * F.col("per_share") + 0
        ),
        restated_positions=positions.drop("postings").filter(
            F.abs("shares") > FLAT_POSITION_TOLERANCE
        ),
    )["fct_corporate_actions"]
