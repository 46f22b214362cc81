"""End-to-end star schema load: raw tables to dimensions, facts and the position mart, linked by surrogate keys."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import present, record, translate
from tallyhouse.functions.numbers import VALUATION
from tallyhouse.operators.constraints import (
    ForeignKey,
    PrimaryKey,
    check_constraints,
    raise_on_violations,
    violating_rows,
)
from tallyhouse.operators.joins import key_join, lookup_join
from tallyhouse.operators.reshape import union_all, with_placeholder_rows
from tallyhouse.plans.star import dimensions, facts, marts
from tallyhouse.session import run_together
from tallyhouse.sources.loads import Load, plan_next_load
from tallyhouse.sources.raw import filter_by_ingestion_time, read_validated_tables
from tallyhouse.sources.scratch import materialize_all, resolve_output_dir
from tallyhouse.sources.stored import StoredTable

# The model's tables and their business keys, in dependency order.
MODEL_KEYS = {
    "dim_date": ["date_key"],
    "dim_security": ["ticker"],
    "dim_user": ["user_id"],
    "dim_account": ["account_id"],
    "fct_daily_prices": ["security_key", "date_key"],
    "fct_trades": ["trade_id"],
    "mart_portfolio_pnl": ["account_key", "security_key"],
}
SIDE_OUTPUTS = ("unresolved_accounts", "dropped_trades", "dropped_rows")
CONTROL_COLUMNS = {
    "fct_daily_prices": "close_price",
    "fct_trades": "signed_cashflow",
    "mart_portfolio_pnl": "market_value",
}

CONSTRAINTS = (
    *[PrimaryKey(f"{table}_pk", table, key) for table, key in MODEL_KEYS.items()],
    PrimaryKey("security_surrogate", "dim_security", ["security_key"]),
    PrimaryKey("user_surrogate", "dim_user", ["user_key"]),
    PrimaryKey("account_surrogate", "dim_account", ["account_key"]),
    ForeignKey("account_user", "dim_account", ["user_key"], "dim_user", ["user_key"]),
    ForeignKey(
        "price_security",
        "fct_daily_prices",
        ["security_key"],
        "dim_security",
        ["security_key"],
    ),
    ForeignKey(
        "price_date", "fct_daily_prices", ["date_key"], "dim_date", ["date_key"]
    ),
    ForeignKey(
        "trade_date", "fct_trades", ["trade_date_key"], "dim_date", ["date_key"]
    ),
    ForeignKey(
        "trade_security",
        "fct_trades",
        ["security_key"],
        "dim_security",
        ["security_key"],
    ),
    ForeignKey(
        "trade_account", "fct_trades", ["account_key"], "dim_account", ["account_key"]
    ),
    ForeignKey("trade_user", "fct_trades", ["user_key"], "dim_user", ["user_key"]),
    ForeignKey(
        "position_security",
        "mart_portfolio_pnl",
        ["security_key"],
        "dim_security",
        ["security_key"],
    ),
    ForeignKey(
        "position_account",
        "mart_portfolio_pnl",
        ["account_key"],
        "dim_account",
        ["account_key"],
    ),
    ForeignKey(
        "position_user", "mart_portfolio_pnl", ["user_key"], "dim_user", ["user_key"]
    ),
)

_MART_TABLE = "mart_portfolio_pnl"
_LANDING_TABLES = ("raw_trades", "raw_prices", "raw_users", "raw_accounts")


def load_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str, cutoff: datetime | None = None
) -> dict[str, StoredTable]:
    """Load the rows ingested before ``cutoff``, unless already loaded, and return the model's tables.

    All tables are staged as drafts and published only after every key constraint passes. Dimensions are insert-only
    and published before facts, so an interrupted load leaves a consistent model, and a restart completes it. The mart
    is published last, and its ``notes`` metadata tracks the completed loads.
    """
    *landing_dfs, listings = read_validated_tables(
        spark, data_dir, *_LANDING_TABLES, "security_ref"
    )
    raw_dfs = {
        name: filter_by_ingestion_time(df, before=cutoff)
        for name, df in zip(_LANDING_TABLES, landing_dfs, strict=True)
    }
    tables = {
        name: StoredTable(
            spark, f"{output_dir}/{name}", MODEL_KEYS.get(name, ()), draft=True
        )
        for name in (*SIDE_OUTPUTS, *MODEL_KEYS)
    }
    if load := plan_next_load(tables[_MART_TABLE], cutoff, *landing_dfs):
        price_summary, trade_summary = materialize_all(
            _digest(
                raw_dfs["raw_prices"],
                _rejected_row_json("raw_prices"),
                "price_date",
                "ticker",
            ),
            _digest(
                raw_dfs["raw_trades"],
                F.when(F.col("trade_id").isNull(), F.struct("*")),
                "trade_date",
            ),
        )
        _merge_dimensions(tables, raw_dfs, price_summary, trade_summary, listings, load)
        _rebuild_facts(tables, raw_dfs, _dropped(trade_summary))
        _rebuild_mart(tables)
        model_dfs = {name: tables[name].read() for name in MODEL_KEYS}
        tables[_MART_TABLE].note(
            load=load, key_violations=_audit_key_constraints(model_dfs)
        )
        if load.number == 1:
            tables[_MART_TABLE].note(
                first_rows=dict(
                    _control_values(model_dfs).groupBy("table_name").count().collect()
                )
            )
        for table in tables.values():
            table.publish()
    return tables


def _digest(
    rows: DataFrame, rejected_record: Column, date_column: str, *other_columns: str
) -> DataFrame:
    """Extract dimension values and rejected rows from a large source table in a single scan.

    Returns every value of ``date_column`` and of each of ``other_columns``, plus every non-null ``rejected_record``
    in ``dropped``. Rejected rows get a unique ID so that the aggregation preserves duplicates.
    """
    projected = rows.select(
        date_column, *other_columns, rejected_record.alias("dropped")
    )
    numbered = projected.withColumn(
        "number", F.when(present("dropped"), F.monotonically_increasing_id())
    )
    grouping_sets = [
        [date_column, "dropped", "number"],
        *([name] for name in other_columns),
    ]
    return (
        numbered.groupingSets(grouping_sets, *numbered.columns)
        .count()
        .select(*projected.columns)
    )


def _dropped(rows: DataFrame) -> DataFrame:
    return rows.filter(present("dropped")).select("dropped.*")


def _audit_key_constraints(model_dfs: dict[str, DataFrame]) -> dict[str, int]:
    """Return the key constraint violation count for each table. Any violation fails the load."""
    violations = violating_rows(check_constraints(model_dfs, CONSTRAINTS))
    raise_on_violations(violations)
    return {
        name: sum(
            violations.get(constraint.name, 0)
            for constraint in CONSTRAINTS
            if constraint.table == name
        )
        for name in MODEL_KEYS
    }


def _control_values(model_dfs: dict[str, DataFrame]) -> DataFrame:
    """Return each model row's table name and its contribution to that table's control total."""
    control_exprs = {
        name: F.col(CONTROL_COLUMNS[name]) if name in CONTROL_COLUMNS else F.lit(None)
        for name in model_dfs
    }
    return union_all(
        df.select(F.lit(name), F.lit(1), control_exprs[name].cast(VALUATION)).toDF(
            "table_name", "row", "control"
        )
        for name, df in model_dfs.items()
    )


def _merge_dimensions(
    tables: dict[str, StoredTable],
    raw_dfs: dict[str, DataFrame],
    price_summary: DataFrame,
    trade_summary: DataFrame,
    listings: DataFrame,
    load: Load,
) -> None:
    def merge_users_then_accounts() -> None:
        dimensions.merge_users(tables["dim_user"], raw_dfs["raw_users"])
        dimensions.merge_accounts(
            tables["dim_account"],
            tables["unresolved_accounts"],
            raw_dfs["raw_accounts"],
            tables["dim_user"].read(),
        )

    run_together(
        listings.sparkSession,
        merge_users_then_accounts,
        lambda: dimensions.merge_dates(
            tables["dim_date"], price_summary, trade_summary
        ),
        lambda: dimensions.merge_securities(
            tables["dim_security"], price_summary, listings, load
        ),
        lambda: tables["dropped_rows"].overwrite(
            _collect_rejected_rows(raw_dfs, price_summary)
        ),
    )


def _rejected_row_json(table_name: str) -> Column:
    """Return a struct with a rejected price, user or account row as JSON and its drop reason, or null if valid."""
    drop_reason = {
        "raw_prices": facts.price_drop_reason(),
        "raw_users": F.when(F.col("user_id").isNull(), "missing_user_id"),
        "raw_accounts": F.when(F.col("account_id").isNull(), "missing_account_id"),
    }[table_name]
    rejected_record = record(
        source_table=F.lit(table_name),
        _seq="_seq",
        drop_reason=drop_reason,
        raw_row=F.to_json(F.struct("*")),
    )
    return F.when(present(drop_reason), rejected_record)


def _collect_rejected_rows(
    raw_dfs: dict[str, DataFrame], price_summary: DataFrame
) -> DataFrame:
    """Return the union of the rejected price, user and account rows."""
    user_and_account_dfs = [
        raw_dfs[name].select(_rejected_row_json(name).alias("dropped"))
        for name in ("raw_users", "raw_accounts")
    ]
    return union_all(map(_dropped, [price_summary, *user_and_account_dfs]))


def _rebuild_facts(
    tables: dict[str, StoredTable],
    raw_dfs: dict[str, DataFrame],
    trades_without_id: DataFrame,
) -> None:
    securities = tables["dim_security"].read().select("ticker", "security_key")
    accounts = (
        tables["dim_account"].read().select("account_id", "account_key", "user_key")
    )
    prices = facts.build_daily_price_facts(raw_dfs["raw_prices"])
    resolved_prices = key_join(prices, securities, ["ticker"]).select(
        "security_key", *prices.columns[1:]
    )
    resolved_trades = facts.resolve_trades(raw_dfs["raw_trades"], securities, accounts)
    trade_keys = (
        "trade_id",
        "trade_date_key",
        "security_key",
        "account_key",
        "user_key",
    )
    run_together(
        securities.sparkSession,
        lambda: tables["fct_daily_prices"].overwrite(resolved_prices),
        lambda: facts.write_trade_facts(
            tables["fct_trades"],
            tables["dropped_trades"],
            trades_without_id,
            resolved_trades,
            trade_keys,
        ),
    )


def _rebuild_mart(tables: dict[str, StoredTable]) -> None:
    trades = tables["fct_trades"].read()
    prices = tables["fct_daily_prices"].read()
    positions = marts.open_positions(
        trades, ["account_key", "security_key", "user_key"]
    )
    latest_prices = prices.groupBy("security_key").agg(
        F.max_by("close_price", "date_key").alias("last_price")
    )
    priced_positions = lookup_join(
        positions, latest_prices, ["security_key"], "left", profile=trades
    )
    tables[_MART_TABLE].overwrite(marts.with_valuation(priced_positions))


def star_schema_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: dimensions.Cutoffs = dimensions.LOAD_CUTOFFS,
) -> DataFrame:
    """Load the brokerage warehouse once per cutoff, and report row counts and control totals per table.

    Cutoffs covered by an earlier load are skipped, so a rerun is a no-op unless new rows have been ingested.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    for cutoff in cutoffs:
        tables = load_star_schema(spark, data_dir, target_dir, cutoff)
    load_metadata = tables[_MART_TABLE].notes
    return (
        with_placeholder_rows(
            _control_values({name: tables[name].read() for name in MODEL_KEYS}),
            table_name=MODEL_KEYS,
        )
        .groupBy("table_name")
        .agg(
            translate("table_name", load_metadata["first_rows"], 0)
            .cast("bigint")
            .alias("first_rows"),
            F.count("row").alias("final_rows"),
            F.sum("control").alias("control_total"),
            translate("table_name", load_metadata["key_violations"])
            .cast("bigint")
            .alias("key_violations"),
        )
    )
