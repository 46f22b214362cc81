"""Daily price fact table partitioned by month. Each incremental load overwrites only the changed partitions.

A month's facts depend on other months through only two closes per ticker: the last close before the month and the
earliest close overall. Two state tables, also partitioned by month, limit recomputation to the affected months:

* ``price_bars``: the latest version of every bar, unrounded. An update that changes no fact is recorded only here.
* ``ticker_months``: each ticker's first and last close per month, and the two reference closes used for its facts.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import present, record
from tallyhouse.functions.dates import bucket_start
from tallyhouse.functions.numbers import VALUATION
from tallyhouse.operators.joins import semi_join_keys
from tallyhouse.operators.merge import upsert_newer
from tallyhouse.plans.star.facts import price_fact_columns, filter_valid_bars
from tallyhouse.sources.loads import get_last_load, plan_next_load
from tallyhouse.sources.named import register_stored_table
from tallyhouse.sources.partitioning import by_month
from tallyhouse.sources.raw import filter_by_ingestion_time, read_table
from tallyhouse.sources.scratch import materialize, resolve_output_dir, scratch_scope
from tallyhouse.sources.stored import StoredTable

FACT, LOG = "fct_prices_by_month", "price_reloads"

_BAR = ["ticker", "price_date"]
_FACT_KEY = ["ticker", "date_key"]
_TICKER_MONTH = ["ticker", "month_start"]
_MONTH_KEY = "int(date_key div 100)"


def reload_changed_months(
    prices: DataFrame,
    output_dir: str,
    cutoff: datetime | None = None,
    full_refresh: bool = False,
) -> StoredTable:
    """Load prices ingested between the last load and ``cutoff`` into the fact table, and log the rewritten months.

    The fact table is published last, with the load number, so a rerun retries an interrupted load but not a completed one.
    """
    spark = prices.sparkSession
    partition_spec = {"month_key": _MONTH_KEY}
    fact = StoredTable(
        spark,
        f"{output_dir}/{FACT}",
        _FACT_KEY,
        partition_spec,
        draft=True,
        sort_by=_FACT_KEY,
    )
    batch = fact.version.number + 1
    bars = StoredTable(
        spark,
        f"{output_dir}/price_bars",
        _BAR,
        by_month("price_date"),
        batch=batch,
        sort_by=_BAR,
    )
    months = StoredTable(
        spark,
        f"{output_dir}/ticker_months",
        _TICKER_MONTH,
        by_month("month_start"),
        batch=batch,
    )
    log = StoredTable(spark, f"{output_dir}/{LOG}", batch=batch)
    if full_refresh:
        for table in (fact, bars, months, log):
            table.start_over()
    if load := plan_next_load(fact, cutoff, prices):
        incoming = filter_valid_bars(
            filter_by_ingestion_time(
                prices, since=get_last_load(fact).resume_at, before=cutoff
            )
        )
        incoming = incoming.withColumn(
            "month_start", bucket_start("price_date", "MONTH")
        ).drop("_source", "_ingested_at")
        with scratch_scope(spark):
            affected_months = _months_to_recompute(
                months, bars, upsert_newer(bars, incoming, F.col("_seq"))
            )
            partitions = months.partitions_of(affected_months)
            recomputed = _build_month_facts(
                affected_months, bars.read(partitions=partitions)
            )
            existing = (
                fact.read(partitions=partitions) if fact.exists else recomputed.limit(0)
            )
            changes = materialize(_find_changed_facts(recomputed, existing))
            changed = changes.drop("is_added")
            unchanged = fact.read_near(changed).join(changed, _FACT_KEY, "anti")
            rewritten = fact.overwrite_partitions(
                unchanged.unionByName(changed), load=load
            )
            log.append(
                _summarise_month_changes(rewritten, changes).select(
                    F.lit(load.number).alias("run_no"), "*"
                )
            )
        fact.publish()
    return fact


def _months_to_recompute(
    months: StoredTable, bars: StoredTable, new_bars: DataFrame
) -> DataFrame:
    """Upsert and return the ``ticker_months`` rows that have new bars or a changed reference close."""
    affected_bars = semi_join_keys(
        bars.read_near(new_bars), new_bars.select(*_TICKER_MONTH).distinct()
    )
    boundary_closes = record(
        first=F.min_by("close_price", "price_date"),
        last=F.max_by("close_price", "price_date"),
    )
    updates = materialize(
        affected_bars.groupBy(*_TICKER_MONTH).agg(boundary_closes.alias("new_ends"))
    )
    ticker_window = Window.partitionBy("ticker").orderBy("month_start")
    ref_closes = record(
        previous=F.lag("ends.last").over(ticker_window),
        first=F.first("ends.first").over(ticker_window),
    )
    schema_template = updates.withColumnRenamed("new_ends", "ends").withColumn(
        "inherited", ref_closes
    )
    existing = semi_join_keys(
        months.read_or_empty(schema_template), updates.select("ticker").distinct()
    )
    merged = existing.join(updates, _TICKER_MONTH, "full").withColumn(
        "ends", F.coalesce("new_ends", "ends")
    )
    affected = merged.withColumn("now", ref_closes).filter(
        present("new_ends") | (F.col("now") != F.col("inherited"))
    )
    return months.upsert(
        affected.select(*_TICKER_MONTH, "ends", F.col("now").alias("inherited"))
    )


def _build_month_facts(ticker_months: DataFrame, bars: DataFrame) -> DataFrame:
    month_window = Window.partitionBy(*_TICKER_MONTH).orderBy("price_date")
    previous_close = F.coalesce(
        F.lag("close_price").over(month_window), "inherited.previous"
    )
    columns = price_fact_columns(previous_close, F.col("inherited.first"))
    return bars.join(ticker_months, _TICKER_MONTH).select(*columns)


def _find_changed_facts(facts: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the new and updated fact rows, with ``is_added`` set to true for new keys."""
    joined = facts.join(
        existing.select(*_FACT_KEY, F.struct("*").alias("stored")), _FACT_KEY, "left"
    )
    changed = joined.filter(~F.col("stored").eqNullSafe(F.struct(*facts.columns)))
    return changed.select(*facts.columns, F.isnull("stored").alias("is_added"))


def _summarise_month_changes(rewritten: DataFrame, changes: DataFrame) -> DataFrame:
    combined = rewritten.unionByName(
        changes.select("date_key", "is_added"), allowMissingColumns=True
    )
    return combined.groupBy(F.expr(_MONTH_KEY).alias("month_key")).agg(
        F.count_if("is_added").alias("rows_added"),
        F.count_if(~F.col("is_added")).alias("rows_changed"),
        F.count("ticker").alias("row_count"),
        F.sum("close_price").cast(VALUATION).alias("close_total"),
        F.sum("prev_close").cast(VALUATION).alias("prev_close_total"),
    )


def price_fact_partition_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime | None] = (
        datetime(2026, 5, 1),
        datetime(2026, 6, 5),
        None,
    ),
    full_refresh: bool = False,
    table_name: str | None = None,
) -> DataFrame:
    """Overwrite the changed monthly partitions of the price fact table, and return the months rewritten by each run.

    If ``table_name`` is given, register the fact table under that name so it can be queried with SQL.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    prices = read_table(spark, data_dir, "raw_prices")
    for cutoff in cutoffs[-1:] if full_refresh else cutoffs:
        fact = reload_changed_months(prices, base_dir, cutoff, full_refresh)
    if table_name:
        register_stored_table(fact, table_name)
    return StoredTable(spark, f"{base_dir}/{LOG}").read()
