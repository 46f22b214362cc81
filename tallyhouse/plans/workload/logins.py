"""Auditing of failed logins."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.columns import present
from tallyhouse.functions.dates import in_time_range
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_window_measures, running_sum
from tallyhouse.sources.raw import extract_log_records, read_table


def get_failed_logins(
    account_log: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return failed logins in ``[start, end)`` with a ``recency`` rank (1 is the latest). Ties share a rank.

    An attack can produce an unbounded number of failures in one hour, so ranking avoids a single-partition window.
    """
    attempts = extract_log_records(account_log, "LOGIN", "login_try").withColumnRenamed(
        "entity_name", "user_name"
    )
    failures = attempts.filter(
        in_time_range("logged_at", start, end) & present("error_code")
    )
    counts = with_window_measures(
        failures.groupBy("logged_at").count(),
        [],
        [F.desc("logged_at")],
        since=running_sum("count"),
    )
    ranks = counts.select(
        "logged_at", (F.col("since") - F.col("count") + 1).alias("recency")
    )
    return lookup_join(failures, ranks, ["logged_at"])


def login_failure_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, hours: int = 1
) -> DataFrame:
    """Return failed logins and their error details for the ``hours`` before ``as_of``, most recent first."""
    failures = get_failed_logins(
        read_table(spark, data_dir, "account_log"),
        as_of - timedelta(hours=hours),
        as_of,
    )
    return failures.orderBy("recency")
