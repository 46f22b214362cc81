"""Exact-match scoring of evaluation runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import json_values
from tallyhouse.functions.columns import holds, present
from tallyhouse.functions.text import strip_ascii
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_window_measures, previous
from tallyhouse.sources.raw import read_payloads
from tallyhouse.sources.scratch import materialize

_CASE_KEY_COLUMNS = ("suite", "run", "case")


def parse_records(payloads: DataFrame) -> DataFrame:
    """Parse each record's suite, run and case, and add a ``passes`` flag. Missing or mistyped fields parse as null."""
    suite, case, expected, actual = (
        json_values.as_string(json_values.member("record", name))
        for name in ("suite", "case", "expected", "actual")
    )
    return payloads.withColumn("record", json_values.parse("body")).select(
        "payload_id",
        suite.alias("suite"),
        json_values.as_integer(json_values.member("record", "run")).alias("run"),
        case.alias("case"),
        F.when(
            present(expected), holds(strip_ascii(actual) == strip_ascii(expected))
        ).alias("passes"),
    )


def compare_runs(records: DataFrame) -> DataFrame:
    """Compute accuracy per suite and run, and count the cases whose outcome changed since the suite's previous run.

    Each case is deduplicated to its latest complete record per run. Cases missing from either run count as
    neither regressed nor recovered.
    """
    cases = (
        records.dropna()
        .groupBy(*_CASE_KEY_COLUMNS)
        .agg(F.max_by("passes", "payload_id").alias("passes"))
    )
    runs = with_window_measures(
        cases.select("suite", "run").distinct(),
        ["suite"],
        ["run"],
        previous_run=previous("run"),
    )
    passes = F.col("passes")
    passed_before = F.col("passed_before")
    return (
        lookup_join(cases, runs, ["suite", "run"], profile=records)
        .join(
            cases.toDF("suite", "previous_run", "case", "passed_before"),
            ["suite", "previous_run", "case"],
            "left",
        )
        .groupBy("suite", "run")
        .agg(
            F.count("*").alias("cases"),
            F.count_if(passes).alias("passed"),
            (F.count_if(passes) / F.count("*")).alias("accuracy"),
            F.max("previous_run").alias("previous_run"),
            F.count_if(passed_before & ~passes).alias("regressed"),
            F.count_if(~passed_before & passes).alias("recovered"),
        )
    )


@json_values.allowing_repeated_keys
def model_eval_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every evaluation run and count the cases that regressed since the previous run."""
    return compare_runs(
        materialize(parse_records(read_payloads(spark, data_dir, "eval_record")))
    )
