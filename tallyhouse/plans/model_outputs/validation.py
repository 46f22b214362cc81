"""Schema validation for the structured outputs of stock-research agents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import json_values
from tallyhouse.functions.columns import (
    all_matching_labels,
    first_matching_label,
    holds,
    record,
)
from tallyhouse.functions.json_values import (
    as_number,
    as_string,
    as_string_list,
    as_integer,
)
from tallyhouse.functions.numbers import growth_percent
from tallyhouse.functions.trading import reward_to_risk
from tallyhouse.sources.raw import read_payloads
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import write_tables

# Converts a JSON value to a typed value, or to null if it is invalid.
FieldParser = Callable[[Column], Column]


def _enum_parser(*allowed: str) -> FieldParser:
    return lambda value: F.when(as_string(value).isin(*allowed), as_string(value))


def _parse_score(value: Column) -> Column:
    return F.when(as_integer(value).isin(*range(1, 11)), value.try_cast("int"))


# The required fields of each kind of output.
OUTPUT_SCHEMAS: dict[str, dict[str, FieldParser]] = {
    "research": {
        "company_name": as_string,
        "ticker": as_string,
        "sector": as_string,
        "company_overview": as_string,
        "news_summary": as_string,
        "current_price": as_number,
        "key_facts": as_string_list,
        "sentiment": _enum_parser("POSITIVE", "NEGATIVE", "NEUTRAL"),
    },
    "analysis": {
        "rsi_interpretation": as_string,
        "macd_interpretation": as_string,
        "ma_interpretation": as_string,
        "technical_summary": as_string,
        "support_level": as_number,
        "resistance_level": as_number,
        "opportunities": as_string_list,
        "risks": as_string_list,
        "trend": _enum_parser("BULLISH", "BEARISH", "NEUTRAL"),
        "technical_score": _parse_score,
    },
    "recommendation": {
        "reasoning": as_string,
        "time_horizon": as_string,
        "entry_price": as_number,
        "target_price": as_number,
        "stop_loss": as_number,
        "action": _enum_parser("BUY", "SELL", "HOLD"),
        "risk_level": _enum_parser("LOW", "MEDIUM", "HIGH"),
        "confidence": _parse_score,
    },
}


def validate_outputs(payloads: DataFrame) -> DataFrame:
    """Add ``is_valid``, the sorted ``bad_fields``, and a struct of typed fields named after the payload kind.

    If the body can't be parsed as a JSON object, ``bad_fields`` is ``body`` or ``too_large``.
    """
    parse_errors = {
        "too_large": json_values.is_too_large("body", "document"),
        "body": ~json_values.is_object("document"),
    }
    typed_structs = {}
    error_labels = [first_matching_label(parse_errors)]
    for kind, fields in OUTPUT_SCHEMAS.items():
        matches_kind = F.col("payload_kind") == kind
        parsed_fields = {
            name: parser(json_values.member("document", name))
            for name, parser in fields.items()
        }
        typed_structs[kind] = F.when(matches_kind, record(**parsed_fields))
        error_labels.append(
            F.when(
                matches_kind,
                all_matching_labels(
                    {name: F.col(kind)[name].isNull() for name in sorted(fields)}
                ),
            )
        )
    return (
        payloads.withColumn("document", json_values.parse("body"))
        .withColumns(typed_structs)
        .select(
            "payload_id",
            "payload_kind",
            "body",
            *typed_structs,
            F.coalesce(*error_labels).alias("bad_fields"),
        )
        .withColumn("is_valid", F.col("bad_fields") == "")
    )


def get_valid_outputs(validated: DataFrame, kind: str) -> DataFrame:
    """Return the valid outputs of the given kind, flattened into typed columns."""
    return validated.filter(F.col("is_valid") & (F.col("payload_kind") == kind)).select(
        "payload_id", f"{kind}.*"
    )


@json_values.allowing_repeated_keys
def agent_output_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all structured outputs, writing valid ones to a table per kind and the rest to ``invalid_outputs``."""
    validated = materialize(
        validate_outputs(read_payloads(spark, data_dir, *OUTPUT_SCHEMAS))
    )
    write_tables(
        resolve_output_dir(spark, output_dir),
        invalid_outputs=validated.filter(~F.col("is_valid")).select(
            "payload_id", "payload_kind", "bad_fields", "body"
        ),
        **{kind: get_valid_outputs(validated, kind) for kind in OUTPUT_SCHEMAS},
    )
    return validated.select("payload_id", "payload_kind", "is_valid", "bad_fields")


@json_values.allowing_repeated_keys
def recommendation_reward_to_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reward-to-risk ratio of each valid buy or sell recommendation and check its price consistency.

    Prices are consistent if the target is on the profitable side of the entry and the stop loss is on the other side.
    """
    validated = materialize(
        validate_outputs(read_payloads(spark, data_dir, "recommendation")).drop("body")
    )
    reward_risk_ratio = reward_to_risk("entry_price", "target_price", "stop_loss")
    target_matches_action = (F.col("target_price") > F.col("entry_price")) == (
        F.col("action") == "BUY"
    )
    recommendations = get_valid_outputs(validated, "recommendation").filter(
        F.col("action") != "HOLD"
    )
    return recommendations.select(
        "payload_id",
        "action",
        "confidence",
        growth_percent("target_price", "entry_price").alias("target_move_pct"),
        growth_percent("stop_loss", "entry_price").alias("stop_move_pct"),
        reward_risk_ratio.alias("reward_to_risk"),
        holds(reward_risk_ratio.isNotNull() & target_matches_action).alias(
            "is_consistent"
        ),
    )
