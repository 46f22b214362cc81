"""Keyword-based intent classification for free-text cost questions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    ColumnOrName,
    any_of,
    column,
    first_matching_label,
)
from tallyhouse.sources.raw import read_table

# Intent -> keywords, in priority order. The first intent with a substring match in the question is selected, so
# specific intents must come before general ones.
INTENT_KEYWORDS = {
    "clustering": ("cluster",),
    "materialized_views": ("materialized", "mview"),
    "ingest": ("pipe", "ingest"),
    "search_optimization": ("search opt", "search-opt"),
    "tasks": ("task",),
    "acceleration": ("acceleration", "qas"),
    "replication": ("replicat",),
    "transfer": ("transfer", "egress", "cross-region", "cross region"),
    "slow": ("slow", "regress", "longer", "duration", "took"),
    "idle": ("idle", "waste", "wasting", "suspend"),
    "queue": ("queu", "wait", "overload"),
    "spill": ("spill",),
    "fix": ("fix", "recommend", "should i", "action", "resolve", "remediat"),
    "when": ("when", "start", "since", "date"),
    "why": (
        "why",
        "bill",
        "increase",
        "went up",
        "go up",
        "up?",
        "expensive",
        "cost more",
        "spike",
    ),
    "warehouses": ("warehouse",),
}
FALLBACK_INTENT = "help"


def _classify_intent(lowercase_question: ColumnOrName) -> Column:
    text = column(lowercase_question)
    conditions = {
        intent: any_of(map(text.contains, keywords))
        for intent, keywords in INTENT_KEYWORDS.items()
    }
    return first_matching_label(conditions, FALLBACK_INTENT)


def route_questions(payloads: DataFrame) -> DataFrame:
    """Return each cost question with its classified ``intent``."""
    questions = payloads.filter(F.col("payload_kind") == "cost_question").withColumn(
        "lowered", F.lower("body")
    )
    return questions.select(
        "payload_id",
        F.col("body").alias("question"),
        _classify_intent("lowered").alias("intent"),
    )


def cost_question_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route free-text cost questions to the analysis that answers them."""
    return route_questions(read_table(spark, data_dir, "raw_payloads")).drop("question")
