"""Class sessions: ordered lists of questions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import present
from tallyhouse.functions.json_values import allowing_repeated_keys, parse_text_list
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.functions.text import path_safe_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_window_measures, position
from tallyhouse.operators.picking import top_n_per_group
from tallyhouse.plans.questions.bank import is_active
from tallyhouse.sources.exports import export_documents
from tallyhouse.sources.partitioning import by_hash
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import StoredTable

QUESTIONS_PER_TOPIC = 3

_CLOSING_RULE = "---"


def placements(bank: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode the bank to one row per placement with a non-null session name, including any ``extra_columns``."""
    return bank.select("question_id", *extra_columns, F.inline("placements")).filter(
        present("session_name")
    )


def _render_question_markdown() -> Column:
    """Render a question as Markdown, from its heading text to the closing horizontal rule, omitting empty parts."""

    def format_paragraph(template: str, name: str) -> Column:
        return F.when(F.col(name) != "", F.format_string(template, name))

    points = F.col("points")
    return F.concat_ws(
        "\n\n",
        "question_text",
        format_paragraph("*%s*", "context_text"),
        format_paragraph("**Hint:** %s", "hint_text"),
        F.when(
            F.size(points) > 0,
            F.concat_ws("\n- ", F.lit("**Discussion Points:**"), points),
        ),
        format_paragraph("**Sample Answer (facilitator):** %s", "sample_answer"),
        F.lit(_CLOSING_RULE),
    )


def build_session_documents(bank: DataFrame) -> DataFrame:
    """Return one row per session with its counts and a Markdown document of its ordered questions."""
    rendered = (
        bank.filter(F.size("placements") > 0)
        .withColumn("points", parse_text_list("discussion_points"))
        .withColumn("text", _render_question_markdown())
    )
    sorted_texts = F.sort_array(
        F.collect_list(F.struct("order_index", "question_id", "text"))
    ).text
    sections = F.transform(
        sorted_texts,
        lambda text, index: F.concat(F.lit("## Q"), index + 1, F.lit(": "), text),
    )
    return (
        placements(rendered, "text")
        .groupBy("session_name")
        .agg(
            F.min("session_date").alias("session_date"),
            F.count("*").alias("question_count"),
            F.count_if(F.col("was_used") == 1).alias("used_count"),
            F.concat(
                F.lit("# "), "session_name", F.lit("\n\n"), F.array_join(sections, "\n")
            ).alias("markdown"),
        )
    )


def build_rolling_curriculum(bank: DataFrame) -> DataFrame:
    """Build the default (``week_number``, ``topic``) curriculum: week w covers topics w and w + 1, sorted by name."""
    topics = with_window_measures(
        bank.select("topic").distinct(), [], ["topic"], number=position()
    )
    topic_number = F.col("number").cast("int")
    return topics.select(
        F.explode(F.array(topic_number - 1, topic_number)).alias("week_number"), "topic"
    )


def propose_weekly_questions(
    bank: DataFrame, curriculum: DataFrame, per_topic: int = QUESTIONS_PER_TOPIC
) -> DataFrame:
    """Return the top ``per_topic`` active questions by placement count for each curriculum week and topic."""
    active = bank.filter(is_active()).select(
        "topic", "question_id", zero_if_null(F.array_size("placements")).alias("uses")
    )
    top_questions = top_n_per_group(
        active, ["topic"], [F.desc("uses"), "question_id"], per_topic
    )
    return curriculum.join(top_questions, "topic").select(
        "week_number", "question_id", "topic"
    )


def get_or_create_placements(bank: DataFrame, output_dir: str) -> StoredTable:
    """Return the mutable placements table in ``output_dir``, initialising it from the bank if it does not exist."""
    path = f"{output_dir}/session_placements"
    key = ["session_name", "question_id"]
    table = StoredTable(bank.sparkSession, path, key, by_hash("session_name"))
    if not table.exists:
        table.overwrite(placements(bank, "topic"))
    return table


def append_proposals(table: StoredTable, proposals: DataFrame) -> DataFrame:
    """Append each week's proposed questions to that week's sessions, and return the inserted rows.

    Questions already in a session are skipped. The number of proposals per week is expected to be small.
    """
    existing = table.read()
    sessions = existing.groupBy("session_name").agg(
        F.min("week_number").alias("week_number"),
        F.min("session_date").alias("session_date"),
        zero_if_null(F.max("order_index")).alias("last_index"),
    )
    missing = lookup_join(sessions, proposals, ["week_number"], profile=existing).join(
        existing.select(*table.key).distinct(), table.key, "anti"
    )
    offset = F.row_number().over(
        Window.partitionBy("session_name").orderBy("question_id")
    )
    new_placements = missing.withColumns(
        {"order_index": F.col("last_index") + offset, "was_used": F.lit(0)}
    )
    return table.append(new_placements.select(*existing.columns))


def reorder_session(
    table: StoredTable, session_name: str, question_ids: Sequence[int]
) -> None:
    """Reindex a session's ``question_ids`` from 0 in the given order. Other questions keep their index."""
    matched = table.read().filter(
        (F.col("session_name") == session_name)
        & F.col("question_id").isin(*question_ids)
    )
    new_position = F.array_position(
        F.lit(list(question_ids)).cast("array<bigint>"), F.col("question_id")
    )
    table.replace(
        matched, matched.withColumn("order_index", (new_position - 1).cast("int"))
    )


@allowing_repeated_keys
def session_markdown_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each class session as Markdown to the next numbered directory in ``sessions``, and return the sessions."""
    sessions = materialize(
        build_session_documents(read_table(spark, data_dir, "question_bank"))
    )
    export_dir = f"{resolve_output_dir(spark, output_dir)}/sessions"
    file_name = F.concat(path_safe_name("session_name"), F.lit(".md"))
    export_documents(sessions, export_dir, file_name, F.col("markdown"), _CLOSING_RULE)
    return sessions


def session_curriculum_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    curriculum: DataFrame | None = None,
) -> DataFrame:
    """Append questions to each session based on its curriculum week's topics, and return the new placements."""
    bank = read_table(spark, data_dir, "question_bank")
    proposals = propose_weekly_questions(
        bank, build_rolling_curriculum(bank) if curriculum is None else curriculum
    )
    added = append_proposals(
        get_or_create_placements(bank, resolve_output_dir(spark, output_dir)),
        materialize(proposals),
    )
    return added.select(
        "session_name", "question_id", "week_number", "topic", "order_index"
    )
