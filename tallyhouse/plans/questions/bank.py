"""Search, summary statistics and deduplication for the question bank."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_of, any_of, record
from tallyhouse.functions.json_values import allowing_repeated_keys, parse_text_list
from tallyhouse.functions.text import lower_ascii
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_window_measures, position
from tallyhouse.operators.reshape import with_placeholder_rows
from tallyhouse.sources.partitioning import by_id
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import StoredTable, write_tables

DIMENSION_COLUMNS = ("topic", "age_group", "difficulty", "question_type")
LIST_COLUMNS = ("discussion_points", "follow_up_questions")


def is_active() -> Column:
    """Return a predicate that matches active questions."""
    return F.col("is_active") == 1


def get_or_create_bank(source_df: DataFrame, output_dir: str) -> StoredTable:
    """Return the editable question bank table in ``output_dir``, creating it from ``source_df`` if missing."""
    table = StoredTable(
        source_df.sparkSession,
        f"{output_dir}/question_bank",
        ["question_id"],
        by_id("question_id"),
    )
    if not table.exists:
        table.overwrite(source_df.withColumn("edits_applied", F.lit(0).cast("bigint")))
    return table


@dataclass(frozen=True)
class Search:
    """Question search filters, combined with AND. Unset filters are ignored.

    ``text`` must be a substring of the question or its tags, ignoring ASCII case.
    """

    topic: str | None = None
    age_group: str | None = None
    difficulty: str | None = None
    question_type: str | None = None
    text: str | None = None
    active_only: bool = True
    favourites_only: bool = False
    limit: int | None = 500

    def matches(self) -> Column:
        """Return a predicate that matches questions satisfying every filter."""
        conditions = [
            F.col(name) == getattr(self, name)
            for name in DIMENSION_COLUMNS
            if getattr(self, name) is not None
        ]
        if self.text:
            search_term = lower_ascii(F.lit(self.text))
            conditions.append(
                any_of(
                    lower_ascii(name).contains(search_term)
                    for name in ("question_text", "tag_list")
                )
            )
        if self.active_only:
            conditions.append(is_active())
        if self.favourites_only:
            conditions.append(F.col("is_favourite") == 1)
        return all_of(conditions)


EXAMPLE_SEARCH = Search(difficulty="medium", text="luck")


def find_questions(bank_df: DataFrame, search: Search) -> DataFrame:
    """Return the newest matching questions, numbered from 1, with JSON list columns parsed into arrays."""
    sort_order = [F.desc("created_at"), F.desc("question_id")]
    matches_df = bank_df.filter(search.matches()).drop("placements")
    if search.limit is None:
        ranked_df = with_window_measures(
            matches_df, [], sort_order, result_no=position()
        )
    else:
        limited_df = matches_df.orderBy(*sort_order).limit(search.limit)
        ranked_df = limited_df.withColumn(
            "result_no", F.row_number().over(Window.orderBy(*sort_order))
        )
    return ranked_df.select(
        "question_id",
        F.col("result_no").cast("int"),
        "topic",
        "age_group",
        "question_type",
        "question_text",
        *[parse_text_list(name).alias(name) for name in LIST_COLUMNS],
    )


def count_questions(bank_df: DataFrame) -> DataFrame:
    """Count active questions and favourites per dimension member. Members with only inactive questions get zeros."""
    tags = F.array_remove(
        F.array_distinct(
            F.transform(F.split(F.lower("tag_list"), ","), lambda tag: F.trim(tag))
        ),
        "",
    )
    dimension_members = F.concat(
        F.array(record(dimension=F.lit("total"), member=F.lit("all"))),
        F.array(
            *[
                record(dimension=F.lit(name), member=F.col(name))
                for name in DIMENSION_COLUMNS
            ]
        ),
        F.transform(
            F.coalesce(tags, F.array()),
            lambda tag: record(dimension=F.lit("tag"), member=tag),
        ),
    )
    exploded_df = bank_df.select(
        F.inline(dimension_members), "is_active", "is_favourite"
    )
    return (
        with_placeholder_rows(exploded_df, dimension=["total"], member=["all"])
        .groupBy("dimension", "member")
        .agg(
            F.count_if(is_active()).alias("questions"),
            F.count_if(is_active() & (F.col("is_favourite") == 1)).alias("favourites"),
        )
    )


def find_duplicate_groups(bank_df: DataFrame) -> DataFrame:
    """Return active questions with the same trimmed, lowercased text, numbered oldest first within each group."""
    sort_cols = ["created_at", "question_id"]
    normalised_df = bank_df.filter(is_active()).select(
        *sort_cols, F.lower(F.trim("question_text")).alias("normal_text")
    )
    groups_df = normalised_df.groupBy("normal_text").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(*sort_cols)).question_id.alias("kept_id"),
    )
    duplicates_df = lookup_join(
        normalised_df, groups_df.filter(F.col("group_size") > 1), ["normal_text"]
    )
    return with_window_measures(
        duplicates_df, ["kept_id"], sort_cols, member_no=position()
    ).select(
        "question_id",
        "normal_text",
        "group_size",
        "member_no",
        "kept_id",
        (F.col("question_id") != F.col("kept_id")).alias("is_deleted"),
    )


@allowing_repeated_keys
def question_search(
    spark: SparkSession, data_dir: str, search: Search = EXAMPLE_SEARCH
) -> DataFrame:
    """Search the question bank with any combination of filters and return the newest matches."""
    return materialize(
        find_questions(read_table(spark, data_dir, "question_bank"), search)
    )


def question_bank_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active questions and favourites: overall, and by topic, age group, difficulty, type and tag."""
    return count_questions(read_table(spark, data_dir, "question_bank"))


def question_duplicate_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the duplicate questions and write ``deduplicated_bank``, keeping only the oldest in each group."""
    bank_df = read_table(spark, data_dir, "question_bank")
    duplicates_df = materialize(find_duplicate_groups(bank_df))
    deduplicated_df = bank_df.join(
        duplicates_df.filter("is_deleted"), "question_id", "anti"
    )
    write_tables(
        resolve_output_dir(spark, output_dir), deduplicated_bank=deduplicated_df
    )
    return duplicates_df
