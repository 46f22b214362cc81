"""Repair conversation structure so that user and assistant turns alternate after an optional system prompt.

Spark sorts the turns, detects faults and groups the turns into sections of bounded size; ``repair_grammar`` parses one
terminal per turn. A typical conversation fits in one section and is repaired in one task after a single shuffle. A
longer one is sorted and parsed across many tasks, and only its section outlines, with their chart cells, are combined.
"""

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import any_of, first_matching_label, present, record
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.llm.corpus import (
    skew_aware_join,
    materialize_text_result,
    text_or_empty,
)
from tallyhouse.llm.repair_grammar import (
    VALID_ROLE_PAIRS,
    OTHER_ROLE,
    ROLES,
    UNUSABLE,
    ChartParser,
    EditCosts,
    min_cost_repair,
    join_spans,
)
from tallyhouse.operators.ordered import with_window_measures, position, running_sum
from tallyhouse.sources.scratch import materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")

# Per-turn overhead added to the text length when sizing a section.
_TURN_BYTES = 4096

_PLAN_SCHEMA = """struct<cost bigint, audit string,
    pieces array<struct<section bigint, edits string, turns_before bigint, turns_in_all bigint>>>"""


@dataclass(frozen=True)
class RepairResult:
    """Materialized repair output with one row per section. Each conversation's first section holds its report."""

    sections: DataFrame

    def report(self) -> DataFrame:
        """Return ``gaps``, fault counts, the ``illegal`` pair count, ``cost`` and ``audit`` for each ``conv_id``."""
        return self.sections.filter(present("report")).select("conv_id", "report.*")

    def turns(self) -> DataFrame:
        """Return the repaired turns: ``conv_id``, zero-based ``turn``, ``role``, ``text``, ``edit`` and ``source_turn``."""
        return self.sections.select("conv_id", F.inline("turns"))

    def digests(self) -> DataFrame:
        """Return the ``sha256`` of the ``role:text`` lines per ``conv_id``, streaming long conversations by section."""
        lines = F.transform(
            "turns", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)
        )
        section_texts = self.sections.select(
            "conv_id", "section", "is_whole", F.array_join(lines, "\n").alias("text")
        )
        unsplit_digests = section_texts.filter("is_whole").select(
            "conv_id", F.sha2("text", 256).alias("sha256")
        )
        sorted_sections = (
            section_texts.filter(~F.col("is_whole"))
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "section")
        )
        return unsplit_digests.union(
            sorted_sections.selectExpr("conv_id", "binary(text)").mapInArrow(
                _stream_digests, unsplit_digests.schema
            )
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), section_bytes: int = 4 * 1024**2
) -> RepairResult:
    """Apply the minimum-cost repair to each conversation in a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Rows are ordered by turn (nulls first), role and text. A row's fault is the first that applies: blank (only ASCII
    whitespace), duplicate (same role and text as an earlier row) or truncated (not ending in ``.!?``). Each row is kept
    (K), assigned another role (R) or deleted (D), and empty turns may be inserted (I). Blank and duplicate rows are
    always deleted. Cost ties go to the edit script (``audit``) that sorts first in ASCII order. ``gaps`` counts missing
    numbers between the first and last turn, and ``illegal`` counts invalid role transitions between adjacent rows.

    Null roles and texts are treated as empty, long texts are read in full, and repeated rows count as duplicates. A
    repair may remove every turn. Rows with a null ``conv_id`` and extra columns are ignored; empty input gives no rows.
    """
    df = turns.filter(present("conv_id")).select(
        "conv_id",
        F.col("turn").cast("bigint"),
        *[text_or_empty(name).alias(name) for name in ("role", "text")],
    )
    turn_size = F.octet_length("text").cast("bigint") + _TURN_BYTES

    def repair() -> DataFrame:
        sizes = df.groupBy("conv_id").agg(F.sum(turn_size).alias("size"))
        long_ids = materialize(sizes.filter(F.col("size") > section_bytes).drop("size"))
        if long_ids.isEmpty():
            return _repair_unsplit(df, costs)
        short_df, long_df = (
            skew_aware_join(df, long_ids, ["conv_id"], how) for how in ("anti", "semi")
        )
        return _repair_unsplit(short_df, costs).union(
            _repair_in_sections(long_df, turn_size, section_bytes, costs)
        )

    return RepairResult(materialize_text_result(turns.sparkSession, repair))


def _repair_unsplit(df: DataFrame, costs: EditCosts) -> DataFrame:
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    numbered = df.repartition("conv_id").withColumn(
        "copy", F.row_number().over(duplicate_window)
    )
    sections = _parse_sections(
        numbered.withColumn("section", F.lit(0).cast("bigint")), costs
    )
    planned = _with_repair_plan(sections.withColumn("outlines", F.array("outline")))
    return _edited(planned.withColumn("piece", F.col("pieces")[0]), is_whole=True)


def _repair_in_sections(
    df: DataFrame, turn_size: Column, section_bytes: int, costs: EditCosts
) -> DataFrame:
    numbered = with_window_measures(
        df, ["conv_id", "role", "text"], ["turn"], copy=position()
    )
    with_running_size = with_window_measures(
        numbered,
        ["conv_id"],
        ["turn", "role", "text", "copy"],
        through=running_sum(turn_size),
    )
    sectioned = with_running_size.withColumn(
        "section", F.expr(f"through div {section_bytes}")
    )
    sections = materialize(_parse_sections(sectioned, costs))
    outlines = sections.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("outline")).alias("outlines")
    )
    section_plans = _with_repair_plan(outlines).select(
        "conv_id", "report", F.posexplode("pieces").alias("number", "piece")
    )
    first_report = F.when(F.col("number") == 0, F.col("report")).alias("report")
    section_plans = section_plans.select(
        "conv_id", "piece.section", "piece", first_report
    )
    return _edited(sections.join(section_plans, ["conv_id", "section"]), is_whole=False)


def _parse_sections(df: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each section's sorted ``rows`` and its ``outline``, the summary needed to plan the conversation's repair."""
    text = F.col("text")
    initial = F.left("role", F.lit(1))
    has_end_punctuation = any_of(text.endswith(mark) for mark in ".!?") | text.rlike(
        r"[.!?]\s++\z"
    )
    fault = first_matching_label(
        {"b": ~text.rlike(r"\S"), "d": F.col("copy") > 1, "t": ~has_end_punctuation},
        "-",
    )
    row = F.struct(
        *("turn", "role", "text", "copy"),
        fault.alias("fault"),
        F.when(initial.isin(*ROLES), initial).otherwise(OTHER_ROLE).alias("initial"),
    )

    def to_terminal(turn: Column) -> Column:
        return (
            F.when(turn.fault == "-", turn.initial)
            .when(turn.fault == "t", F.upper(turn.initial))
            .otherwise(UNUSABLE)
        )

    @F.arrow_udf("string")
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = ChartParser(costs)
        for batch in batches:
            encoded = batch.dictionary_encode()
            cells = [
                json.dumps(parser.parse(terminals))
                for terminals in encoded.dictionary.to_pylist()
            ]
            yield pa.array(cells, pa.string()).take(encoded.indices)

    outline = record(
        section=F.col("section"),
        faults=F.array_join("rows.fault", ""),
        initials=F.array_join("rows.initial", ""),
        first_turn=F.array_min("rows.turn"),
        last_turn=F.array_max("rows.turn"),
        distinct_turns=F.size(F.array_distinct(F.array_compact("rows.turn"))),
        cell=F.col("cell"),
    )
    return (
        df.groupBy("conv_id", "section")
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
        .withColumn(
            "cell",
            parse.asNondeterministic()(
                F.array_join(F.transform("rows", to_terminal), "")
            ),
        )
        .select("conv_id", "section", "rows", outline.alias("outline"))
    )


def _with_repair_plan(conversations: DataFrame) -> DataFrame:
    """Add each conversation's ``report`` and per-section edit plans (``pieces``), computed from its ``outlines``."""

    @F.arrow_udf(_PLAN_SCHEMA)
    def plan(outlines: pa.Array) -> pa.Array:
        return pa.array([_plan_repair(sections) for sections in outlines.to_pylist()])

    outlines = F.col("outlines")
    faults, initials = (
        F.array_join(outlines[name], "") for name in ("faults", "initials")
    )
    illegal_count = (
        F.length(initials)
        - 1
        - F.regexp_count(initials, F.lit(f"(?={'|'.join(VALID_ROLE_PAIRS)})"))
    )
    report = record(
        gaps=_turn_gaps(outlines),
        **{
            name: F.regexp_count(faults, F.lit(name[0])).cast("bigint")
            for name in FAULT_TYPES
        },
        illegal=illegal_count.cast("bigint"),
        cost=F.col("plan.cost"),
        audit=F.col("plan.audit"),
    )
    planned = conversations.withColumn("plan", plan.asNondeterministic()("outlines"))
    return planned.withColumns({"report": report, "pieces": F.col("plan.pieces")})


def _turn_gaps(outlines: Column) -> Column:
    """Count missing turn numbers, returning null on 64-bit overflow. A turn number can span two sections."""

    def count_new_turns(outline: Column, index: Column) -> Column:
        overlaps_previous = outline.first_turn == F.get(outlines, index - 1).last_turn
        return outline.distinct_turns - zero_if_null(overlaps_previous.cast("int"))

    distinct_count = F.aggregate(
        F.transform(outlines, count_new_turns),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    expected_count = (
        F.array_max(outlines.last_turn).cast("decimal(20,0)")
        - F.array_min(outlines.first_turn)
        + 1
    )
    return zero_if_null(expected_count - distinct_count).try_cast("bigint")


def _plan_repair(outlines: list[dict]) -> dict:
    cost, edit_script = min_cost_repair(
        join_spans([json.loads(outline["cell"]) for outline in outlines])
    )
    section_plans = []
    start = 0
    turns_before = 0
    total_turns = len(edit_script) - edit_script.count("D")
    for outline in outlines:
        # Each section gets its rows' edits and the insertions before them; the last also gets any trailing insertions.
        edits = re.compile(f"(?:I*[DKR]){{{len(outline['faults'])}}}(?:I+$)?").match(
            edit_script, start
        )[0]
        section_plans.append(
            {
                "section": outline["section"],
                "edits": edits,
                "turns_before": turns_before,
                "turns_in_all": total_turns,
            }
        )
        start = start + len(edits)
        turns_before = turns_before + len(edits) - edits.count("D")
    return {"cost": cost, "audit": edit_script, "pieces": section_plans}


def _edited(sections: DataFrame, is_whole: bool) -> DataFrame:
    """Apply each section's edit plan (``piece``). Roles alternate backwards from the final assistant turn."""
    section_plan = F.col("piece")

    def apply_edit(edit: Column, index: Column) -> Column:
        def count_prior_edits_except(edit_code: str) -> Column:
            return F.length(
                F.replace(F.left(section_plan.edits, index), F.lit(edit_code))
            )

        source = F.when(edit != "I", F.get("rows", count_prior_edits_except("I")))
        turn = section_plan.turns_before + count_prior_edits_except("D")
        expected_role = F.when(
            (section_plan.turns_in_all - turn) % 2 == 1, "assistant"
        ).otherwise("user")
        role = F.when(edit == "K", source.role).otherwise(expected_role)
        text = F.coalesce(source.text, F.lit(""))
        return F.when(
            edit != "D",
            record(turn=turn, role=role, text=text, edit=edit, source_turn=source.turn),
        )

    turns = F.array_compact(F.transform(F.split(section_plan.edits, ""), apply_edit))
    return sections.select(
        "conv_id",
        "section",
        F.lit(is_whole).alias("is_whole"),
        "report",
        turns.alias("turns"),
    )


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sections = (
        section for batch in batches for section in zip(*batch.columns, strict=True)
    )
    for conv_id, conv_sections in groupby(sections, itemgetter(0)):
        digest = hashlib.sha256()
        for index, text in enumerate(
            filter(None, (text.as_py() for _, text in conv_sections))
        ):
            digest.update(b"\n" + text if index else text)
        yield pa.record_batch(
            {"conv_id": pa.repeat(conv_id, 1), "sha256": [digest.hexdigest()]}
        )
