"""End-to-end tests for the LLM jobs and the corpus pipeline."""

import os
import re
import subprocess
import sys
import zlib
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from tallyhouse import llm
from tallyhouse.llm import sql
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    create_raw_df,
    records,
    to_sorted_tuples,
)

JOBS_WITH_SQL = [name for name in llm.__all__ if hasattr(sql, name.upper())]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_results_match_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(llm, name)(spark, sample_dir), getattr(sql, name.upper()), sample_dir
    )


@pytest.mark.parametrize(
    "job", [*(getattr(llm, name) for name in llm.__all__), corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize("job", [llm.document_shards, llm.line_dedup])
def test_sharding_and_line_dedup_plans_have_no_python_operators(
    spark, tiny_dir, monkeypatch, job
):
    original_write, plans = DataFrame.write.fget, []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(capture_plan))
    materialize(job(spark, tiny_dir))
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", "".join(plans))


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    """Run the stages on high-quality samples plus synthetic junk, boilerplate, a near duplicate and a leak."""
    connection = connect_duckdb(sample_dir)
    [(leak,)] = connection.sql("SELECT min(text) FROM benchmark").fetchall()
    paragraphs_sql = """
        SELECT DISTINCT line FROM (
            SELECT unnest(string_split(text, chr(10))) AS line FROM documents JOIN labels USING (doc_id)
            WHERE quality = 1 AND NOT EXISTS (FROM benchmark b WHERE contains(documents.text, b.text)))
        WHERE length(line) > 900 ORDER BY md5(line) LIMIT 8"""
    clean_texts = [line for (line,) in connection.sql(paragraphs_sql).fetchall()]
    notice = "This notice is printed at the foot of every single page."
    texts = [f"{text}\n{notice}" for text in clean_texts[:5]]
    texts += [
        clean_texts[5],
        f"{clean_texts[5]} And more.",
        f"{clean_texts[6]} {leak}",
        clean_texts[7].replace(" ", "$$$ "),
    ]
    rows = records(
        "doc_id text n_chars",
        *[(n, text, len(text)) for n, text in enumerate(texts)],
        (0, texts[0], None),
    )
    docs = with_conflicting_columns(create_raw_df(spark, "documents", rows))
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        results.append(docs.orderBy("doc_id").collect())

    assert [[row.doc_id for row in result] for result in results] == [
        [0, 0, 1, 2, 3, 4, 5, 6, 7],
        [0, 1, 2, 3, 4, 5, 6, 7],
        [0, 1, 2, 3, 4, 5, 7],
        [0, 1, 2, 3, 4, 5],
        [0, 1, 2, 3, 4, 5],
    ]
    assert [(row.text, row.n_chars) for row in results[3]] == [
        (t, len(t)) for t in (*clean_texts[:4], texts[4], clean_texts[5])
    ]
    assert_conflicting_columns_preserved(results[3])


def test_drops_documents_left_empty_by_line_dedup(spark, sample_dir):
    notice = "This notice is printed at the foot of every single page.\n"
    docs = documents(
        spark, dict(enumerate([None, f"{notice}Own words.", *[notice] * 4]))
    )
    assert to_sorted_tuples(
        corpus_pipeline.strip_shared_lines(spark, docs, sample_dir)
    ) == [(1, "Own words."), (5, notice)]


def test_jobs_run_without_library_installed_on_workers(tiny_dir, tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    script = Path(__file__).with_name("run_uninstalled.py")
    subprocess.run(
        [sys.executable, script, tiny_dir],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=900,
    )


def test_pipeline_writes_token_ids_and_retains_enough_of_dirty_corpus(
    spark, rough_dir, output
):
    pieces = corpus_pipeline.run(spark, rough_dir, output).collect()
    sequences = dict(spark.read.parquet(output).select("sequence_id", "ids").collect())
    for piece in pieces:
        assert (
            zlib.crc32(
                sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            )
            == piece.ids_crc32
        )
    assert (
        len({row.doc_id for row in pieces})
        > 0.4 * read_table(spark, rough_dir, "documents").count()
    )
