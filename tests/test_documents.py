from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.exports import export_documents, get_latest_export


def run_export(spark, folder, documents, text_expr="text"):
    df = spark.createDataFrame(list(documents.items()), "name string, text string")
    export_documents(df, folder, F.col("name"), F.expr(text_expr))


def current(spark, folder):
    parts = Path(get_latest_export(spark, str(folder))).glob("*/part-*")
    return {
        part.parent.name.removeprefix("document="): part.read_bytes().decode()
        for part in parts
    }


def test_export_supports_hadoop_filesystem_paths(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.documents.link./shared", tmp_path.as_uri()
    )
    run_export(
        spark,
        "viewfs://documents/shared/notes",
        {"a": "é😀\r\n\n", "b": "open", "c": "", "d": None},
    )
    assert current(spark, tmp_path / "notes") == {
        "a": "é😀\r\n\n",
        "b": "open\n",
        "c": "\n",
        "d": "\n",
    }


def test_export_atomically_replaces_previous_export(spark, output):
    run_export(spark, output, {"a": "old", "b": "old"})
    with pytest.raises(Exception, match="stopped"):
        run_export(
            spark,
            output,
            {"a": "new", "b": "new"},
            "if(name = 'a', text, raise_error('stopped'))",
        )
    assert current(spark, output) == {"a": "old\n", "b": "old\n"}
    run_export(spark, output, {"a": "new"})
    assert current(spark, output) == {"a": "new\n"}
    run_export(spark, output, {})
    assert current(spark, output) == {}
