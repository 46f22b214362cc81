"""Bulk-load CSV trade files from a staging directory."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from tallyhouse.functions.columns import (
    all_matching_labels,
    first_matching_label,
    present,
)
from tallyhouse.functions.text import is_full_match, parse_iso_date, parse_strict
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import explode_lines
from tallyhouse.session import run_together
from tallyhouse.sources import files
from tallyhouse.sources.documents import document_name, write_documents
from tallyhouse.sources.raw import read_payloads
from tallyhouse.sources.schemas import TRADE_FIELDS
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.feeds import KEEP_ALL_FILES_OPTIONS
from tallyhouse.streaming.runner import AVAILABLE_NOW, Schedule, for_each_batch

ERROR_POLICIES = ("continue", "skip_file", "abort")

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"


def _parse_field(field: StructField) -> Column:
    raw_value = F.col(f"fields.{field.name}")
    if isinstance(field.dataType, StringType):
        return raw_value
    if isinstance(field.dataType, DateType):
        return parse_iso_date(raw_value)
    pattern = (
        _DECIMAL_PATTERN
        if isinstance(field.dataType, DecimalType)
        else _INTEGER_PATTERN
    )
    return parse_strict(raw_value, pattern, field.dataType.simpleString())


def parse_trade_lines(lines: DataFrame) -> DataFrame:
    """Parse each CSV ``line`` into typed trade columns, plus an ``error`` column that is null for valid lines.

    Fields are read as strings and cast afterwards, because the CSV reader would otherwise accept "1,204.50" as a
    number and pad short lines with nulls.
    """
    schema = StructType.fromDDL(TRADE_FIELDS)
    string_schema = ", ".join(f"{name} string" for name in schema.names)
    is_well_formed = is_full_match("line", ",".join([_CSV_FIELD_PATTERN] * len(schema)))
    fields = F.when(is_well_formed, F.from_csv("line", string_schema, {"escape": '"'}))
    invalid_fields = all_matching_labels(
        {
            name: present(f"fields.{name}") & F.col(name).isNull()
            for name in schema.names
        }
    )
    error = F.when(present("fields"), F.nullif(invalid_fields, F.lit(""))).otherwise(
        "field_count"
    )
    typed_df = lines.withColumn("fields", fields).withColumns(
        {field.name: _parse_field(field) for field in schema}
    )
    return typed_df.withColumn("error", error).drop("fields")


def _with_line_numbers(staged_df: DataFrame) -> DataFrame:
    """Add a per-file ``line_no``, then drop headers and empty lines.

    A file may span several input splits, so the line number is the position within the split plus the line count
    of the file's preceding splits.
    """
    split_keys = ["file_path", "file_block_start"]
    line = F.col("line")
    lines = materialize(staged_df.withColumn("serial", F.monotonically_increasing_id()))
    split_stats = lines.groupBy(*split_keys, "file_size").agg(
        F.count("*").alias("lines"),
        F.sum(F.octet_length(line) + 1).alias("bytes"),
        F.max("serial").alias("last_serial"),
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    # The byte count assumes a line feed after every line, so a file with no trailing newline is off by 1,
    # or by -2 if the reader also stripped a 3-byte BOM.
    no_final_newline = (
        (F.sum("bytes").over(file_window) - F.col("file_size"))
        .isin(1, -2)
        .alias("ends_open")
    )
    splits = split_stats.select(
        *split_keys,
        "last_serial",
        F.sum("lines").over(file_window).alias("last_line_no"),
        no_final_newline,
    )
    ends_in_crlf = line.endswith("\r") & ~(
        F.col("ends_open") & (F.col("serial") == F.col("last_serial"))
    )
    numbered_df = lookup_join(lines, splits, split_keys).select(
        "_source",
        (F.col("last_line_no") - (F.col("last_serial") - F.col("serial")))
        .cast("int")
        .alias("line_no"),
        F.when(ends_in_crlf, F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line"),
    )
    return numbered_df.filter((F.col("line_no") > 1) & (line != ""))


def load_trade_files(
    spark: SparkSession,
    stage_dir: str,
    output_dir: str,
    on_error: str = "continue",
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append trades from unprocessed files in ``stage_dir`` and its subdirectories to ``landed_trades``.

    Invalid lines are written to ``rejected_trade_lines``. With ``continue``, the rest of the file is loaded. With
    ``skip_file``, the rest is also rejected, with the error ``file_skipped``. With ``abort``, the load fails without
    writing anything, and the next run retries the same files. The streaming checkpoint tracks processed files, so
    none is loaded twice.
    """
    if on_error not in ERROR_POLICIES:
        raise ValueError(
            f"on_error must be one of {', '.join(ERROR_POLICIES)}, not {on_error!r}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = materialize(parse_trade_lines(_with_line_numbers(batch_df)))
        invalid_df = lines.filter(present("error"))
        if on_error == "abort" and (
            first_invalid := invalid_df.orderBy("_source", "line_no").first()
        ):
            raise ValueError(
                f"line {first_invalid.line_no} of {first_invalid['_source']} has a bad {first_invalid.error}"
            )
        if on_error == "skip_file":
            skipped_files = invalid_df.select(
                "_source", F.lit("file_skipped").alias("file_error")
            ).distinct()
            flagged_df = lookup_join(lines, skipped_files, ["_source"], "left")
            lines = flagged_df.withColumn(
                "error", F.coalesce("error", "file_error")
            ).drop("file_error")
        rejected_df = lines.filter(present("error")).select(
            "_source", "line_no", "line", "error"
        )
        valid_df = (
            lines.filter(F.col("error").isNull())
            .drop("line", "error")
            .withColumn("_ingested_at", F.localtimestamp())
        )
        run_together(
            spark,
            lambda: StoredTable(
                spark, f"{output_dir}/landed_trades", batch=batch_id
            ).append(valid_df),
            lambda: StoredTable(
                spark, f"{output_dir}/rejected_trade_lines", batch=batch_id
            ).append(rejected_df),
        )

    text_stream = spark.readStream.options(**KEEP_ALL_FILES_OPTIONS).text(
        stage_dir, lineSep="\n", recursiveFileLookup=True
    )
    metadata_cols = [
        f"_metadata.{name}" for name in ("file_path", "file_block_start", "file_size")
    ]
    line_stream = text_stream.select(
        F.col("value").alias("line"), document_name().alias("_source"), *metadata_cols
    )
    return for_each_batch(
        line_stream, process_batch, output_dir, "landed_trades", schedule
    )


def _stage_files(documents: DataFrame, stage_dir: str) -> None:
    """Write each row's ``text`` to a document named by ``_source``, skipping documents that are already staged."""
    spark = documents.sparkSession
    text = F.col("text")
    if files.exists(spark, stage_dir):
        existing_files = spark.read.load(
            stage_dir, "binaryFile", recursiveFileLookup=True
        )
        documents = documents.join(
            materialize(existing_files.select(document_name().alias("_source"))),
            "_source",
            "anti",
        )
        if documents.isEmpty():
            return
    # A trailing carriage return is data, so it must not form a CRLF with the file's final line feed.
    content = F.when(text.endswith("\r"), F.concat(text, F.lit("\r\n"))).otherwise(text)
    write_documents(documents, stage_dir, F.col("_source"), content)


def staged_trade_files_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    on_error: str = "continue",
) -> DataFrame:
    """Stage the CSV trade payloads as files, load them, and return every line with its ``load_status``."""
    output_root = resolve_output_dir(spark, output_dir)
    payloads = read_payloads(spark, data_dir, "trade_csv")
    documents = payloads.select(
        F.concat("payload_id", F.lit(".csv")).alias("_source"),
        F.col("body").alias("text"),
    )
    _stage_files(documents, f"{output_root}/stage")
    load_trade_files(spark, f"{output_root}/stage", output_root, on_error)
    landed, rejected = (
        StoredTable(spark, f"{output_root}/{name}")
        for name in ("landed_trades", "rejected_trade_lines")
    )
    lines = parse_trade_lines(explode_lines(documents.limit(0), "text"))
    if landed.exists:
        lines = landed.read().unionByName(rejected.read(), allowMissingColumns=True)
    return lines.select(
        F.substring_index("_source", ".", 1).cast("bigint").alias("payload_id"),
        "line_no",
        first_matching_label({"rejected": present("error")}, "loaded").alias(
            "load_status"
        ),
        *StructType.fromDDL(TRADE_FIELDS).names,
    )
