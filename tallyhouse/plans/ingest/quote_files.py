"""Parse fixed-width, XML and log quote files, each with one quote per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import present, record
from tallyhouse.functions.numbers import PRICE
from tallyhouse.functions.text import is_full_match, parse_iso_date, parse_strict
from tallyhouse.operators.reshape import explode_lines
from tallyhouse.operators.sizing import spread
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import write_tables

# Line layouts for the three formats, and the close price pattern they share.
_FIXED_WIDTHS = {"ticker": 10, "date": 10, "close": 12}
_XML_ATTRIBUTES = r"""(?:\s+[^\s=<>]+\s*=\s*(?:"[^"<]*"|'[^'<]*'))*+\s*"""
_XML_DATE, _XML_CLOSE = (
    rf"<{name}\s*>(?:[^<]++|<!\[CDATA\[.*?\]\]>)*+</{name}\s*>\s*"
    for name in ("date", "close")
)
_XML_PATTERN = rf"\s*<quote{_XML_ATTRIBUTES}>\s*(?:{_XML_DATE}{_XML_CLOSE}|{_XML_CLOSE}{_XML_DATE})</quote\s*>\s*"
_LOG_PATTERN = r"\A([^ ]*) INFO ticker=([^ ]*) close=([^ ]*)\z"
_CLOSE_PATTERN = r"[0-9]{1,14}(?:\.[0-9]{1,4})?"
_QUOTE_COLUMNS = ("ticker", "price_date", "close_price")


def _parse_fixed_width_line(line: Column) -> Column:
    fields, offset = {}, 0
    for name, width in _FIXED_WIDTHS.items():
        fields[name] = F.trim(line.substr(offset + 1, width))
        offset += width
    return F.when(F.length(line) == offset, record(**fields))


def _parse_xml_line(line: Column) -> Column:
    """Parse an XML quote line.

    ``from_xml`` decodes entities but ignores the root element name and trailing content, so a regex validates those.
    """
    element = F.from_xml(
        line,
        "_ticker string, date string, close string",
        {"ignoreSurroundingSpaces": "false"},
    )
    return F.when(
        is_full_match(line, _XML_PATTERN),
        element.cast("struct<ticker string, date string, close string>"),
    )


def _parse_log_line(line: Column) -> Column:
    date, ticker, close = (
        F.regexp_extract(line, _LOG_PATTERN, group) for group in (1, 2, 3)
    )
    return record(ticker=ticker, date=date, close=close)


_PARSERS_BY_FORMAT = {
    "quote_fixed": _parse_fixed_width_line,
    "quote_xml": _parse_xml_line,
    "quote_log": _parse_log_line,
}


def parse_quotes(payloads: DataFrame) -> DataFrame:
    """Parse each non-empty line of the quote payloads. Quote columns are null when ``is_valid`` is false."""
    parse_exprs = [
        F.when(F.col("payload_kind") == kind, parser(F.col("line")))
        for kind, parser in _PARSERS_BY_FORMAT.items()
    ]
    typed_columns = {
        "ticker": F.nullif("fields.ticker", F.lit("")),
        "price_date": parse_iso_date("fields.date"),
        "close_price": parse_strict("fields.close", _CLOSE_PATTERN, PRICE),
    }
    bodies = payloads.filter(F.col("payload_kind").isin(*_PARSERS_BY_FORMAT)).select(
        "payload_id", "payload_kind", "body"
    )
    lines = spread(explode_lines(bodies, "body"), "payload_id", "line_no")
    is_valid = present(*_QUOTE_COLUMNS)
    return (
        lines.withColumn("fields", F.coalesce(*parse_exprs))
        .withColumns(typed_columns)
        .select(
            "payload_id",
            "line_no",
            "line",
            is_valid.alias("is_valid"),
            *[F.when(is_valid, F.col(name)).alias(name) for name in _QUOTE_COLUMNS],
        )
    )


def quote_files_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse fixed-width, XML and log quote files into ``quotes``, writing invalid lines to ``rejected_quote_lines``."""
    lines = materialize(parse_quotes(read_table(spark, data_dir, "raw_payloads")))
    write_tables(
        resolve_output_dir(spark, output_dir),
        quotes=lines.filter("is_valid").drop("line", "is_valid"),
        rejected_quote_lines=lines.filter(~F.col("is_valid")).select(
            "payload_id", "line_no", "line"
        ),
    )
    return lines.drop("line")
