"""Compare the file loaders with Python's standard library parsers. All malformed lines are synthetic."""

import csv
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from xml.etree import ElementTree

import pytest

from tallyhouse.plans.ingest import quote_files_parse, staged_trade_files_load
from tallyhouse.plans.ingest.trade_files import load_trade_files
from tallyhouse.session import settings
from tests.support import (
    assert_same_rows,
    append_payloads,
    read_payloads,
    stored,
    to_sorted_tuples,
)

TRADE_CSV_HEADER = (
    "trade_id,account_id,ticker,trade_date,side,quantity,price,notional,commission"
)
VALID_TRADE_LINE = "1,2,A,2026-01-05,BUY,10,1.5,15.00,0.95"


def iso_date(text):
    return date.fromisoformat(re.fullmatch(r"\d{4}-\d\d-\d\d", text)[0])


def whole_number(text):
    value = int(re.fullmatch(r"[+-]?\d+", text)[0])
    assert abs(value) < 2**63
    return value


def plain_decimal(places):
    def parse(text):
        value = Decimal(re.fullmatch(r"[+-]?[\d.]+", text)[0]).quantize(
            Decimal(10) ** -places, ROUND_HALF_UP
        )
        assert abs(value) < 10 ** (18 - places)
        return value

    return parse


def parse_trade(line):
    parsers = [
        whole_number,
        whole_number,
        str,
        iso_date,
        str,
        whole_number,
        *map(plain_decimal, (4, 2, 2)),
    ]
    try:
        assert "\r" not in line
        fields = next(csv.reader([line], strict=True))
        return (
            "loaded",
            *[
                parse(text) if text else None
                for parse, text in zip(parsers, fields, strict=True)
            ],
        )
    except (csv.Error, ValueError, TypeError, ArithmeticError, AssertionError):
        return ("rejected", *[None] * 9)


def parse_quote(kind, line):
    try:
        if kind == "quote_fixed":
            ticker, day, close = (
                part.strip(" ")
                for part in re.fullmatch("(.{10})(.{10})(.{12})", line).groups()
            )
        elif kind == "quote_log":
            day, ticker, close = re.fullmatch(
                "([^ ]+) INFO ticker=([^ ]+) close=([^ ]+)", line
            ).groups()
        else:
            element = ElementTree.fromstring(line)
            assert element.tag == "quote"
            ticker, day, close = (
                element.get("ticker"),
                element.findtext("date"),
                element.findtext("close"),
            )
        assert ticker
        return (
            True,
            ticker,
            iso_date(day),
            Decimal(re.fullmatch(r"\d{1,14}(\.\d{1,4})?", close)[0]),
        )
    except (
        ElementTree.ParseError,
        ValueError,
        TypeError,
        AttributeError,
        AssertionError,
    ):
        return False, None, None, None


def iter_payload_lines(data_dir, *kinds):
    for payload_id, kind, body in read_payloads(data_dir, *kinds):
        for line_no, line in enumerate(re.split(r"\r?\n", body or ""), start=1):
            if line:
                yield payload_id, line_no, kind, line


def assert_trades_match(spark, data_dir, output=None):
    expected = [
        (payload_id, n, *parse_trade(line))
        for payload_id, n, _, line in iter_payload_lines(data_dir, "trade_csv")
        if n > 1
    ]
    assert_same_rows(
        staged_trade_files_load(spark, data_dir, output).collect(), expected
    )


def assert_quotes_match(spark, data_dir, output):
    lines = iter_payload_lines(data_dir, "quote_fixed", "quote_xml", "quote_log")
    expected = {
        (payload_id, n, line): parse_quote(kind, line)
        for payload_id, n, kind, line in lines
    }
    actual = quote_files_parse(spark, data_dir, output).collect()
    assert_same_rows(actual, [(*key[:2], *values) for key, values in expected.items()])
    rejected = [key for key, (is_valid, *_) in expected.items() if not is_valid]
    assert to_sorted_tuples(stored(spark, output, "rejected_quote_lines")) == sorted(
        rejected
    )
    assert stored(spark, output, "quotes").count() == len(expected) - len(rejected)


def test_sample_trade_files(spark, data_dir):
    assert_trades_match(spark, data_dir)


def test_trade_parsing_edge_cases(spark, inbox):
    tickers = [
        '" a,b "',
        '"x""y"',
        '""',
        " é ",
        'a"b',
        "a\\",
        '"a\\"',
        '"open',
        '"a"b',
        "#",
        "null",
    ]
    quantities = ["", "-3", "+3", " 3", "3.0", "1e2", str(2**63), '"7"']
    prices = ["1.00005", "-.5", "2.", "1.2.3", "NaN", "1e3", '"1,204.50"', "1" * 15]
    dates = ["2026-02-30", "2026-1-5", "2026-01-05T00", "0000-01-01", "2024-02-29"]
    replacements = {
        ",A,": tickers,
        ",10,": quantities,
        ",1.5,": prices,
        ",2026-01-05,": dates,
    }
    lines = [
        VALID_TRADE_LINE.replace(old, f",{new},")
        for old, values in replacements.items()
        for new in values
    ]
    lines += [
        "",
        " ",
        "," * 8,
        "," * 9,
        f"{VALID_TRADE_LINE},",
        "1,2",
        TRADE_CSV_HEADER,
    ]
    bodies = [
        "\r\n".join([TRADE_CSV_HEADER, *lines]),
        f"\n{VALID_TRADE_LINE}\n{VALID_TRADE_LINE}\n",
        VALID_TRADE_LINE,
        "",
        None,
    ]
    assert_trades_match(spark, append_payloads(inbox, "trade_csv", *bodies))


def test_trade_file_load_is_idempotent(spark, inbox, output):
    for file_count in (1, 2):
        append_payloads(
            inbox, "trade_csv", f"{TRADE_CSV_HEADER}\n{VALID_TRADE_LINE}\n\nbroken"
        )
        for _ in range(2):
            assert (
                staged_trade_files_load(spark, inbox, output).count() == 2 * file_count
            )
    assert (
        stored(spark, output, "landed_trades")
        .filter("_ingested_at IS NOT NULL")
        .count()
        == 2
    )
    assert to_sorted_tuples(stored(spark, output, "rejected_trade_lines"))[0] == (
        "1.csv",
        4,
        "broken",
        "field_count",
    )


def test_error_policies(spark, inbox, output):
    append_payloads(
        inbox,
        "trade_csv",
        f"{TRADE_CSV_HEADER}\n{VALID_TRADE_LINE}",
        f"{TRADE_CSV_HEADER}\n{VALID_TRADE_LINE}\n{VALID_TRADE_LINE.replace('10', 'ten')}",
    )
    with pytest.raises(ValueError, match="on_error"):
        staged_trade_files_load(spark, inbox, output, "ignore")
    with pytest.raises(Exception, match=r"line 3 of 2\.csv has a bad quantity"):
        staged_trade_files_load(spark, inbox, output, "abort")
    result_df = staged_trade_files_load(spark, inbox, output, "skip_file")
    assert to_sorted_tuples(result_df, "payload_id", "load_status") == [
        (1, "loaded"),
        (2, "rejected"),
        (2, "rejected"),
    ]
    quarantine_df = stored(spark, output, "rejected_trade_lines")
    assert to_sorted_tuples(quarantine_df, "line_no", "error") == [
        (2, "file_skipped"),
        (3, "quantity"),
    ]


def test_large_file_is_split_across_tasks_and_staged_once(spark, inbox, output):
    lines = [
        VALID_TRADE_LINE.replace("1,", f"{n},", 1) if n % 7 else "" for n in range(3000)
    ]
    append_payloads(
        inbox,
        "trade_csv",
        "\r\n".join([TRADE_CSV_HEADER, *lines]),
        f"\ufeff{TRADE_CSV_HEADER}\n{VALID_TRADE_LINE}\r\n{VALID_TRADE_LINE}\r",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        assert_trades_match(spark, inbox, output)
    assert len(stored(spark, output, "landed_trades").inputFiles()) > 2
    staged_mtimes = {
        file: file.stat().st_mtime_ns for file in Path(output, "stage").rglob("part-*")
    }
    assert sorted(file.parent.name for file in staged_mtimes) == [
        "document=1.csv",
        "document=2.csv",
    ]
    assert_trades_match(spark, inbox, output)
    assert {
        file: file.stat().st_mtime_ns for file in Path(output, "stage").rglob("part-*")
    } == staged_mtimes


def test_files_with_same_name_have_independent_line_numbers(spark, tmp_path, output):
    stage_dir = tmp_path / "stage"
    (stage_dir / "east").mkdir(parents=True)
    (stage_dir / "day.csv").write_bytes(
        f"\ufeff{TRADE_CSV_HEADER}\n{VALID_TRADE_LINE}\r\n{VALID_TRADE_LINE}\r".encode()
    )
    (stage_dir / "east/day.csv").write_bytes(
        f"{TRADE_CSV_HEADER}\r\n\r\n\r\n{VALID_TRADE_LINE}\r\n".encode()
    )
    load_trade_files(spark, str(stage_dir), output)
    assert to_sorted_tuples(
        stored(spark, output, "landed_trades"), "_source", "line_no"
    ) == [("day.csv", 2), ("day.csv", 4)]
    assert to_sorted_tuples(
        stored(spark, output, "rejected_trade_lines"), "line_no", "line"
    ) == [(3, f"{VALID_TRADE_LINE}\r")]


def test_sample_quote_files(spark, data_dir, output):
    assert_quotes_match(spark, data_dir, output)


def test_quote_parsing_edge_cases(spark, inbox, output):
    xml = '<quote ticker="T"><date>2026-01-05</date><close>1.5</close></quote>'
    tickers = ["A&amp;B", "&#233;&lt;", "A&B", "&nbsp;", "", " t ", "a>b"]
    elements = [xml.replace("T", ticker) for ticker in tickers]
    elements += [
        xml + xml,
        xml + "x",
        xml[:-1],
        xml.replace("quote", "bid"),
        xml.replace("1.5", " 1.5"),
    ]
    elements += [
        xml.replace('"', "'").replace("><", "> <"),
        xml.replace("1.5", "&#49;"),
    ]
    elements += [
        xml.replace("1.5", "<![CDATA[1]]>.5"),
        xml.replace(" ticker", ' venue="X" ticker'),
    ]
    elements += [
        '<quote ticker="T"><close>2</close><date>2026-01-05</date></quote>',
        xml.replace(' ticker="T"', ""),
    ]
    elements += [xml.replace('"T"', '"T" ticker="U"')]
    closes = ["1", "1.", ".5", "-1", "1.23456", "9" * 14, "9" * 15, ""]
    log_lines = [f"2026-01-05 INFO ticker=é close={close}" for close in closes]
    log_lines += [
        "2026-01-05 WARN ticker=T close=1",
        "2026-01-05  INFO ticker=T close=1",
        "2026-13-05 INFO ticker=T close=1",
    ]
    fixed_width_lines = [
        f"{ticker:10}2026-01-05{'1.5':>12}"
        for ticker in ("😀", "", "A B", "ELEVENCHARS")
    ]
    for kind, lines in (
        ("quote_xml", elements),
        ("quote_log", log_lines),
        ("quote_fixed", fixed_width_lines),
    ):
        append_payloads(inbox, kind, "\r\n\n".join(lines), None)
    assert_quotes_match(spark, inbox, output)
