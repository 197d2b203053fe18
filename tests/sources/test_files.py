"""Tests for reading and writing flat files. The malformed files are synthetic."""

import csv
import io
import random

import pytest

from tallyhouse.sources.files import (
    parse_mixed_files,
    read_csv,
    read_mixed_folder,
    write_csv,
)
from tallyhouse.sources.lines import explode_lines, read_csv_records, read_lines
from tests.support import assert_rows_equal, make_df, collect_rows, write_files

EDGE_CASE_STRINGS = [
    None,
    "",
    " x ",
    "a,\0",
    '"',
    '""',
    "a\nb",
    "a\r\nb",
    "\r",
    '\\"',
    "#c",
    "null",
    "é😀",
]
EDGE_CASE_STRINGS += ["\uffff", 'a\ufffe"b', '\0"\0', '"""']
FILE_TEXT_SCHEMA = "file_path STRING, file_text STRING"


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_values(spark, tmp_path, header):
    rows = [(text, n, text) for n, text in enumerate(EDGE_CASE_STRINGS)] + [
        (None, None, None)
    ] * 2
    df = make_df(spark, rows, "a STRING, n INT, b STRING")
    assert_rows_equal(write_csv(df, str(tmp_path / "out"), header), rows)


def test_read_csv_forwards_reader_options(spark, tmp_path):
    data_dir = write_files(
        tmp_path, {"a.tsv": '"é\t1\n', ".hidden.tsv": "x\t2\n"}, "latin-1"
    )
    options = {"sep": "\t", "quote": "", "encoding": "ISO-8859-1"}
    assert_rows_equal(
        read_csv(spark, data_dir, "a STRING, n INT", header=False, **options),
        [('"é', 1)],
    )


def test_mixed_formats_parse_identically_from_directory_and_table(spark, tmp_path):
    files = {
        "a.csv": 'x,y\n" 1,\n1",2\n\n',
        "reordered.csv": "y,other,x\n3,0,\n",
        "bad.json": '{"x":1} junk\n{"x":1}{"x":2}\n[{"x":1}]\n{"x":1},"y":1\n{"x":NaN}',
        "b.json": '{"x":" 1,\\n1","y":2}\n{"x":\n\n{"y":3,"z":0}\n',
        "c.xml": "<all><row><x> 1,\n1</x><y>2</y></row><row><y>3</y></row></all>",
        "d.csv.bak": "x,y\nold,0\n",
    }
    expected = [(" 1,\n1", "2"), (None, "3")] * 3
    data_dir = write_files(
        tmp_path, {**files, "out.csv": "other,columns,here\n1,2,3\n"}
    )
    assert_rows_equal(
        read_mixed_folder(spark, data_dir, ["x", "y"], "row", ["out.csv"]), expected
    )
    raw_df = make_df(spark, files.items(), FILE_TEXT_SCHEMA)
    assert_rows_equal(parse_mixed_files(raw_df, ["x", "y"], "row"), expected)


def test_raw_csv_columns_are_resolved_by_header(spark):
    raw_df = make_df(
        spark, [("a.csv", "y,other,x\n1,2,3"), ("b.csv", "x\n4")], FILE_TEXT_SCHEMA
    )
    assert_rows_equal(
        parse_mixed_files(raw_df, ["x", "y"], "row"), [("3", "1"), ("4", None)]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, tiny_splits):
    files = {
        "a.txt": "\r\n".join("x" * (n % 7) for n in range(400)),
        "b.txt": "\n".join(f"line\r{n}" for n in range(150)),
    }
    lines_df = read_lines(spark, write_files(tmp_path, files))
    actual_df = lines_df.selectExpr(
        "substring_index(file_path, '/', -1)", "line_no", "line"
    )
    expected_df = explode_lines(make_df(spark, files.items(), FILE_TEXT_SCHEMA))
    assert_rows_equal(
        actual_df.filter("line <> ''"), collect_rows(expected_df.filter("line <> ''"))
    )


@pytest.mark.parametrize(
    "encoding, text",
    [("UTF-8", "é€😀"), ("ISO-8859-1", "é\x80\xff"), ("windows-1252", "é€Š’")],
)
def test_lines_are_decoded(spark, tmp_path, encoding, text):
    data_dir = write_files(tmp_path, {"a.txt": f"{text}\r\n"}, encoding)
    assert_rows_equal(read_lines(spark, data_dir, encoding).select("line"), [(text,)])


@pytest.mark.parametrize("seed, block_bits", enumerate([1, 3, 16]))
@pytest.mark.usefixtures("tiny_splits", "at_scale")
def test_record_boundaries_match_python_csv_reader(
    spark, tmp_path, monkeypatch, seed, block_bits
):
    monkeypatch.setattr("tallyhouse.sources.lines.QUOTE_BLOCK_BITS", block_bits)
    rng = random.Random(seed)
    files = {
        name: "".join(rng.choices('ab,,""\n', k=1500)) + "z"
        for name in ("a.csv", "b.csv")
    }
    expected, line_offset = [], 0
    for text in files.values():
        lines = text.split("\n")
        reader = csv.reader(io.StringIO(text + "\nbeyond"))
        start = 0
        for _ in reader:
            record_lines = lines[start : reader.line_num]
            has_unclosed_quote = reader.line_num > len(lines)
            expected += enumerate(
                record_lines if has_unclosed_quote else ["\n".join(record_lines)],
                line_offset + start + 1,
            )
            start = reader.line_num
        line_offset += len(lines)
    assert_rows_equal(read_csv_records(spark, write_files(tmp_path, files)), expected)


def test_unclosed_quote_does_not_consume_subsequent_records(
    spark, tmp_path, tiny_splits
):
    records = ['1,"two\nlines"', '2,"cut off', *(f"{n},good" for n in range(3, 200))]
    data_dir = write_files(tmp_path, {"a.csv": "\n".join(records), "b.csv": 'x,"y"'})
    assert_rows_equal(
        read_csv_records(spark, data_dir).select("raw_record"), zip([*records, 'x,"y"'])
    )
