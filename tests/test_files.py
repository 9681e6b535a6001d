"""Tests for reading and writing files on disk."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest
from tests.support import assert_same_table, to_multiset, frame, build_line_rows
from tieout.functions.parsing import parse_amount, parse_formatted_time, parse_iso_time
from tieout.operators.normalize import normalize_amount, normalize_dates
from tieout.plans import steps
from tieout.sources.csv_files import (
    read_csv,
    read_lines,
    scan_feed_csv,
    sink_result_csv,
    write_csv,
)
from tieout.sources.summaries import build_report_rows, read_summary_json

# The malformed values in this module are synthetic test data.
AMOUNT_CASES = {
    "4.20": 4.2,
    " -4.2e+01 ": -42.0,
    "+.5": 0.5,
    **dict.fromkeys(["4,20", "$4", "NaN", "1e999", "4d", "\t4", ""]),
}
TIMESTAMP_CASES = {
    " 2026-04-17 ": datetime(2026, 4, 17),
    "2026-04-17T01:02:03.25+09:00": datetime(2026, 4, 17, 1, 2, 3, 250_000),
    "2026-04-17 01:02:03Z": datetime(2026, 4, 17, 1, 2, 3),
    **dict.fromkeys(
        [
            "2026-04-31",
            "2026-04",
            "2026-04-17 25:00:00",
            "2026-04-17 01:02",
            "04/17/2026",
            "today",
        ]
    ),
}


@pytest.mark.parametrize(
    "parse, expected", [(parse_amount, AMOUNT_CASES), (parse_iso_time, TIMESTAMP_CASES)]
)
def test_malformed_values_parse_to_null(spark, parse, expected):
    text_df = frame(spark, [{"text": text} for text in expected], "text string")
    assert dict(text_df.select("text", parse("text")).collect()) == expected


def test_rejects_non_numeric_date_format(spark):
    with pytest.raises(ValueError, match="numeric"):
        parse_formatted_time("text", "dd MMMM yyyy")


def test_csv_round_trip_is_lossless_and_overwrites_existing_files(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "#x",
        "\ufeffx",
        'a\\"',
        "NA",
        "007",
        "é😀",
    ]
    rows = [
        {"text": text, "number": 0.1 + 0.2, "time": datetime(1969, 12, 31, 1, 2, 3, 4)}
        for text in texts
    ] + [{}]
    source_df = frame(spark, rows, "text string, number double, time timestamp_ntz")
    for _ in range(2):
        write_csv(source_df, str(tmp_path / "out"))
    assert to_multiset(
        read_csv(spark, str(tmp_path / "out"), source_df.schema)
    ) == to_multiset(source_df)


def test_result_sink_limits_records_per_file(spark, tmp_path):
    written_df = sink_result_csv(
        {"matched": spark.range(250_000, numPartitions=1)}, str(tmp_path)
    )["matched"]
    record_counts = [
        len(file.read_text().splitlines()) - 1
        for file in tmp_path.glob("matched/*.csv")
    ]
    assert sorted(record_counts) == [50_000, 100_000, 100_000]
    assert sorted(written_df.toArrow()["id"].to_pylist()) == list(range(250_000))


def test_feed_scan_preserves_raw_strings_and_extra_columns(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        "txn_id,amount,Created_On,mandate_id,note\n007,1.50,17.04.2026,abc,NA\n"
    )
    raw_df = scan_feed_csv(spark, str(tmp_path))
    assert tuple(raw_df.first()) == ("007", "1.50", "17.04.2026", "abc", None)
    normalized_df = normalize_amount(normalize_dates(raw_df, formats=["dd.MM.yyyy"]))
    assert tuple(normalized_df.first()) == (
        "007",
        1.5,
        datetime(2026, 4, 17),
        None,
        None,
    )
    assert tuple(normalize_dates(raw_df, columns=["Created_On"]).first()) == (
        "007",
        "1.50",
        None,
        "abc",
        None,
    )


def test_feed_scan_preserves_quoted_line_breaks(spark, tmp_path):
    source_df = frame(
        spark,
        [{"id": "a\nb", "memo": "c\r\n,d"}, {"id": "e", "memo": "f"}],
        "id string, memo string",
    )
    write_csv(source_df, str(tmp_path / "feed"))
    assert to_multiset(scan_feed_csv(spark, str(tmp_path / "feed"))) == to_multiset(
        source_df
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    contents = {
        "a.csv": [f"line {number}" * (number % 3) for number in range(400)],
        "b.csv": ["only"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    actual = [
        (Path(name).name, *rest)
        for name, *rest in read_lines(session, str(tmp_path)).collect()
    ]
    assert sorted(actual) == [
        tuple(line.values()) for line in build_line_rows(contents)
    ]


def test_reads_multiple_summaries_and_flags_corrupt_files(spark, tmp_path):
    (tmp_path / "good.json").write_text(
        json.dumps({"matched_rows": 3, "exceptions_by_type": {"late": 2}}, indent=2)
    )
    (tmp_path / "cut.json").write_text('{"matched_rows": 3')
    summaries = read_summary_json(
        spark, [str(tmp_path / "good.json"), str(tmp_path / "cut.json")]
    )
    assert to_multiset(summaries.select("readable", "matched_rows")) == {
        (True, 3): 1,
        (False, None): 1,
    }
    report = build_report_rows(summaries).dropna()
    assert to_multiset(report) == {
        ("summary", "matched_rows", 3.0): 1,
        ("breakdown", "late", 2.0): 1,
    }
