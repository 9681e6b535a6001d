"""End-to-end CLI tests that read and write real files."""

import json
import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.odd_rows import PROCESSOR_HEADER
from tieout.cli import main
from tieout.sources.audit_tables import count_audit_rows, top_exception_reasons


def test_control_feeds_reconcile_and_report_end_to_end(spark, tmp_path, capsys):
    source_csv = tmp_path / "payments.csv"
    feeds_dir = tmp_path / "feeds"
    output_dir = tmp_path / "output"
    records = (
        f"T{number},U{number},Shop,{number}.50,USD,2026-04-16,2026-04-17,settled"
        for number in range(300)
    )
    source_csv.write_text("\n".join([PROCESSOR_HEADER, *records]))
    main(["control-feeds", str(source_csv), str(feeds_dir)], spark)

    matched_counts = []
    for date_window in ("2", "9"):
        paths = [
            f"{feeds_dir}/test_processor",
            f"{feeds_dir}/test_ledger",
            os.path.relpath(output_dir),
        ]
        main(
            [
                "reconcile",
                *paths,
                "--date-window",
                date_window,
                "--database",
                "from_files",
            ],
            spark,
        )
        (summary_path,) = output_dir.glob("summary/*.json")
        summary = json.loads(summary_path.read_text())
        counts = count_audit_rows(spark, "from_files").first()
        assert (counts.matched, counts.exceptions) == (
            summary["matched_rows"],
            summary["exceptions_rows"],
        )
        assert (
            spark.read.csv(f"{output_dir}/matched", header=True).count()
            == counts.matched
        )
        matched_counts.append(counts.matched)
    assert list(output_dir.glob("audit/matched/*.parquet"))
    assert 250 < matched_counts[0] < matched_counts[1] < 300
    assert top_exception_reasons(spark, "from_files", k=2).count() == 2

    capsys.readouterr()
    main(["report", f"{output_dir}/summary"], spark)
    assert f"{matched_counts[1]}.0" in capsys.readouterr().out


def test_reconcile_applies_csv_options_and_rejects_feed_with_missing_column(
    spark, tmp_path, capsys
):
    payments_csv = tmp_path / "payments.csv"
    postings_csv = tmp_path / "postings.csv"
    output_dir = tmp_path / "output"
    # Synthetic records, including one malformed line with an extra field.
    records = 'T1,U1,5,USD,04/17/2026,"two\nlines"\n1,2,3,4,5,6,7\n'
    payments_csv.write_text(
        f"txn_id,user_id,amount,currency,settled_at,memo\n{records}"
    )
    postings_csv.write_text(
        "external_id,user_id,amount,currency,posting_date,memo,batch\nT1,U1,5,USD,2026-04-17,m,007\n"
    )
    options = ["--extra-columns", "--multiline", "--date-format", "MM/dd/yyyy"]
    command = [
        "reconcile",
        str(payments_csv),
        str(postings_csv),
        str(output_dir),
        *options,
    ]
    main(command, spark)
    assert "too_many_fields" in capsys.readouterr().out
    (match,) = spark.read.csv(
        f"{output_dir}/matched", header=True, multiLine=True
    ).collect()
    assert (match.memo_p, match.memo_l, match.batch) == ("two\nlines", "m", "007")

    output_paths = sorted(output_dir.rglob("*"))
    postings_csv.write_text(postings_csv.read_text().replace("amount", "Amount"))
    with pytest.raises(SystemExit, match="ledger feed is rejected; missing: amount"):
        main(command, spark)
    assert sorted(output_dir.rglob("*")) == output_paths


def test_audit_tables_default_to_warehouse_dir(spark, data):
    main(["job", "publish_audit_tables", data["small"]], spark)
    warehouse_dir = Path(urlparse(spark.conf.get("spark.sql.warehouse.dir")).path)
    assert list(warehouse_dir.glob("tieout_audit.db/matched/*.parquet"))


def test_runs_job_by_name(spark, data, tmp_path):
    main(["job", "balance_bridge", data["small"], "--output", str(tmp_path)], spark)
    for row in spark.read.parquet(str(tmp_path / "result")).collect():
        assert sum(row[1:-1]) == row.ledger_cents
