"""Tests that records with quoted line breaks are reassembled with minimal shuffle overhead."""

import re
from random import Random

from tests.support import to_multiset, recorded_plans
from tieout.session import GROUP_ROWS_KEY
from tieout.sources.csv_files import read_multiline_records


def test_reassembles_records_across_blocks_and_splits_without_shuffling_by_file_name(
    spark, tmp_path
):
    rng, expected = Random(0), {}
    for file_name in "ab":
        # Synthetic records; the last one has an unclosed quote.
        records = [
            f'{n},"' + 'x""\r\n' * rng.choice((0, 1, 2, 30)) + '"' for n in range(60)
        ] + ["", '"a\nb']
        (tmp_path / file_name).write_bytes("\r\n".join(records).encode())
        line_no = 1
        for record in records:
            expected[file_name, line_no, record] = 1
            line_no += record.count("\n") + 1
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_KEY, "7")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    with recorded_plans(session) as plans:
        result_df = read_multiline_records(session, str(tmp_path))
    assert (
        to_multiset(result_df.selectExpr("right(file_name, 1)", "line_no", "line_text"))
        == expected
    )
    first_assembly_plan = next(plan for plan in plans if "collect_list" in plan)
    assert not re.search(r"(hashpartitioning\(|Sort \[)file_name", first_assembly_plan)
