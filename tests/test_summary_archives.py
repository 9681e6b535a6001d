"""Summary archives compact many run summaries into a few files."""

from tests.support import to_multiset, frame
from tieout.sources.summaries import read_summary_json, write_summary_archive

# The malformed documents are synthetic test data.
SUMMARY_TEXTS = [
    '{\r\n "matched_rows": 3,\n "exceptions_by_type": {"é": 2}\n}',
    '{"matched_rows": 3',
    "{}\n{}",
    '"',
    "",
    None,
]


def test_archive_matches_individual_summary_files(spark, tmp_path):
    (tmp_path / "files").mkdir()
    for index, text in enumerate(SUMMARY_TEXTS):
        # Spark skips zero-byte files, so end each file with a newline, as a text writer would.
        (tmp_path / "files" / str(index)).write_bytes((text or "").encode() + b"\n")
    documents = [
        {"path": f"{run}/{n}", "summary_json": text}
        for run in range(500)
        for n, text in enumerate(SUMMARY_TEXTS)
    ]
    write_summary_archive(
        frame(spark, documents, "path string, summary_json string"),
        str(tmp_path / "archive"),
    )
    assert len(list(tmp_path.glob("archive/*.json"))) <= 2

    def read_metrics(folder: str, **options):
        summaries = read_summary_json(spark, str(tmp_path / folder), **options)
        return to_multiset(
            summaries.selectExpr(
                "right(path, 1)", f"to_json(struct({', '.join(summaries.columns[1:])}))"
            )
        )

    expected = dict.fromkeys(read_metrics("files"), 500)
    assert (
        len(expected) == len(SUMMARY_TEXTS)
        and read_metrics("archive", archived=True) == expected
    )
