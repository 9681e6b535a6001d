"""Tests for the reconciliation matching rules."""

import math

import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence

from tests.support import at, to_multiset, feeds, payment, posting
from tieout import MissingColumnsError, Tolerance, reconcile
from tieout.operators.summary import exceptions_by_type
from tieout.operators.verdict import explode_exception_types

MATCH = ""
NO_POSTING = "missing_in_ledger"
NO_PAYMENT = "missing_in_processor"

# For each case: payments, postings, and the expected (txn_id, external_id, reasons) of its pair rows.
CASES = {
    "exact": ([payment()], [posting()], [("T1", "T1", MATCH)]),
    "five cents pass": ([payment()], [posting(amount=100.05)], [("T1", "T1", MATCH)]),
    "five cents fail in doubles": (
        [payment(amount=458.03)],
        [posting(amount=458.08)],
        [("T1", "T1", "amount_out_of_tolerance")],
    ),
    "two days early": (
        [payment()],
        [posting(posting_date=at(-2))],
        [("T1", "T1", MATCH)],
    ),
    "just under three days": (
        [payment()],
        [posting(posting_date=at(3, microseconds=-1))],
        [("T1", "T1", MATCH)],
    ),
    "three days": (
        [payment()],
        [posting(posting_date=at(3))],
        [("T1", "T1", "date_out_of_window")],
    ),
    "currency case": (
        [payment()],
        [posting(currency="usd")],
        [("T1", "T1", "currency_mismatch")],
    ),
    "other user": ([payment()], [posting(user_id="U2")], [("T1", "T1", MATCH)]),
    "missing values": (
        [payment(amount=math.nan)],
        [posting(amount=math.nan, posting_date=None)],
        [("T1", "T1", "invalid_date;invalid_amount")],
    ),
    "copies multiply": (
        [payment()] * 2,
        [posting()] * 2,
        [("T1", "T1", "duplicate_processor;duplicate_ledger")] * 4,
    ),
    "re-keyed": (
        [payment()],
        [posting("X1")],
        [("T1", "X1", MATCH), (None, "X1", NO_PAYMENT)],
    ),
    "re-keyed and a cent off": (
        [payment()],
        [posting("X1", 100.01)],
        [("T1", None, NO_POSTING), (None, "X1", NO_PAYMENT)],
    ),
    "cents round half to even": (
        [payment(amount=0.125)],
        [posting("X1", 0.12)],
        [("T1", "X1", MATCH), (None, "X1", NO_PAYMENT)],
    ),
    "first id beats nearest date": (
        [payment()],
        [posting("X1", posting_date=at(2)), posting("X2")],
        [("T1", "X1", MATCH), (None, "X1", NO_PAYMENT), (None, "X2", NO_PAYMENT)],
    ),
    "two claimants": (
        [payment("T1"), payment("T2")],
        [posting("X1")],
        [("T1", "X1", MATCH), ("T2", "X1", MATCH), (None, "X1", NO_PAYMENT)],
    ),
    "re-keyed copies": (
        [payment()],
        [posting("X1")] * 2,
        [("T1", "X1", MATCH), *[(None, "X1", f"{NO_PAYMENT};duplicate_ledger")] * 2],
    ),
    "copies share a pick": (
        [payment(), payment(amount=7.0)],
        [posting("X1")],
        [
            ("T1", "X1", "duplicate_processor"),
            ("T1", "X1", "duplicate_processor;amount_out_of_tolerance"),
            (None, "X1", NO_PAYMENT),
        ],
    ),
}


@pytest.fixture(scope="module")
def all_cases(spark):
    """Combine all cases into one pair of feeds, prefixing record and user IDs with the case name to isolate them."""

    def build_prefixed_rows(feed_index: int, id_column: str) -> list[dict]:
        return [
            {
                **row,
                id_column: f"{name}/{row[id_column]}",
                "user_id": f"{name}/{row['user_id']}",
            }
            for name, case in CASES.items()
            for row in case[feed_index]
        ]

    return feeds(
        spark, build_prefixed_rows(0, "txn_id"), build_prefixed_rows(1, "external_id")
    )


def group_results_by_case(run) -> dict[str, list[tuple]]:
    rows_by_case = {name: [] for name in CASES}
    explained_df = run.explain(run.pairs).select(
        "txn_id", "external_id", "exception_reasons", "match_flag"
    )
    for *ids, reasons, is_match in explained_df.collect():
        assert is_match == (reasons == MATCH)
        rows_by_case[(ids[0] or ids[1]).split("/")[0]].append(
            (*(record_id and record_id.split("/")[1] for record_id in ids), reasons)
        )
    return {name: sorted(rows, key=str) for name, rows in rows_by_case.items()}


def expected_results_by_case(**overrides: list[tuple]) -> dict[str, list[tuple]]:
    return {
        name: sorted(overrides.get(name, case[2]), key=str)
        for name, case in CASES.items()
    }


def test_default_rules(all_cases):
    assert group_results_by_case(reconcile(*all_cases)) == expected_results_by_case()


def test_exact_amounts_and_consumed_postings(all_cases):
    overrides = {
        "five cents fail in doubles": [("T1", "T1", MATCH)],
        "re-keyed": [("T1", "X1", MATCH)],
        "cents round half to even": [("T1", "X1", MATCH)],
        "first id beats nearest date": [("T1", "X1", MATCH), (None, "X2", NO_PAYMENT)],
        "two claimants": [("T1", "X1", MATCH), ("T2", None, NO_POSTING)],
        "copies share a pick": CASES["copies share a pick"][2][:2],
    }
    assert group_results_by_case(
        reconcile(*all_cases, exact_amounts=True, consume_ledger=True)
    ) == expected_results_by_case(**overrides)


def test_tolerances_are_configurable(all_cases):
    overrides = {
        "five cents fail in doubles": [("T1", "T1", MATCH)],
        "three days": [("T1", "T1", MATCH)],
    }
    assert group_results_by_case(
        reconcile(*all_cases, Tolerance(amount=0.10, days=3))
    ) == expected_results_by_case(**overrides)


def test_summary_counts_pair_rows_unless_source_totals_is_enabled(spark):
    payments = [payment(), payment(), payment("T2"), payment(None)]
    postings = [posting(), posting(), posting("X2"), posting(None)]
    assert tuple(reconcile(*feeds(spark, payments, postings)).summary.first()) == (
        5,
        6,
        1,
        20.0,
        7,
    )
    assert tuple(
        reconcile(*feeds(spark, payments, postings), source_totals=True).summary.first()
    ) == (4, 4, 1, 25.0, 7)


def test_heavily_duplicated_key_is_counted_without_materializing_pairs(spark):
    duplicate_count = 100_000
    duplicated_feeds = (
        df.withColumn("copy", explode(sequence(lit(1), lit(duplicate_count)))).drop(
            "copy"
        )
        for df in feeds(spark, [payment()], [posting()])
    )
    run = reconcile(*duplicated_feeds)
    assert run.summary.first().exceptions_rows == duplicate_count**2
    assert to_multiset(run.weighted_exceptions.select("pair_rows")) == {
        (duplicate_count**2,): 1
    }


@pytest.mark.parametrize("exact_amounts", [False, True])
def test_label_counts_match_exploded_exceptions_at_tolerance_boundaries(
    hot_spark, exact_amounts
):
    boundaries = [
        amount + delta
        for amount in (-0.05, 0.0, 100.0, 458.03)
        for delta in (-0.05, 0.0, 0.05)
    ]
    amounts = [
        None,
        458.08,
        *boundaries,
        *(
            math.nextafter(boundary, direction)
            for boundary in boundaries
            for direction in (-math.inf, math.inf)
        ),
    ]
    timestamps = [None, at(0), at(3), at(3, microseconds=-1), at(-3)]
    records = [
        (amount, timestamps[index % len(timestamps)])
        for index, amount in enumerate(amounts)
    ]
    input_feeds = feeds(
        hot_spark,
        *(
            [make_row("T1", *record) for record in records]
            for make_row in (payment, posting)
        ),
    )
    run = reconcile(*input_feeds, exact_amounts=exact_amounts)
    expected_df = exceptions_by_type(
        explode_exception_types(run.explain(run.exceptions))
    )
    assert to_multiset(exceptions_by_type(run.labelled_records)) == to_multiset(
        expected_df
    )


def test_extra_columns_pass_through_and_conflicting_names_are_suffixed(spark):
    payments, postings = feeds(
        spark,
        [payment(), payment("T2"), payment("T3")],
        [posting(), *[posting("T2")] * 2],
    )
    payments = payments.withColumns(
        {"note": lit("p"), "mandate_id": lit("abc"), "a.b": lit(1)}
    )
    postings = postings.withColumns(
        {"Note": lit("l"), "txn_id": lit("own"), "tags": expr("map(1, 2)")}
    )
    rows = reconcile(payments, postings).pairs.orderBy("txn_id").collect()
    passthrough_values = {
        "note_p": "p",
        "Note_l": "l",
        "mandate_id": "abc",
        "a.b": 1,
        "txn_id_l": "own",
        "tags": {1: 2},
    }
    assert len(rows) == 4
    assert "received_at" not in "".join(rows[0].asDict())
    assert all(passthrough_values.items() <= row.asDict().items() for row in rows[:3])


def test_string_typed_feeds_are_normalized(spark):
    typed_feeds = feeds(spark, [payment()], [posting()])
    string_feeds = (
        df.select(*(col(name).cast("string") for name in df.columns))
        for df in typed_feeds
    )
    assert reconcile(*string_feeds).matched.count() == 1


def test_rejects_feed_with_missing_columns(spark):
    payments, postings = feeds(spark, [], [])
    with pytest.raises(MissingColumnsError, match="ledger feed lacks: amount, user_id"):
        reconcile(payments, postings.drop("user_id", "amount"))


@pytest.mark.parametrize("amount, days", [(-0.01, 2), (math.nan, 2), (0.05, -1)])
def test_rejects_invalid_tolerances(amount, days):
    with pytest.raises(ValueError):
        Tolerance(amount, days)
