"""Property-based tests that compare the task-local solvers with brute force on small inputs."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import greedy_match
from tieout.operators.solvers import pair_closest

MAX_MATCH_DISTANCE = 4
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)

item = st.tuples(st.integers(0, 14), st.integers(0, 99), st.booleans())
items = st.lists(item, max_size=30, unique_by=lambda row: row[1])


def expected_greedy_matches(rows) -> set:
    return greedy_match(
        (abs(payment_time - posting_time), txn_id, external_id)
        for payment_time, txn_id, is_payment in rows
        for posting_time, external_id, other_is_payment in rows
        if is_payment
        and not other_is_payment
        and abs(payment_time - posting_time) < MAX_MATCH_DISTANCE
    )


@HYPOTHESIS_SETTINGS
@given(items)
def test_pair_closest_matches_brute_force(rows):
    assert set(
        pair_closest(sorted((*row, False) for row in rows), MAX_MATCH_DISTANCE)
    ) == expected_greedy_matches(rows)


@HYPOTHESIS_SETTINGS
@given(items, st.sets(st.integers(0, 99)))
def test_pair_closest_excludes_foreign_items_without_false_matches(rows, foreign_ids):
    pairs = set(
        pair_closest(
            sorted((*row, row[1] in foreign_ids) for row in rows), MAX_MATCH_DISTANCE
        )
    )
    assert pairs <= expected_greedy_matches(rows)
    assert not any(foreign_ids.intersection(pair) for pair in pairs)


def test_pair_closest_handles_long_candidate_chain():
    rows = [(time, -time, time % 2 == 0, False) for time in range(40_001)]
    assert sorted(pair_closest(rows, MAX_MATCH_DISTANCE)) == sorted(
        (-time, 1 - time) for time in range(2, 40_001, 2)
    )
