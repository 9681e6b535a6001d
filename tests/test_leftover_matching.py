"""Tests for one-to-one matching, maximum matching, clusters and subset sums against brute-force references."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.brute_force import components, greedy_match, largest_matching_size
from tests.support import at, to_multiset, frame, runs
from tieout import Tolerance
from tieout.operators import subset_sums
from tieout.operators.closest_first import closest_first
from tieout.operators.clusters import connected_components
from tieout.operators.maximum_matching import compose_clamps
from tieout.operators.recovery import match_nearest
from tieout.operators.running import OrderedScan
from tieout.operators.solvers import map_sorted_groups
from tieout.operators.subset_sums import match_subset_sums
from tieout.plans import matching
from tieout.session import GROUP_ROWS_KEY, SOLVER_ROWS_KEY, limit
from tieout.sources.storage import stage

ITEM_SCHEMA = "user_id string, currency string, cents bigint, is_payment boolean, record_id string, event_at timestamp_ntz"

UNIQUE_CANDIDATES_SQL = """
SELECT * FROM heuristic_candidates
WHERE txn_id IN (SELECT txn_id FROM processor_transactions GROUP BY ALL HAVING count(*) = 1)
  AND external_id IN (SELECT external_id FROM ledger_postings GROUP BY ALL HAVING count(*) = 1)
"""


def item(
    record_id: str,
    hours: float = 0,
    cents: int = 100,
    user_id: str = "U1",
    **extra_fields,
) -> dict:
    block_key = {"user_id": user_id, "currency": "USD", "cents": cents}
    return {
        "record_id": record_id,
        "is_payment": record_id[0] == "T",
        "event_at": at(hours=hours),
        **block_key,
        **extra_fields,
    }


def ids(row: dict) -> tuple:
    return row["txn_id"], row["external_id"]


@runs(matching.one_to_one_matching, "odd", "hot", "medium", "empty")
def test_one_to_one_matching_is_closest_first(outcome):
    candidates = outcome.sql(UNIQUE_CANDIDATES_SQL, "heuristic_candidates").to_pylist()
    accepted = greedy_match(
        (abs(row["settled_at"] - row["posting_date"]), *ids(row)) for row in candidates
    )
    expected = [
        (*ids(row), row["entry_id"], row["day_gap"])
        for row in candidates
        if ids(row) in accepted
    ]
    assert to_multiset(outcome.table) == Counter(expected)


def test_oversized_blocks_match_greedy_reference(hot_spark):
    id_numbers = iter(Random(0).sample(range(100, 999), 99))
    chain = [item(f"{'TX'[hour % 2]}c{hour:02d}", hour, cents=1) for hour in range(21)]
    tied_queues = [
        item(f"{'TX'[day % 2]}{next(id_numbers)}", 24 * day, cents=2)
        for day in range(3)
        for _ in range(6)
    ]
    same_timestamp = [
        item(f"{'TX'[index % 3 % 2]}{next(id_numbers)}", cents=3) for index in range(45)
    ]
    rows = chain + tied_queues + same_timestamp
    expected = greedy_match(
        (
            abs(payment["event_at"] - posting["event_at"]),
            payment["record_id"],
            posting["record_id"],
        )
        for payment in rows
        for posting in rows
        if payment["is_payment"]
        and not posting["is_payment"]
        and payment["cents"] == posting["cents"]
    )
    assert to_multiset(
        closest_first(frame(hot_spark, rows, ITEM_SCHEMA), days=2)
    ) == Counter(expected)


def test_long_tied_queues_with_interleaved_ids_converge_in_few_iterations(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set(SOLVER_ROWS_KEY, "3000")
    id_numbers = Random(0).sample(range(10_000, 99_999), 3600)
    rows = [
        item(f"{'TX'[index % 2]}{number}", 24 * (index % 6))
        for index, number in enumerate(id_numbers)
    ]
    stage_calls = Counter()

    def counting_stage(df, label):
        stage_calls[label] += df.sparkSession is session
        assert stage_calls["accepted"] <= 4
        return stage(df, label)

    monkeypatch.setattr("tieout.operators.closest_first.stage", counting_stage)
    assert to_multiset(
        closest_first(frame(session, rows, ITEM_SCHEMA), 2)
    ) == to_multiset(closest_first(frame(spark, rows, ITEM_SCHEMA), 2))
    assert stage_calls["accepted"] > 0


def test_only_many_to_many_blocks_use_the_solver(spark, monkeypatch):
    blocks = [["T1", "T2"], ["T3", "X3"], ["T4", "X4", "X5"], ["T6", "T7", "X6", "X7"]]
    rows = [
        item(record_id, cents=cents)
        for cents, block in enumerate(blocks)
        for record_id in block
    ]
    solver_input_ids = []

    def spy_map_sorted_groups(items, *args):
        if items.sparkSession is spark:
            solver_input_ids.extend(row.record_id for row in items.collect())
        return map_sorted_groups(items, *args)

    monkeypatch.setattr(
        "tieout.operators.closest_first.map_sorted_groups", spy_map_sorted_groups
    )
    assert set(to_multiset(closest_first(frame(spark, rows, ITEM_SCHEMA), 2))) == {
        (f"T{n}", f"X{n}") for n in (3, 4, 6, 7)
    }
    assert sorted(solver_input_ids) == blocks[-1]


def test_nearest_match_slices_skewed_amount_groups(spark, monkeypatch):
    partition_sizes = []
    original_running = OrderedScan.running

    def spy_running(scan, df, **columns):
        scanned_df = original_running(scan, df, **columns)
        if df.sparkSession is spark:
            partition_columns = [
                name for name in (*scan.keys, "_slice") if name in scanned_df.columns
            ]
            partition_sizes.extend(
                row["count"]
                for row in scanned_df.groupBy(partition_columns).count().collect()
            )
        return scanned_df

    monkeypatch.setattr(OrderedScan, "running", spy_running)
    payment_exprs = (
        "'U1'",
        "'USD'",
        "999L",
        "true",
        "concat('T', id)",
        "TIMESTAMP_NTZ '2026-02-10'",
    )
    items = frame(spark, [item("X1", cents=1000)], ITEM_SCHEMA).union(
        spark.range(200_000).selectExpr(*payment_exprs)
    )
    assert match_nearest(items, Tolerance()).count() == 200_000
    assert max(partition_sizes) <= limit(spark, GROUP_ROWS_KEY)


def test_composed_clamps_match_sequential_application(spark):
    rng = Random(0)
    clamps = [(rng.randint(-3000, 9), rng.randint(-9, 3000)) for _ in range(2200)]
    rows = [
        ("U1", "USD", 1, position, *clamp) for position, clamp in enumerate(clamps, 1)
    ]
    schema = (
        "user_id string, currency string, cents long, place long, low long, high long"
    )
    composed = sorted(
        compose_clamps(spark.createDataFrame(rows, schema))
        .select("place", "low", "high")
        .collect()
    )
    assert len(composed) == len(clamps)
    for start in (-5000, 0, 5000):
        value = start
        for (low, high), (_, composed_low, composed_high) in zip(clamps, composed):
            value = min(high, max(low, value))
            assert value == min(composed_high, max(composed_low, start))


@runs(matching.maximum_matching, "odd", "hot", "medium", "empty")
def test_maximum_matching_is_valid_and_has_maximum_cardinality(outcome):
    edges_by_block = defaultdict(set)
    for row in outcome.sql(UNIQUE_CANDIDATES_SQL, "heuristic_candidates").to_pylist():
        edges_by_block[row["user_id"], row["currency"], row["cents"]].add(ids(row))
    assert to_multiset(outcome.table) == Counter(
        (
            *block_key,
            *(len(set(side)) for side in zip(*edges)),
            largest_matching_size(edges),
        )
        for block_key, edges in edges_by_block.items()
    )
    written_pairs = [
        ids(row)
        for row in pq.read_table(f"{outcome.output_dir}/maximum_matching").to_pylist()
    ]
    assert set(written_pairs) <= set().union(*edges_by_block.values())
    assert all(
        len(set(side)) == sum(row["max_pairs"] for row in outcome.rows)
        for side in zip(*written_pairs)
    )


@runs(matching.break_clusters, "odd", "medium", "empty")
def test_break_clusters_are_connected_components_of_candidate_graph(outcome):
    candidates = outcome.sql(
        "SELECT DISTINCT txn_id, external_id FROM heuristic_candidates",
        "heuristic_candidates",
    )
    expected = []
    for members in components(
        (("processor", txn_id), ("ledger", external_id))
        for txn_id, external_id in to_multiset(candidates)
    ):
        payment_ids = [record_id for feed, record_id in members if feed == "processor"]
        expected += [
            (
                *member,
                min(payment_ids),
                len(payment_ids),
                len(members) - len(payment_ids),
            )
            for member in members
        ]
    assert to_multiset(outcome.table) == Counter(expected)


def test_connected_components_handles_long_chains(spark):
    edges = (
        spark.range(300)
        .filter("id != 149")
        .selectExpr("id AS node", "id + 1 AS neighbour")
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(150)),
        set(range(150, 301)),
    ]


@runs(matching.match_subset_sums, "odd", "medium", "empty")
def test_matched_sets_balance_within_tolerance(outcome):
    rows_by_set = defaultdict(list)
    for row in outcome.rows:
        assert (row["set_id"] is None) == (row["outcome"] == "open")
        rows_by_set[row["set_id"]].append(row)
    rows_by_set.pop(None, None)
    assert bool(rows_by_set) == (outcome.dataset != "empty")
    assert set(to_multiset(outcome.table.select(range(7))).values()) <= {1}
    for set_id, members in rows_by_set.items():
        payments, postings = (
            [row for row in members if row["feed"] == feed]
            for feed in ("processor", "ledger")
        )
        difference = sum(row["cents"] for row in postings) - sum(
            row["cents"] for row in payments
        )
        timestamps = [row["event_at"] for row in members]
        assert (
            payments
            and postings
            and abs(difference) <= 5
            and max(timestamps) - min(timestamps) < timedelta(days=3)
        )
        assert set_id == min(row["record_id"] for row in payments)
        assert len({(row["user_id"], row["currency"]) for row in members}) == 1
        reported_stats = {
            (row["set_payments"], row["set_postings"], row["difference_cents"])
            for row in members
        }
        assert reported_stats == {(len(payments), len(postings), difference)}


INJECTED_MATCH_SETS = {
    "number": [
        item("T77", 0, 1000),
        item("EXTT77", 1, 970),
        item("X-0077 fee", 50, 28),
    ],
    "bundle": [
        *(
            item(f"T{index}", cents=1000 + index, merchant="Shop")
            for index in range(40)
        ),
        item("X1", 24, 40_780),
    ],
    "trio": [
        item("T1", 0, 700, merchant="A"),
        item("T2", 30, 500),
        item("X3", 60, 1203),
    ],
    "run": [
        item("T1", 0, 700, merchant="A"),
        item("T2", 30, 500),
        item("X1", 5, 900),
        item("X2", 60, 303),
    ],
    "long run": [
        *(item(f"T{index}", cents=100, merchant=str(index)) for index in range(20)),
        item("X99", cents=2002),
    ],
    "open": [
        item("T1", 0, 700, merchant="A"),
        item("T2", 0, 500),
        item("X1", 72, 1200),
    ],
}
NOISE_ROW_COUNTS = (0, 10, 5_000)


@pytest.fixture(scope="module")
def planted_outcomes(spark):
    items_by_user = dict(INJECTED_MATCH_SETS)
    rng = Random(0)
    for noise_count in NOISE_ROW_COUNTS:
        noise_items = (
            item(f"T{9000 + n}", n % 40, 50_000 + 17 * n, merchant=str(n % 3))
            for n in range(noise_count)
        )
        injected_items = [
            item("T1", 1, 3000, merchant="0"),
            item("T2", 20, 7000, merchant="1"),
            item("X3", 38, 10_000),
        ]
        items_by_user[f"crowd {noise_count}"] = [*injected_items, *noise_items]
    for user in range(150):
        record_ids = (f"{rng.choice('TX')}{index}" for index in range(1, 6))
        random_items = [
            item(
                record_id, rng.randrange(130), rng.randint(-20, 99), merchant=record_id
            )
            for record_id in record_ids
        ]
        items_by_user[f"random {user}"] = random_items
    rows = [
        {**row, "user_id": user}
        for user, members in items_by_user.items()
        for row in members
    ]
    items = frame(spark, rows, f"{ITEM_SCHEMA}, merchant string, entry_id string")
    outcomes = defaultdict(list)
    for row in match_subset_sums(items, Tolerance()).collect():
        outcomes[row.user_id].append(row)
    return outcomes


@pytest.mark.parametrize("kind", INJECTED_MATCH_SETS)
def test_injected_sets_have_expected_outcome(planted_outcomes, kind):
    assert [row.outcome for row in planted_outcomes[kind]] == [kind.split()[-1]] * len(
        INJECTED_MATCH_SETS[kind]
    )


def test_noise_preserves_match_but_raises_false_match_probability(planted_outcomes):
    probabilities = []
    for noise_count in NOISE_ROW_COUNTS:
        matched_rows = [
            row for row in planted_outcomes[f"crowd {noise_count}"] if row.set_id
        ]
        assert sorted(row.record_id for row in matched_rows) == ["T1", "T2", "X3"]
        probabilities.append(matched_rows[0].chance)
    assert 0 < probabilities[0] < probabilities[1] < 0.05 < probabilities[2] <= 1


def balances(members) -> bool:
    timestamps = [row.event_at for row in members]
    net_cents = sum(
        row.cents if row.feed == "ledger" else -row.cents for row in members
    )
    return (
        len({row.feed for row in members}) == 2
        and abs(net_cents) <= 5
        and max(timestamps) - min(timestamps) < timedelta(days=3)
    )


def test_random_sets_balance_and_users_with_a_balanced_triple_get_a_match(
    planted_outcomes,
):
    for rows in (planted_outcomes[f"random {user}"] for user in range(150)):
        set_ids = {row.set_id for row in rows} - {None}
        assert len(rows) == 5 and all(
            balances([row for row in rows if row.set_id == set_id])
            for set_id in set_ids
        )
        assert set_ids or not any(map(balances, combinations(rows, 3)))


def generate_recurring_amounts() -> dict[str, list[tuple]]:
    """Return (side, hours, cents) tuples per user, with hours measured from the start of a three-day period."""

    def generate_fee_sets(span_hours: float, lag_hours: float) -> list[tuple]:
        prices = [(span_hours * n / 1000, 100_000 + 20 * n) for n in range(1000)]
        return [
            row
            for t, price in prices
            for row in (
                ("T", t, 999),
                ("T", t, price),
                ("X", t + lag_hours, price + 999),
            )
        ]

    recurring_payments = [("T", hours, 3000) for hours in (0, 1, 2, 60)]
    rng = Random(1)
    items_by_user = {
        "one period": generate_fee_sets(40, 30),
        "two periods": generate_fee_sets(72, 60),
        "all recur": [("T", n / 9, 3000) for n in range(50)]
        + [("T", 9, 7000), ("X", 30, 10_000)] * 40,
        "halves": [("X", n / 9, 5000) for n in range(81)] + [("T", 30, 10_000)] * 50,
        "only the last": [*recurring_payments, ("T", 61, 7000), ("X", 100, 10_000)],
        "nearest": [
            *recurring_payments,
            ("T", 71, 3000),
            ("T", 61, 7000),
            ("X", 62, 10_000),
        ],
    }
    for user in range(100):
        items_by_user[f"random {user}"] = [
            (
                rng.choice("TX"),
                rng.randrange(220),
                rng.choice((-100, 100, 100, 200, 203, 300)),
            )
            for _ in range(30)
        ]
    return items_by_user


@pytest.fixture(scope="module")
def recurring_outcomes(spark):
    period_start = -((at() - datetime(1970, 1, 1)) % timedelta(days=3)) / timedelta(
        hours=1
    )
    rows = []
    for user, members in generate_recurring_amounts().items():
        # Add a large payment on each day so that no daily bundle balances.
        padded = [*members, *(("T", 24 * day, 10**10) for day in range(10))]
        rows += [
            item(f"{side}{n}", period_start + hours, cents, user)
            for n, (side, hours, cents) in enumerate(padded, 1)
        ]
    items = frame(spark, rows, f"{ITEM_SCHEMA}, merchant string, entry_id string")
    outcomes = defaultdict(list)
    for row in match_subset_sums(items, Tolerance()).collect():
        outcomes[row.user_id].append(row)
    return outcomes


@pytest.mark.parametrize(
    "user, sets",
    [("one period", 1000), ("two periods", 1000), ("all recur", 40), ("halves", 40)],
)
def test_triples_match_regardless_of_amount_frequency(recurring_outcomes, user, sets):
    set_sizes = Counter(
        row.set_id for row in recurring_outcomes[user] if row.outcome == "trio"
    )
    assert Counter(set_sizes.values()) == {3: sets}


@pytest.mark.parametrize("user", ["only the last", "nearest"])
def test_triple_uses_nearest_item_for_recurring_amount(recurring_outcomes, user):
    assert [
        row.record_id
        for row in recurring_outcomes[user]
        if row.outcome == "trio" and row.cents == 3000
    ] == ["T4"]


def test_triple_matches_are_balanced_and_maximal(recurring_outcomes):
    for rows in (recurring_outcomes[f"random {user}"] for user in range(100)):
        triples = defaultdict(list)
        for row in rows:
            triples[row.set_id if row.outcome == "trio" else None].append(row)
        assert len(rows) == 40 and not any(
            map(balances, combinations(triples.pop(None), 3))
        )
        assert all(
            len(members) == 3 and balances(members) for members in triples.values()
        )


def test_skewed_user_gets_maximal_matching_without_staging_all_triples(
    spark, monkeypatch
):
    def counting_stage(df, label):
        staged_df = stage(df, label)
        if "members" in df.columns:
            staged_counts.append(staged_df.count())
        return staged_df

    session, staged_counts = spark.newSession(), []
    session.conf.set(GROUP_ROWS_KEY, "40")
    monkeypatch.setattr(subset_sums, "stage", counting_stage)
    rows = [item(f"T{n}", cents=1000 + n, merchant=str(n)) for n in range(1, 45)]
    rows += [item(f"X{n}", cents=2045 + n % 2) for n in range(100, 120)]
    result_rows = match_subset_sums(
        frame(session, rows, f"{ITEM_SCHEMA}, merchant string, entry_id string"),
        Tolerance(),
    ).collect()
    triples = defaultdict(list)
    for row in result_rows:
        triples[row.set_id if row.outcome == "trio" else None].append(row)
    assert len(result_rows) == len(rows) and not any(
        map(balances, combinations(triples.pop(None), 3))
    )
    assert all(len(members) == 3 and balances(members) for members in triples.values())
    assert max(staged_counts) < 2 * len(rows)
