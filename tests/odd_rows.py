"""Generators for small edge-case tables. All data, including the corrupted text, is synthetic.

Values are sampled from small pools to produce duplicate ids, ambiguous match candidates, and
timestamps on and just either side of every window boundary.
"""

from __future__ import annotations

import json
import math
from datetime import datetime
from random import Random

from tests.support import at, build_line_rows, payment, posting

AMOUNTS = [10.0] * 12 + [
    10.004,
    10.01,
    10.05,
    9.95,
    10.06,
    20.0,
    -10.0,
    -10.0,
    1000.0,
    0.0,
    -0.0,
    0.125,
    0.12,
]
RARE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    458.03,
    458.08,
    1.00005,
    12345.678,
    1e14,
]
USERS = ["U1"] * 8 + ["U2", "U2", "u1", None]
CURRENCIES = ["USD"] * 14 + ["EUR", "usd", None]
MERCHANTS = (
    ["Shop"] * 6
    + ['Café "Ü", Ltd'] * 4
    + ["Strict", "Loose", "Lost", " Shop ", "two\r\nlines", "", None]
)
STATUSES = ["settled"] * 5 + [
    "FAILED",
    "pending",
    "pending ",
    "missing_test_only",
    "NA",
    "",
    None,
]

PROCESSOR_HEADER = (
    "txn_id,user_id,merchant,amount,currency,created_at,settled_at,status"
)
LEDGER_HEADER = (
    "entry_id,external_id,user_id,amount,currency,posting_date,account,status"
)

VALID_AMOUNT_STRINGS = ["4.20", " +4.2e+00 ", "-.5", "5."]
AMOUNT_STRINGS = [
    *VALID_AMOUNT_STRINGS,
    '"4,20"',
    "$4.20",
    "(4.20)",
    "1e999",
    "Infinity",
    "4d",
    "0x10",
    " NA",
]
DATE_STRINGS = [
    "2026-03-08 02:30:00",
    " 2026-04-17 ",
    "2026-04-17T10:00:00.123456789Z",
    "2026-04-17 23:59:59-05:00",
    "2026-04-17 24:00:00",
    "2026-04-17 10:00",
    "2026-04-17Z",
    "2026-02-30",
    "2026-4-7",
    "2026-04",
    "0000-01-01",
    "04/17/2026",
    "17/04/2026",
    "02/30/2026",
    "4/17/2026",
    "17.04.2026",
    "31.04.2026",
    "20260417",
    "20261301",
    "00000101",
    "None",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    payments, postings = _generate_feeds(rng)
    return {
        "processor_transactions": payments,
        "ledger_postings": postings,
        "processor_csv_lines": _generate_processor_lines(),
        "ledger_csv_lines": _generate_ledger_lines(),
        "ledger_corrections": _generate_corrections(rng, payments, postings),
        "match_reviews": _generate_reviews(rng, payments, postings),
        "run_summaries": _generate_summaries(rng),
        "tolerance_profiles": [
            {"profile_name": name, "amount_tolerance": amount, "date_window": days}
            for name, amount, days in [
                ("exact", 0, 0),
                ("strict", 0.01, 1),
                ("twin", 0.01, 1),
                ("any", 99, 2**31 - 1),
            ]
        ],
        "merchant_terms": [
            {"merchant": merchant, "profile_name": profile}
            for merchant, profile in [
                ("Strict", "exact"),
                ("Loose", "any"),
                ("Lost", "gone"),
                ("", None),
            ]
        ],
    }


def _generate_feeds(rng: Random) -> tuple[list[dict], list[dict]]:
    def random_event_time():
        if rng.random() < 0.06:
            return rng.choice(
                [
                    None,
                    None,
                    datetime(1969, 12, 31, 23),
                    datetime(1970, 1, 1),
                    datetime(2099, 1, 1),
                ]
            )
        return at(
            rng.randrange(30, 62) / 2,
            hours=2.5,
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )

    def random_shared_fields() -> dict:
        return {
            "amount": rng.choice(RARE_AMOUNTS if rng.random() < 0.1 else AMOUNTS),
            "user_id": rng.choice(USERS),
            "currency": rng.choice(CURRENCIES),
        }

    def random_arrival_time():
        return at(
            rng.choice([-4, 19, 23, 26, 26, 26, 29, 33, 50]),
            hours=2.5 * rng.choice([0, 1, 1, 1]),
        )

    def build_payment(txn_id, fields: dict) -> dict:
        created_at = at(
            rng.choice([5, 26]),
            hours=2.5,
            seconds=rng.choice([0, 600, 1200, 1801, 9000]),
        )
        details = {
            "merchant": rng.choice(MERCHANTS),
            "status": rng.choice(STATUSES),
            "created_at": created_at,
        }
        return payment(
            txn_id,
            settled_at=random_event_time(),
            received_at=random_arrival_time(),
            **fields,
            **details,
        )

    def build_posting(external_id, fields: dict, posting_date=None) -> dict:
        details = {
            "entry_id": rng.choice([f"L{rng.randrange(2000)}"] * 12 + ["L1", None]),
            "account": rng.choice(["Cash", "Fees", None]),
        }
        return posting(
            external_id,
            posting_date=posting_date or random_event_time(),
            received_at=random_arrival_time(),
            **fields,
            **details,
        )

    payments, postings = [], []
    for number in rng.sample(range(100, 520), 330):
        txn_id, fields = f"T{number}", random_shared_fields()
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
            payments.append(
                build_payment(
                    txn_id, rng.choice([fields, fields, random_shared_fields()])
                )
            )
        id_variants = [
            f"EXT{txn_id}",
            txn_id.lower(),
            f" {txn_id}",
            f"00{number}",
            f"T{txn_id[:0:-1]}",
            txn_id[:-1],
        ]
        other_ids = [
            f"{txn_id[1]}T{txn_id[2:]}",
            f"ref 7 😀{number} of 99",
            "MANUAL",
            "",
            None,
        ]
        external_id = rng.choice([txn_id] * 11 + id_variants + other_ids)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
            posting_date = (
                payments[-1]["settled_at"] if payments and rng.random() < 0.5 else None
            )
            postings.append(
                build_posting(
                    external_id,
                    rng.choice([fields, fields, random_shared_fields()]),
                    posting_date,
                )
            )

    payments += [
        build_payment(txn_id, random_shared_fields())
        for txn_id in [None] * 8 + ["HOT"] * 9 + ["LOST"] * 8 + ["\uffff", "😀", "T0"]
    ]
    postings += [
        build_posting(external_id, random_shared_fields())
        for external_id in ["HOT"] * 7 + ["MANUAL"] * 25 + ["\uffff!", "😀!"]
    ]
    payments += [
        payment("T900", 458.03),
        payment("T901", 100.0),
        payment("T902", 0.0),
        payment("T902", -0.0),
    ]
    postings += [
        posting("T900", 458.08),
        posting("T901", 97.0),
        posting("T901", 3.05, account="Fees"),
    ]
    for rows in (payments, postings):
        rows += [
            {**row, "received_at": random_arrival_time()}
            for row in rng.sample(rows, 12)
        ] + [rows[3]] * 7
        rng.shuffle(rows)
    return payments, postings


def _generate_processor_lines() -> list[dict]:
    valid_lines = [
        f"T{number},U1,Shop,10.0{number % 7},USD,2026-04-16,2026-04-17,settled"
        for number in range(12)
    ]
    dirty_lines = [
        "",
        " ",
        "T20,U1",
        "T21,U1,Shop,1,USD,2026-04-16,2026-04-17,settled,",
        'T22,U1,"unclosed,1,USD,2026-04-16,2026-04-17,settled',
        'T23,U1,in"side,1,USD,2026-04-16,2026-04-17,settled',
        'T24,U1,"after"wards,1,USD,2026-04-16,2026-04-17,settled',
        '007," U1 ","Café ""Ü"", Ltd",1,"NA","",2026-04-17,na',
        'T25,U1,"' + 'a"",' * 3000 + '",1,USD,2026-04-16,2026-04-17,\\',
        ",,,,,,,",
        *(
            f"A{index},U1,Shop,{text},USD,,2026-04-17,settled"
            for index, text in enumerate(AMOUNT_STRINGS)
        ),
        *(
            f"D{index},U1,Shop,4.2,USD,{text},{text},settled"
            for index, text in enumerate(DATE_STRINGS)
        ),
    ]
    files = {
        "a.csv": [PROCESSOR_HEADER, *valid_lines, valid_lines[0]],
        "a again.csv": ["\ufeff" + PROCESSOR_HEADER, *valid_lines[:3]],
        "b.csv": [PROCESSOR_HEADER, *dirty_lines],
        "c.csv": [PROCESSOR_HEADER, *reversed(valid_lines[:3])],
        "d.csv": [PROCESSOR_HEADER, *valid_lines[:3], valid_lines[1]],
        "layout.csv": [
            '\ufeff"amount",Mandate_Id,txn_id,amount,user_id,currency,settled_at',
            "7.5,20260417,T30,9,U1,USD,2026-04-17 01:02:03.5",
        ],
        "misnamed.csv": [
            PROCESSOR_HEADER.replace("amount", "Amount"),
            valid_lines[5],
            '"',
        ],
        "header only.csv": [PROCESSOR_HEADER],
        "blank.csv": [""],
    }
    return [
        *build_line_rows(files),
        {"file_name": "headless.csv", "line_no": 2, "line_text": valid_lines[6]},
    ]


def _generate_ledger_lines() -> list[dict]:
    ids = (f"{'T' if number % 4 else 'X'}{number}" for number in range(14))
    valid_lines = [
        f"L{number},{text},U1,10.00,USD,2026-04-18,Cash,posted"
        for number, text in enumerate(ids)
    ]
    date_lines = [
        f"L{index},D{index},U1,4.2,USD,{text},Cash,posted"
        for index, text in enumerate(DATE_STRINGS)
    ]
    column_subset_lines = [
        "posting_date,currency,amount,user_id,external_id",
        "2026-04-17,USD,7.5,U1,7",
        "x,USD,y,U1,NULL",
    ]
    return build_line_rows(
        {
            "a.csv": [LEDGER_HEADER, *valid_lines, *date_lines],
            "b.csv": column_subset_lines,
            "c.csv": ["entry_id,amount", "L1,1"],
        }
    )


def _generate_corrections(
    rng: Random, payments: list[dict], postings: list[dict]
) -> list[dict]:
    changes = []
    for change_id in range(120):
        target = rng.choice(payments)
        corrected_posting = posting(
            target["txn_id"], target["amount"], target["settled_at"]
        )
        entry_id = rng.choice(
            [rng.choice(postings[:70])["entry_id"]] * 5 + [f"N{change_id}", None]
        )
        change_type = rng.choice(["upsert"] * 5 + ["delete", "delete", "UPSERT"])
        change = {
            "change_id": change_id,
            "changed_at": at(rng.randrange(3)),
            "change_type": change_type,
        }
        changes.append({**corrected_posting, **change, "entry_id": entry_id})
    return changes + changes[:9]


def _generate_reviews(
    rng: Random, payments: list[dict], postings: list[dict]
) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "txn_id": rng.choice([row["external_id"], rng.choice(payments)["txn_id"]])
            or "absent",
            "entry_id": row["entry_id"] or "absent",
            "opened_at": at(rng.randrange(40)),
            "same_payment": rng.choice([True, False, None]),
        }
        for review_id, row in enumerate(rng.choices(postings, k=200))
    ]


def _generate_summaries(rng: Random) -> list[dict]:
    valid_summaries = [
        json.dumps(
            {
                "total_processor_rows": rng.choice([0, 7, 9]),
                "matched_rows": rng.randrange(6),
            },
            indent=2,
        )
        for _ in range(50)
    ]
    edge_case_summaries = [
        None,
        "",
        "null",
        "[{}]",
        " {} ",
        '{"matched_rows": 1',
        '{"matched_rows": 1} trailing',
        '{"matched_rows": 1},{"matched_rows": 2}',
        '{"matched_rows": 1}]',
        '{"matched_rows": "1", "total_ledger_rows": 1.5, "exceptions_rows": true, "match_rate_pct": 80}',
        '{"matched_rows": 9223372036854775807, "total_processor_rows": 3, "exceptions_rows": 9223372036854775808}',
        '{"Matched_Rows": 1, "nested": {"matched_rows": 2}, "match_rate_pct": 8.486e1}',
        '{"exceptions_by_type": {"a": 0, "b": 0}}',
        '{"exceptions_by_type": {"a": 1, "b": -1}}',
        '{"exceptions_by_type": [1]}',
        '{"exceptions_by_type": "{\\"a\\": 1}"}',
        '{"exceptions_by_type": {"a.b": 2, "": null, "é": "3", "d": 0.5, "e": {"f": 1}}, "matched_rows": []}',
        '{"exceptions_by_type": {"a": 9223372036854775807, "b": 9223372036854775807}}',
    ]
    return [
        {
            "run_id": run_id,
            "book": rng.choice("aAb"),
            "finished_at": at(rng.randrange(24) / 2),
            "summary_json": text,
        }
        for run_id, text in enumerate(valid_summaries + edge_case_summaries)
    ]
