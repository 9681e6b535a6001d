"""Schemas of the processor and ledger feeds, and the tolerances used to match them."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass


class MissingColumnsError(ValueError):
    """Raised when a feed is missing a column required for reconciliation."""


@dataclass(frozen=True, eq=False)
class Feed:
    """The schema of one side of the reconciliation."""

    name: str
    suffix: str
    id_column: str
    time_column: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        """The columns required for matching. All others are passed through."""
        return [self.id_column, "user_id", "amount", "currency", self.time_column]

    @property
    def date_columns(self) -> list[str]:
        return [
            name
            for name, data_type in self.types.items()
            if data_type == "timestamp_ntz"
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def check_columns(self, columns: Iterable[str]) -> None:
        missing = sorted(set(self.required) - set(columns))
        if missing:
            raise MissingColumnsError(
                f"the {self.name} feed lacks: {', '.join(missing)}"
            )


PROCESSOR = Feed(
    name="processor",
    suffix="_p",
    id_column="txn_id",
    time_column="settled_at",
    types={
        "txn_id": "string",
        "user_id": "string",
        "merchant": "string",
        "amount": "double",
        "currency": "string",
        "created_at": "timestamp_ntz",
        "settled_at": "timestamp_ntz",
        "status": "string",
    },
)

LEDGER = Feed(
    name="ledger",
    suffix="_l",
    id_column="external_id",
    time_column="posting_date",
    types={
        "entry_id": "string",
        "external_id": "string",
        "user_id": "string",
        "amount": "double",
        "currency": "string",
        "posting_date": "timestamp_ntz",
        "account": "string",
        "status": "string",
    },
)

FEEDS = (PROCESSOR, LEDGER)


@dataclass(frozen=True)
class Tolerance:
    """The maximum difference allowed between a payment and its posting, in amount and in whole 24-hour periods."""

    amount: float = 0.05
    days: int = 2

    def __post_init__(self) -> None:
        if not math.isfinite(self.amount) or self.amount < 0 or self.days < 0:
            raise ValueError(f"tolerances must be finite and zero or more, got {self}")

    @property
    def cents(self) -> int:
        """The amount tolerance rounded down to whole cents."""
        return math.floor(round(self.amount * 100, 6))


DEFAULT_TOLERANCE = Tolerance()
