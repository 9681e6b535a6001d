"""Merge corrections into the ledger, applying only the latest valid change for each ``entry_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from tieout.feeds import LEDGER
from tieout.operators.normalize import normalize_amount
from tieout.operators.skew import join_lookup
from tieout.sources.upsert_table import UpsertTable

_IS_VALID_CHANGE = "entry_id IS NOT NULL AND change_type IN ('upsert', 'delete')"
_CHANGE_COLUMNS = ("changed_at", "change_id", "change_type")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each entry, breaking ties by highest ``change_id``."""
    change_struct = struct(
        *_CHANGE_COLUMNS, *(name for name in LEDGER.columns if name != "entry_id")
    )
    latest = (
        normalize_amount(changes)
        .filter(_IS_VALID_CHANGE)
        .groupBy("entry_id")
        .agg(F.max(change_struct).alias("change"))
    )
    return latest.select("entry_id", "change.*")


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    reason = expr("IF(entry_id IS NULL, 'no_entry_id', 'unknown_change_type')")
    return (
        changes.filter(f"({_IS_VALID_CHANGE}) IS NOT TRUE")
        .distinct()
        .withColumn("reason", reason)
    )


def build_corrected_ledger(postings: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the postings with the changes applied, without writing to storage."""
    latest = get_latest_changes(changes)
    unchanged = join_lookup(
        postings, latest.select("entry_id"), ["entry_id"], "left_anti"
    )
    return unchanged.unionByName(
        latest.filter("change_type = 'upsert'").select(postings.columns)
    )


class StoredLedger:
    """A ledger table that merges corrections idempotently and in any order.

    Each entry stores its last applied change, and deletes are kept as tombstones, so a late-arriving
    older change cannot overwrite a newer one. A merge writes only the entries that it changes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, f"{path}/ledger", ["entry_id"])
        self.quarantine = UpsertTable(spark, f"{path}/quarantine", ["change_id"])

    def create(self, postings: DataFrame) -> None:
        """Write the initial ledger if it does not already exist."""
        initial_metadata = {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "change_id": lit(None).cast("bigint"),
            "change_type": lit("original"),
        }
        self._table.merge(
            0, lambda: postings.select(LEDGER.columns).withColumns(initial_metadata)
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply changes that are newer than the stored entries, and quarantine invalid changes."""
        self.quarantine.merge(
            self.quarantine.next_version(), lambda: get_invalid_changes(changes)
        )
        changed_entries = self._table.read().filter("change_id IS NOT NULL")
        applied = changed_entries.selectExpr(
            "entry_id", "struct(changed_at, change_id) AS applied"
        )
        is_newer = "applied IS NULL OR struct(changed_at, change_id) > applied"
        updates = (
            get_latest_changes(changes)
            .join(applied, "entry_id", "left")
            .filter(is_newer)
            .drop("applied")
        )
        self._table.merge(self._table.next_version(), lambda: updates)

    def read(self) -> DataFrame:
        """Return the current postings, each with its last applied ``change_id``, if any."""
        return (
            self._table.read()
            .filter("change_type != 'delete'")
            .select(*LEDGER.columns, "change_id")
        )
