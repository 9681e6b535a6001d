"""Incremental maintenance of a persisted pair table as new batches arrive."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    isnull,
    lit,
)

from tieout.feeds import DEFAULT_TOLERANCE, FEEDS, LEDGER, PROCESSOR, Feed, Tolerance
from tieout.operators.heuristic import BLOCKING_KEYS, filter_matchable
from tieout.operators.id_match import group_by_id, extract_feed_records, residuals
from tieout.operators.normalize import normalize_feed
from tieout.operators.skew import content_hash
from tieout.operators.summary import (
    SUMMARY_METRICS,
    summarize_reconciliation,
    with_match_rate,
)
from tieout.reconciliation import Reconciliation
from tieout.sources.run_log import RunMetadata, RunLog
from tieout.sources.storage import run_concurrently, scratch_scope, stage
from tieout.sources.upsert_table import UpsertTable

_COUNT_COLUMNS = tuple(
    name for name, dtype in SUMMARY_METRICS.items() if dtype == "bigint"
)

# Cluster sequential ids that differ only in their last three characters, and similar amounts for the same user.
_ID_CLUSTER_EXPR = "left(_key, length(_key) - 3)"
_BLOCK_CLUSTER_EXPR = "concat_ws(' ', user_id, currency, cents DIV 100)"


class IncrementalReconciliation:
    """Reconcile incrementally, keeping :meth:`pairs` equal to a full reconciliation of all data received so far.

    Each increment rematches and upserts only its own ids, plus the open payments in blocks (user, currency and
    cents) where it opens or closes a posting. A late-arriving duplicate therefore turns an existing match into
    duplicates, and a late-arriving posting closes an open payment or replaces a previously selected match.
    All other rows are left unchanged.
    """

    def __init__(
        self, spark: SparkSession, path: str, tolerance: Tolerance = DEFAULT_TOLERANCE
    ) -> None:
        self.spark = spark
        self.tolerance = tolerance
        self._groups = UpsertTable(
            spark,
            f"{path}/id_groups",
            ["_key"],
            cluster=_ID_CLUSTER_EXPR,
            rebalance=False,
        )
        self._pairs = UpsertTable(
            spark, f"{path}/pairs", ["_key"], cluster=_ID_CLUSTER_EXPR, rebalance=False
        )
        self._open = UpsertTable(
            spark,
            f"{path}/open_items",
            [*BLOCKING_KEYS, "_key"],
            "withdrawn",
            cluster=_BLOCK_CLUSTER_EXPR,
        )
        self._started = RunLog(spark, f"{path}/started")
        self._finished = RunLog(spark, f"{path}/finished")
        self._started.insist("tolerance", asdict(tolerance))

    def apply(
        self, increment: str, payments: DataFrame, postings: DataFrame
    ) -> RunMetadata:
        """Merge the records of a named increment and return its counts. Completed increments are not reapplied.

        Columns are passed through in the same way as in ``reconcile``.

        :raises ConflictingRunError: if the increment was previously submitted with different rows, if the feed
            schemas have changed, or if another increment was interrupted and must be applied first.
        """
        feed_dfs = [
            normalize_feed(df, feed).drop("received_at")
            for df, feed in zip((payments, postings), FEEDS)
        ]
        self._started.insist(
            "columns",
            {feed.name: df.schema.simpleString() for feed, df in zip(FEEDS, feed_dfs)},
        )
        payment_stats, posting_stats = run_concurrently(
            self.spark,
            *(
                partial(_compute_feed_stats, df, feed)
                for df, feed in zip(feed_dfs, FEEDS)
            ),
        )
        version = (self._finished.facts(increment) or {}).get(
            "version", len(self._finished.steps())
        )
        self._started.insist(
            str(version),
            {
                "increment": increment,
                PROCESSOR.name: payment_stats,
                LEDGER.name: posting_stats,
            },
        )

        def merge_and_count() -> RunMetadata:
            with scratch_scope(self.spark):
                deltas = self._merge(version, *feed_dfs)
            deltas |= {
                "unnamed_p": payment_stats["unnamed"],
                "unnamed_l": posting_stats["unnamed"],
            }
            previous_totals = (
                self._facts(version - 1) if version else dict.fromkeys(deltas, 0)
            )
            totals = {
                name: previous_totals[name] + delta for name, delta in deltas.items()
            }
            row_counts = {
                "new_payments": payment_stats["rows"],
                "new_postings": posting_stats["rows"],
            }
            return {"increment": increment, "version": version, **row_counts, **totals}

        return self._finished.once(increment, merge_and_count)

    def pairs(self) -> DataFrame:
        """Return the pair table as of the last completed increment."""
        version = len(self._finished.steps()) - 1
        pairs = self._pairs.read(as_of=version).drop("_key")
        metadata = self._facts(version)
        # Null-id records are never rewritten, so flag them as duplicates at read time if a feed has more than one.
        for feed in FEEDS:
            flag_col = f"dup_flag{feed.suffix}"
            has_duplicates = metadata[f"unnamed{feed.suffix}"] > 1
            pairs = pairs.withColumn(
                flag_col,
                expr(
                    f"IF({feed.id_column} IS NULL AND NOT {flag_col}, {has_duplicates}, {flag_col})"
                ),
            )
        return pairs

    def history(self) -> DataFrame:
        """Return one row per completed increment, with its record counts and the cumulative summary."""
        counts_schema = ", ".join(
            f"{name} bigint"
            for name in ("new_payments", "new_postings", *_COUNT_COLUMNS)
        )
        return with_match_rate(
            self._finished.table(f"increment string, {counts_schema}")
        )

    def _facts(self, version: int) -> RunMetadata:
        return self._finished.facts(self._started.facts(str(version))["increment"])

    def _merge(
        self, version: int, payments: DataFrame, postings: DataFrame
    ) -> dict[str, int]:
        """Write one version of all three tables and return the deltas of the summary counts."""
        if version == 0:
            groups = self._store_groups(version, payments, postings)
            reconciliation = Reconciliation(groups.drop("_key"), self.tolerance)
            store_open_items = partial(
                self._open.merge, version, lambda: _get_open_items(groups)
            )
            return run_concurrently(
                self.spark,
                partial(self._store_pairs, version, reconciliation),
                store_open_items,
            )[0]

        ids = payments.select("txn_id").union(postings.select("external_id"))
        # Most ids are new, so look up stored rows only for keys that already exist.
        existing_keys = self._groups.known(
            ids.select(_key(col("txn_id"), version)), version - 1
        )
        existing_keys = stage(existing_keys.distinct(), "returning")
        existing_groups = stage(
            self._groups.lookup(existing_keys, version - 1), "earlier"
        )
        payments = payments.unionByName(
            extract_feed_records(existing_groups, PROCESSOR, payments.columns)
        )
        postings = postings.unionByName(
            extract_feed_records(existing_groups, LEDGER, postings.columns)
        )
        groups = self._store_groups(version, payments, postings)
        self._open.merge(
            version,
            lambda: _get_open_items(groups).union(
                _get_open_items(existing_groups, withdrawn=True)
            ),
        )

        affected_keys = stage(
            self._payments_beside_changes(version).join(
                existing_keys, "_key", "left_anti"
            ),
            "affected",
        )
        affected_groups = stage(
            self._groups.lookup(affected_keys, version - 1), "reopened"
        )
        new_counts, old_counts = run_concurrently(
            self.spark,
            lambda: self._rematch(version, groups.unionByName(affected_groups)),
            lambda: _compute_summary_counts(
                self._pairs.lookup(existing_keys.union(affected_keys), version - 1)
            ),
        )
        return {name: new_counts[name] - old_counts[name] for name in _COUNT_COLUMNS}

    def _payments_beside_changes(self, version: int) -> DataFrame:
        """Return the keys of open payments in blocks where this version opened or closed a posting."""
        grouped_postings = (
            self._open.changes(version)
            .filter("NOT is_payment")
            .groupBy(*BLOCKING_KEYS, "_key", "amount", "event_at")
        )
        changed_postings = grouped_postings.agg(
            expr("min(withdrawn) = max(withdrawn) AS differs")
        ).filter("differs")
        blocks = stage(
            changed_postings.select(*BLOCKING_KEYS).distinct(), "changed-blocks"
        )
        return (
            self._open.lookup(blocks, version - 1)
            .filter("is_payment")
            .select("_key")
            .distinct()
        )

    def _rematch(self, version: int, groups: DataFrame) -> dict[str, int]:
        blocks = (
            _get_open_items(groups)
            .filter("is_payment")
            .select(*BLOCKING_KEYS)
            .distinct()
        )
        postings = stage(
            self._open.lookup(blocks, version).filter("NOT is_payment"), "open-postings"
        )
        return self._store_pairs(
            version,
            Reconciliation(groups.drop("_key"), self.tolerance, open_postings=postings),
        )

    def _store_groups(
        self, version: int, payments: DataFrame, postings: DataFrame
    ) -> DataFrame:
        self._groups.merge(
            version, lambda: _with_state_key(group_by_id(payments, postings), version)
        )
        return self._groups.changes(version)

    def _store_pairs(
        self, version: int, reconciliation: Reconciliation
    ) -> dict[str, int]:
        self._pairs.merge(
            version, lambda: _with_state_key(reconciliation.pairs, version)
        )
        return _compute_summary_counts(self._pairs.changes(version))


def _compute_feed_stats(rows: DataFrame, feed: Feed) -> RunMetadata:
    """Return the row count, the null-id count and an order-independent checksum."""
    checksum = (
        F.sum(content_hash(rows).cast("decimal(38)")).cast("string").alias("checksum")
    )
    null_id_count = count_if(isnull(feed.id_column)).alias("unnamed")
    return rows.agg(count("*").alias("rows"), null_id_count, checksum).first().asDict()


def _compute_summary_counts(pairs: DataFrame) -> dict[str, int]:
    return summarize_reconciliation(pairs).select(*_COUNT_COLUMNS).first().asDict()


def _get_open_items(groups: DataFrame, withdrawn: bool = False) -> DataFrame:
    return filter_matchable(residuals(groups, "_key")).withColumn(
        "withdrawn", lit(withdrawn)
    )


def _with_state_key(rows: DataFrame, version: int) -> DataFrame:
    """Add the ``_key`` column. A payment matched in the second pass remains keyed by its own id."""
    return rows.select("*", _key(coalesce("txn_id", "external_id"), version))


def _key(record_id: Column, version: int) -> Column:
    """Build the state key. Null-id records can never match, so they are stored under a separate key per version."""
    return coalesce(concat(lit("id "), record_id), lit(f"unnamed {version}")).alias(
        "_key"
    )
