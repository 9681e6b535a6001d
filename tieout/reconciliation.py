"""Two-pass reconciliation of a payment feed against a ledger."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit

from tieout.feeds import DEFAULT_TOLERANCE, LEDGER, PROCESSOR, Tolerance
from tieout.functions.checks import is_within_amount_tolerance, passes_pair_checks
from tieout.functions.columns import total
from tieout.operators import heuristic, id_match, verdict
from tieout.operators.label_counts import count_labels
from tieout.operators.normalize import normalize_feed
from tieout.operators.skew import join_lookup
from tieout.operators.summary import summarize_reconciliation, with_match_rate
from tieout.session import GROUP_ROWS_KEY, limit
from tieout.sources.storage import stage


def reconcile(
    payments: DataFrame,
    postings: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    *,
    exact_amounts: bool = False,
    consume_ledger: bool = False,
    source_totals: bool = False,
    reuse: bool = False,
    skip: Column | None = None,
) -> Reconciliation:
    """Match payments to postings by ID, then by user, currency, amount and date, and validate every pair.

    The ID pass is materialized eagerly; the results are lazy views over it. Extra columns are passed
    through, except ``received_at``, and columns present in both feeds get the suffix ``_p`` or ``_l``.

    :param exact_amounts: compare amounts as decimals rather than doubles.
    :param consume_ledger: assign each second-pass posting to only one payment and drop its unmatched row.
    :param source_totals: count input rows rather than pair rows in the summary totals.
    :param reuse: also materialize the second-pass candidates, avoiding recomputation when several results are read.
    :param skip: exclude IDs with exactly one payment and one posting whose pair row satisfies this predicate,
        as if neither were in the input. This avoids materializing rows that a job does not need.
    :raises MissingColumnsError: if a feed lacks a required column, before any processing starts.
    """
    payments = normalize_feed(payments, PROCESSOR)
    postings = normalize_feed(postings, LEDGER)
    groups = id_match.materialize_id_groups(payments, postings, skip)
    return Reconciliation(
        groups, tolerance, exact_amounts, consume_ledger, source_totals, reuse
    )


def reconcile_breaks(
    payments: DataFrame, postings: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> Reconciliation:
    """Reconcile without first-pass matches. Stages far less data but keeps all exceptions and selected candidates."""
    return reconcile(
        payments,
        postings,
        tolerance,
        skip=passes_pair_checks(tolerance.amount, tolerance.days),
    )


def summarize(
    payments: DataFrame, postings: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compute the summary of a full run without building its pair table.

    ID-pass counts are collected as observed metrics, and only the residuals are materialized. The second
    pass then adds a ledger ID to each payment row it backfills, and turns some of those rows into matches.
    """
    groups = id_match.group_by_id(
        normalize_feed(payments, PROCESSOR), normalize_feed(postings, LEDGER)
    )
    is_match = F.expr("_kind = 'single'") & passes_pair_checks(
        tolerance.amount, tolerance.days
    )
    count_exprs = {**id_match.pair_row_counts(), "matches": is_match.cast("int")}
    observation = Observation()
    observed_groups = groups.observe(
        observation, *(total(expr).alias(name) for name, expr in count_exprs.items())
    )
    residuals = stage(id_match.residuals(observed_groups), "residuals")

    selected_candidates = heuristic.select_first_candidate(
        residuals, tolerance.days
    ).selectExpr("txn_id AS record_id", "amount_l")
    is_heuristic_match = ~col("is_repeated") & is_within_amount_tolerance(
        "amount", "amount_l", tolerance.amount
    )
    id_pass_counts = observation.get
    matched_rows = count_if(is_heuristic_match) + id_pass_counts["matches"]
    return with_match_rate(
        join_lookup(
            residuals.filter("is_payment"), selected_candidates, ["record_id"], "inner"
        ).agg(
            lit(id_pass_counts["processor_rows"])
            .cast("bigint")
            .alias("total_processor_rows"),
            (count("*") + id_pass_counts["ledger_rows"]).alias("total_ledger_rows"),
            matched_rows.alias("matched_rows"),
            (id_pass_counts["pair_rows"] - matched_rows).alias("exceptions_rows"),
        )
    )


@dataclass(frozen=True, eq=False)
class Reconciliation:
    """The results of one run, as views over its ID groups. See :func:`reconcile` for the options.

    If ``groups`` covers only part of a run, ``open_postings`` holds the residual postings its payments can match.
    """

    groups: DataFrame
    tolerance: Tolerance = DEFAULT_TOLERANCE
    exact_amounts: bool = False
    consume_ledger: bool = False
    source_totals: bool = False
    reuse: bool = False
    open_postings: DataFrame | None = None

    @cached_property
    def picks(self) -> DataFrame:
        """The candidate posting selected by the second pass for each residual ``txn_id``."""
        residuals = id_match.residuals(self.groups)
        if self.open_postings is not None:
            residuals = residuals.filter("is_payment").unionByName(
                self.open_postings.select(residuals.columns)
            )
        selected_candidates = heuristic.select_first_candidate(
            residuals, self.tolerance.days
        )
        return (
            stage(selected_candidates, "picks") if self.reuse else selected_candidates
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """The pair table: one row per payment-posting combination sharing an ID, plus one per unpaired record."""
        duplicate_id_pairs = id_match.get_duplicate_id_pairs(self.groups)
        return self._judged(
            self._single_rows.unionByName(duplicate_id_pairs).unionByName(
                self._leftover_rows
            )
        )

    @cached_property
    def singles(self) -> DataFrame:
        """The pair rows whose IDs have exactly one payment and one posting."""
        return self._judged(self._single_rows)

    @cached_property
    def leftovers(self) -> DataFrame:
        """The pair rows left unmatched by the first pass, after second-pass backfill."""
        return self._judged(self._leftover_rows)

    @cached_property
    def outcomes(self) -> DataFrame:
        """The pair table with each payment's rows collapsed into one, weighted by ``pair_rows``.

        It is never larger than the feeds. Postings with a duplicate ID retain only the ID and the duplicate flag.
        """
        return self._weighted(id_match.get_duplicate_id_payments(self.groups))

    @cached_property
    def weighted_exceptions(self) -> DataFrame:
        """The exceptions and their reasons, with exact duplicates collapsed and counted in ``pair_rows``."""
        return self._weighted_exceptions(self.groups)

    @cached_property
    def labelled_records(self) -> DataFrame:
        """The exceptions' primary records by ``exception_type``. Output size is linear in the input size.

        ``pair_rows`` counts the exception rows that a row represents; ``is_sole`` is true if they have no other label.
        """
        columns = [
            *verdict.PRIMARY_RECORD_COLUMNS,
            "exception_type",
            "pair_rows",
            "is_sole",
        ]
        is_hot_key = least("_payments", "_postings") > max(
            1, limit(self.groups.sparkSession, GROUP_ROWS_KEY) // 100
        )
        exploded_exceptions = verdict.explode_exception_types(
            self._weighted_exceptions(self.groups.filter(~is_hot_key))
        )
        labelled = verdict.with_primary_record(exploded_exceptions).select(columns)
        hot_key_groups = self.groups.filter("_kind = 'repeated'").filter(is_hot_key)
        if hot_key_groups.isEmpty():
            return labelled
        hot_key_label_counts = count_labels(
            hot_key_groups, self.tolerance, self.exact_amounts
        )
        return labelled.union(
            verdict.with_primary_record(hot_key_label_counts).select(columns)
        )

    @property
    def unduplicated(self) -> DataFrame:
        """The pair rows with neither duplicate flag set."""
        return self.singles.unionByName(self.leftovers).filter(verdict.NO_DUPLICATE)

    @property
    def matched(self) -> DataFrame:
        return verdict.matched(self.unduplicated)

    @property
    def exceptions(self) -> DataFrame:
        return verdict.exceptions(self.pairs)

    @property
    def unmatched_processor(self) -> DataFrame:
        return verdict.unmatched_processor(self.leftovers)

    @property
    def unmatched_ledger(self) -> DataFrame:
        return verdict.unmatched_ledger(self.leftovers)

    @cached_property
    def results(self) -> dict[str, DataFrame]:
        """The four output DataFrames, keyed by name."""
        return {
            "matched": self.matched,
            "exceptions": self.exceptions,
            "unmatched_processor": self.unmatched_processor,
            "unmatched_ledger": self.unmatched_ledger,
        }

    @property
    def explained_results(self) -> dict[str, DataFrame]:
        """The four output DataFrames for auditing, with reasons added to the exceptions."""
        return {**self.results, "exceptions": self.explain(self.exceptions)}

    @property
    def summary(self) -> DataFrame:
        """A single row with the five summary metrics."""
        summary = summarize_reconciliation(self.outcomes)
        if not self.source_totals:
            return summary
        feed_predicates = {
            "total_processor_rows": id_match.HAS_PAYMENT,
            "total_ledger_rows": id_match.HAS_POSTING,
        }
        input_counts = {
            name: self.groups.selectExpr(f"count_if({predicate})").scalar()
            for name, predicate in feed_predicates.items()
        }
        return with_match_rate(summary.withColumns(input_counts))

    def explain(self, pairs: DataFrame) -> DataFrame:
        """Add ``exception_reasons`` to pair rows using this run's settings."""
        return verdict.exception_reasons(
            pairs, self.tolerance.amount, self.tolerance.days, self.exact_amounts
        )

    @cached_property
    def _single_rows(self) -> DataFrame:
        return id_match.get_one_to_one_pairs(self.groups)

    @cached_property
    def _leftover_rows(self) -> DataFrame:
        backfill = (
            heuristic.consuming_backfill
            if self.consume_ledger
            else heuristic.heuristic_backfill
        )
        return backfill(id_match.get_unmatched_pairs(self.groups), self.picks)

    def _weighted(self, duplicate_id_pairs: DataFrame) -> DataFrame:
        unit_weight_pairs = self._single_rows.unionByName(
            self._leftover_rows
        ).withColumn("pair_rows", lit(1).cast("bigint"))
        return self._judged(unit_weight_pairs.unionByName(duplicate_id_pairs))

    def _weighted_exceptions(self, groups: DataFrame) -> DataFrame:
        return self.explain(
            verdict.exceptions(
                self._weighted(id_match.get_duplicate_id_pairs(groups, weighted=True))
            )
        )

    def _judged(self, pairs: DataFrame) -> DataFrame:
        return verdict.with_match_flag(
            pairs, self.tolerance.amount, self.tolerance.days, self.exact_amounts
        )
