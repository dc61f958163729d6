"""Score loan applications and record approval decisions."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    trunc,
    when,
)

from ledgerloom.functions.clock import timestamp_literal
from ledgerloom.functions.formulas import loan_score
from ledgerloom.functions.money import total
from ledgerloom.functions.text import code
from ledgerloom.jobs.requests import (
    REQUEST_ORDER,
    REVIEW_LOAN,
    log_outcomes,
    get_pending_requests,
)
from ledgerloom.operators.joins import lookup_join, prefilter_by_batch_keys
from ledgerloom.operators.maintenance import assign_ids, id_high_water_mark
from ledgerloom.operators.numbering import add_row_numbers
from ledgerloom.operators.timeline import Timeline
from ledgerloom.policy import BUSINESS_TIME
from ledgerloom.reports.holdings import account_totals
from ledgerloom.reports.views import applications_with_reviews
from ledgerloom.schema import LOAN_TYPES, TABLES
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.scratch import materialize

AUDIT = "loan_score_audit"


def add_loan_decisions(applications: DataFrame, pass_score: Decimal) -> DataFrame:
    """Add ``la_score`` and ``decision``. An applicant without an account has a null score and is declined."""
    score = loan_score("credit_score", "account_total", "amount_requested")
    scored = applications.withColumn(
        "la_score", expr(f"CASE WHEN accounts > 0 THEN {score} END")
    )
    return scored.withColumn(
        "decision", expr(f"if(la_score >= {pass_score}, 'Accepted', 'Declined')")
    )


def score_applications(bank: Bank, applications: DataFrame) -> DataFrame:
    """Score and decide applications from the applicant's credit score and current balances, regardless of status."""
    applicant_ids = applications.selectExpr("customer_id AS cust_id")
    credit_scores = prefilter_by_batch_keys(
        applicant_ids, bank["customers"].select("cust_id", "credit_score"), "cust_id"
    )
    applicants = credit_scores.join(
        prefilter_by_batch_keys(applicant_ids, account_totals(bank), "cust_id"),
        "cust_id",
    )
    enriched = lookup_join(
        applications,
        applicants.withColumnRenamed("cust_id", "customer_id"),
        "customer_id",
    )
    return add_loan_decisions(enriched, bank.limits.loan_pass_score)


def join_applications(bank: Bank, requests: DataFrame) -> DataFrame:
    """Join review requests to their applications and add ``is_known``, which is null for unmatched requests."""
    applications = prefilter_by_batch_keys(
        requests, bank["loan_applications"], "application_id"
    )
    return lookup_join(
        requests, applications.withColumn("is_known", lit(True)), "application_id"
    )


def _last_score_id(bank: Bank) -> int:
    return id_high_water_mark(bank, AUDIT) if bank.stores(AUDIT) else 0


def _audit_reviews(change: ChangeSet, reviews: DataFrame, now: datetime) -> None:
    change.append(
        AUDIT,
        reviews.withColumn("reviewed_at", timestamp_literal(now)).select(
            *TABLES[AUDIT].columns
        ),
    )


def record_reviews(
    bank: Bank, change: ChangeSet, requests: DataFrame, now: datetime
) -> None:
    """Log and audit scored review requests, and reject those for unknown applications."""
    outcomes = requests.withColumn(
        "outcome", expr("if(is_known, decision, 'unknown_application')")
    )
    outcomes = assign_ids(
        outcomes, "score_id", isnotnull("is_known"), REQUEST_ORDER, _last_score_id(bank)
    )
    log_outcomes(change, REVIEW_LOAN, outcomes, "application_id", "la_score")
    _audit_reviews(change, outcomes.filter("is_known"), now)


def process_review_requests(
    bank: Bank, change: ChangeSet, feed: DataFrame, now: datetime
) -> None:
    """Process the pending review requests in ``feed``. Each request for an application creates a separate review."""
    requests = join_applications(bank, get_pending_requests(bank, feed, REVIEW_LOAN))
    # Incremental batches are usually small, but Spark only has size statistics once they are materialized.
    record_reviews(
        bank,
        change,
        score_applications(
            bank, materialize(requests) if bank.stores(AUDIT) else requests
        ),
        now,
    )


def get_full_review_audit_rows(bank: Bank, now: datetime) -> DataFrame:
    """Return the audit rows written by the full review of all applications at ``now``."""
    return bank[AUDIT].filter(
        isnull("request_id") & (col("reviewed_at") == timestamp_literal(now))
    )


def review_all_applications(bank: Bank, change: ChangeSet, now: datetime) -> None:
    """Review every application that the full review at ``now`` has not recorded yet."""
    pending = bank["loan_applications"].join(
        get_full_review_audit_rows(bank, now), "application_id", "left_anti"
    )
    reviews = score_applications(bank, pending).selectExpr(
        "bigint(NULL) AS request_id", "application_id", "la_score", "decision"
    )
    _audit_reviews(
        change,
        add_row_numbers(reviews, ["application_id"], "score_id", _last_score_id(bank)),
        now,
    )


def review_loans(
    spark: SparkSession, source: Source, now: datetime = BUSINESS_TIME
) -> DataFrame:
    """Score, decide and audit every application. Idempotent for a given ``now``."""
    bank = open_bank(spark, source)
    with bank.change() as change:
        review_all_applications(bank, change, now)
    return get_full_review_audit_rows(bank, now).select(
        "application_id", "la_score", "decision", "reviewed_at"
    )


def loan_status(
    spark: SparkSession, source: Source, now: datetime = BUSINESS_TIME
) -> DataFrame:
    """Process pending review requests, then return every application with its decisions and scores."""
    bank = open_bank(spark, source)
    with bank.change() as change:
        process_review_requests(bank, change, bank["change_requests"], now)
    return applications_with_reviews(bank, bank[AUDIT])


def loan_status_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return the same result as ``loan_status`` without writing. Pending reviews are computed on the fly."""
    bank = open_bank(spark, source)
    pending = score_applications(
        bank,
        join_applications(
            bank, get_pending_requests(bank, bank["change_requests"], REVIEW_LOAN)
        ),
    )
    columns = ["application_id", "request_id", "decision", "la_score"]
    return applications_with_reviews(
        bank, bank[AUDIT].select(*columns).union(pending.select(*columns))
    )


def loan_approval_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate decisions, accepted amounts and the exact lower median score by month and loan type. Read-only.

    Spark's exact percentiles hold a whole group in memory, so the median is computed from a cumulative
    count over the distinct scores.
    """
    bank = open_bank(spark, source)
    group_columns = ["application_month", "loan_type"]
    is_accepted = col("decision") == "Accepted"
    totals_by_score = materialize(
        score_applications(bank, bank["loan_applications"])
        .withColumn("application_month", trunc("application_date", "month"))
        .withColumn("loan_type", code("loan_type", LOAN_TYPES))
        .groupBy(*group_columns, "la_score")
        .agg(
            count("*").alias("applications"),
            count_if(is_accepted).alias("accepted"),
            total(when(is_accepted, col("amount_requested")).otherwise(0)).alias(
                "amount_accepted"
            ),
        )
        # Build a single non-null join key, since month and loan type are nullable.
        .withColumn("cell", to_json(struct(*group_columns)))
    )
    group_totals = totals_by_score.groupBy("cell", *group_columns).agg(
        F.sum("applications").alias("applications"),
        F.sum("accepted").alias("accepted"),
        expr("sum(if(la_score IS NULL, applications, 0))").alias("unscored"),
        total("amount_accepted").alias("amount_accepted"),
    )
    score_counts = totals_by_score.filter("la_score IS NOT NULL").select(
        "cell", "la_score", "applications"
    )
    cumulative_counts = (
        Timeline.of(score_counts, ["cell"], ["la_score"])
        .running(sums={"up_to": col("applications")})
        .rows
    )
    medians = (
        lookup_join(
            cumulative_counts,
            group_totals.selectExpr("cell", "applications - unscored AS scored"),
            "cell",
            "inner",
        )
        .filter("2 * up_to >= scored")
        .groupBy("cell")
        .agg(F.min("la_score").alias("median_score"))
    )
    return group_totals.join(medians, "cell", "left").drop("cell")
