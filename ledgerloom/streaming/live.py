"""Keep the bank's tables up to date from both request feeds, and report on the impact of late requests."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    unix_seconds,
    when,
)

from ledgerloom.functions.money import zero_fill_columns
from ledgerloom.jobs.requests import ARGUMENTS, PAY_CARD
from ledgerloom.operators.joins import union_tables
from ledgerloom.policy import BUSINESS_DATE, FIRST_LIVE_ID
from ledgerloom.reports.holdings import (
    account_totals,
    card_totals,
    left_join_all,
    aggregate_by_customer,
)
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    run_stream,
    read_feed,
    with_arrival_time,
)
from ledgerloom.streaming.journal import JOURNAL, REQUEST_KEY
from ledgerloom.streaming.judging import process_request_batch


def run_request_stream(
    bank: Bank,
    name: str,
    request_types: Collection[str],
    pace: Pace,
    as_of: date | None = None,
    ssn_key: str | None = None,
    first_id: int = 1,
) -> None:
    """Run the stream ``name``, evaluating requests of the given ``request_types`` on arrival."""
    feeds = []
    if change_types := [
        request_type for request_type in request_types if request_type != PAY_CARD
    ]:
        feeds.append(
            with_arrival_time(read_feed(bank, "change_requests", pace)).filter(
                col("request_type").isin(change_types)
            )
        )
    if PAY_CARD in request_types:
        payments = with_arrival_time(read_feed(bank, "payment_requests", pace))
        feeds.append(payments.withColumn("request_type", lit(PAY_CARD)))

    def process_batch(change: ChangeSet, batch: DataFrame) -> None:
        process_request_batch(
            bank, change, batch, request_types, as_of, ssn_key, first_id
        )

    run_stream(bank, name, union_tables(feeds), process_batch, pace)


def customer_summaries(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each customer's accounts, cards, balances, audited payments and audited card blocks.

    Customers created by a request are identified by its id, ``added_by``, and all others by ``cust_id``. Two
    banks that processed the same requests therefore produce the same summary, even if their generated ids differ.
    """
    bank = open_bank(spark, source)
    customers = left_join_all(
        bank["customers"].select("cust_id"),
        "cust_id",
        bank["new_customer_audit"].selectExpr(
            "customer_id AS cust_id", "request_id AS added_by"
        ),
        account_totals(bank).toDF("cust_id", "total_accounts", "total_balance"),
        card_totals(bank).toDF("cust_id", "total_cards", "card_debt"),
        aggregate_by_customer(bank["card_payment_audit"], payments_audited=count("*")),
        aggregate_by_customer(bank["blocked_card_audit"], blocks_audited=count("*")),
    )
    metric_columns = (
        "total_accounts",
        "total_cards",
        "total_balance",
        "card_debt",
        "payments_audited",
        "blocks_audited",
    )
    return customers.select(
        expr("if(added_by IS NULL, cust_id, NULL) AS cust_id"),
        "added_by",
        *zero_fill_columns(*metric_columns),
    )


def stream_live_bank(
    spark: SparkSession,
    source: Source,
    as_of: date = BUSINESS_DATE,
    ssn_key: str | None = None,
    first_id: int = FIRST_LIVE_ID,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Evaluate all change and payment requests on arrival, correcting any decisions that late requests overturn.

    After each micro-batch, the tables and audits match a full replay of all requests so far, except for
    generated ids. These start at ``first_id``, above any id a caller is likely to choose or mistype.
    Returns the ``customer_summaries``.
    """
    bank = open_bank(spark, source)
    run_request_stream(
        bank, "live_bank", ARGUMENTS, pace, as_of, bank.key_or_demo(ssn_key), first_id
    )
    return customer_summaries(spark, bank)


def _journal_with_previous_outcome(bank: Bank) -> DataFrame:
    """Return the journal with ``old_outcome``, the outcome of the request's previous evaluation, if any."""
    if not bank.stores(JOURNAL):
        raise ValueError("No request stream has run on this warehouse.")
    return bank[JOURNAL].withColumn(
        "old_outcome",
        lag("outcome").over(Window.partitionBy(*REQUEST_KEY).orderBy("run")),
    )


def overturned_decisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return every outcome change caused by a late request, so that the affected requesters can be notified."""
    overturned = _journal_with_previous_outcome(open_bank(spark, source)).filter(
        "old_outcome <> outcome"
    )
    id_columns = ("customer_id", "account_id", "card_id", "application_id")
    return overturned.selectExpr(
        *REQUEST_KEY,
        "run",
        "requested_at",
        *id_columns,
        "old_outcome",
        "outcome AS new_outcome",
        "judged_at AS overturned_at",
    )


def request_timeliness(spark: SparkSession, source: Source) -> DataFrame:
    """Report request counts, arrival delays and re-evaluations per micro-batch and request type.

    The delay is the time from ``requested_at`` to the file's arrival. A request dated after its arrival has
    an invalid timestamp, so it is counted as ``dated_ahead`` and excluded from the delay metrics.
    """
    is_new = isnull("old_outcome")
    delay = when(is_new, unix_seconds("arrived_at") - unix_seconds("requested_at"))
    return (
        _journal_with_previous_outcome(open_bank(spark, source))
        .groupBy("run", "judged_at", "request_type")
        .agg(
            count_if(is_new).alias("new_requests"),
            count_if(delay < 0).alias("dated_ahead"),
            avg(when(delay >= 0, delay)).alias("mean_delay_seconds"),
            F.max(when(delay >= 0, delay)).alias("longest_delay_seconds"),
            count_if(~is_new).alias("judged_again"),
            count_if(col("old_outcome") != col("outcome")).alias("overturned"),
        )
    )
