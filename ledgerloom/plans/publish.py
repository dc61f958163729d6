"""Publish the standard reports as one consistent set."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.reports import standard
from ledgerloom.session import side_by_side
from ledgerloom.sources.bank import Source, open_bank

MANIFEST = "report_manifest"
REPORTS = (
    standard.employee_directory,
    standard.customer_balance_summary,
    standard.atm_branch_totals,
    standard.open_tickets_by_customer,
    standard.high_card_debt,
    standard.deposits_with_accounts,
    standard.beneficiary_deposit_holdings,
    standard.customer_total_balance,
)


def publish_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Write the eight reports from a single snapshot, each to its own directory with its sort order preserved.

    The new set replaces the previous one only after all reports are written. Returns a manifest
    listing each report with the row count read back from its directory.
    """
    bank = open_bank(spark, source)
    report_names = [report.__name__ for report in REPORTS]
    with bank.draft("reports") as draft:
        with draft.change() as change:
            for name, report in zip(report_names, REPORTS):
                change.replace(name, report(spark, bank))
        row_counts = side_by_side(spark, [draft[name].count for name in report_names])
        manifest = spark.createDataFrame(
            pa.table({"report": report_names, "row_count": row_counts})
        )
        with draft.change() as change:
            change.replace(MANIFEST, manifest.coalesce(1))
    return bank[MANIFEST]
