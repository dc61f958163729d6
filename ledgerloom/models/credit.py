"""Estimate credit scores for customers whose score is missing or invalid."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.formulas import age
from ledgerloom.models.training import bounded_regression, add_predictions
from ledgerloom.policy import BUSINESS_DATE, CREDIT_SCORE_RANGE
from ledgerloom.reports.holdings import left_join_all, aggregate_by_customer
from ledgerloom.sources.bank import Bank, Source, open_bank
from ledgerloom.sources.scratch import materialize

# Each measure yields two features: its value, with nulls imputed as 0, and a presence indicator.
MEASURES = ("age", "savings", "deposits", "card_debt", "card_limit", "card_use")
FEATURES = [*MEASURES, *(f"has_{name}" for name in MEASURES)]

SCORER = bounded_regression(
    "credit_score",
    lambda: [VectorAssembler(inputCols=FEATURES, outputCol="features")],
    CREDIT_SCORE_RANGE,
)


def _clamp_sql(expr: str, low: float, high: float) -> str:
    return f"CASE WHEN {expr} < {low} THEN {low} WHEN {expr} > {high} THEN {high} ELSE {expr} END"


def _log_amount(amount: str) -> Column:
    return F.expr(f"log1p(greatest({amount}, 0))")


def _build_examples(bank: Bank, as_of: date) -> DataFrame:
    """Build features and labels, log-transforming amounts and clamping ratios to limit the effect of outliers."""
    utilization_sql = _clamp_sql(
        "try_divide(double(outstanding_balance), credit_limit)", 0, 1.2
    )
    features_df = left_join_all(
        bank["customers"].withColumn(
            "age", F.expr(_clamp_sql(age("cust_birth_date", as_of), 0, 100))
        ),
        "cust_id",
        aggregate_by_customer(
            bank["accounts"], savings=_log_amount("sum(account_balance)")
        ),
        aggregate_by_customer(
            bank["fixed_deposits"], deposits=_log_amount("sum(amount)")
        ),
        aggregate_by_customer(
            bank["credit_cards"],
            card_debt=_log_amount("sum(outstanding_balance)"),
            card_limit=_log_amount("avg(credit_limit)"),
            card_use=F.expr(f"avg({utilization_sql})"),
        ),
    )
    min_score, max_score = CREDIT_SCORE_RANGE
    return features_df.selectExpr(
        "cust_id",
        "cust_id % 5 = 0 AS held_out",
        f"if(credit_score BETWEEN {min_score} AND {max_score}, double(credit_score), NULL) AS label",
        *(f"double(coalesce({name}, 0)) AS {name}" for name in MEASURES),
        *(f"double({name} IS NOT NULL) AS has_{name}" for name in MEASURES),
    )


def credit_score_model(
    spark: SparkSession,
    source: Source,
    as_of: date = BUSINESS_DATE,
    retrain: bool = False,
) -> DataFrame:
    """Return each customer's actual credit score and the score predicted from age, balances and card utilization.

    Customers whose id is divisible by 5 are held out as the test set, but are still scored.
    """
    bank = open_bank(spark, source)
    return add_predictions(
        bank, SCORER, materialize(_build_examples(bank, as_of)), retrain
    ).selectExpr(
        "cust_id",
        "held_out",
        "smallint(label) AS credit_score",
        "prediction AS predicted_score",
    )
