"""Report tests for hand-calculated cases and sort order. Full results are compared in test_against_sql."""

from datetime import date

import pytest

from ledgerloom.jobs.loans import review_loans
from ledgerloom.plans.catalog import register_sql
from ledgerloom.reports import metrics, previews, standard, views
from tests.rows import (
    account,
    application,
    branch,
    card,
    customer,
    deposit,
    event,
    money,
    payee,
    values,
)


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (standard.employee_directory, "employee_id", False),
        (standard.customer_balance_summary, "total_account_balance", True),
        (standard.atm_branch_totals, "branch_name", False),
        (standard.high_card_debt, "total_debt", True),
        (standard.beneficiary_deposit_holdings, "total_fixed_deposit_holdings", True),
        (standard.customer_total_balance, "total_balance", True),
    ],
)
def test_report_sort_order(spark, sample, report, column, descending):
    actual = report(spark, sample).toArrow()[column].to_pylist()
    assert actual == sorted(
        actual, key=lambda value: (value is not None, value), reverse=descending
    )


def test_balances_sort_lexicographically_unless_sort_by_value_is_set(spark, bank_of):
    bank = bank_of(
        customers=[customer(n) for n in (1, 2, 3)],
        accounts=[account(1, 2, 10), account(2, 3, 9)],
    )

    def get_totals(**options):
        return [
            row.total_account_balance
            for row in standard.customer_balance_summary(
                spark, bank, **options
            ).collect()
        ]

    assert get_totals() == ["$ 9.00", "$ 10.00", None]
    assert get_totals(sort_by_value=True) == ["$ 10.00", "$ 9.00", None]


def test_reports_include_uncorrected_and_corrected_values(spark, bank_of):
    bank = bank_of(
        customers=[customer(1)],
        accounts=[account(1, 1, 100), account(2, 1, 20)],
        fixed_deposits=[
            deposit(1, 1, 1000),
            deposit(2, 1, 3000),
            deposit(3, 1, None, status="Closed"),
        ],
        credit_cards=[card(1, 1, 40)],
        account_beneficiaries=[payee(2, 1, name="JOSE"), payee(1, 1, name="José")],
    )
    balance_columns = ("total_balance", "corrected_balance")
    assert values(standard.customer_total_balance(spark, bank), *balance_columns) == [
        (120 * 3 + 4000 * 2, 4120)
    ]
    assert values(views.customer_account_overview(spark, bank), *balance_columns) == [
        (220, 120)
    ]
    holdings_df = standard.beneficiary_deposit_holdings(spark, bank)
    assert values(holdings_df, *holdings_df.columns[3:]) == [("José", 8000, 4000)]
    assert values(
        metrics.debt_to_liquidity(spark, bank), "debt_to_liquidity", "corrected_ratio"
    ) == [(0.666667, 0.333333)]
    assert standard.deposits_with_accounts(spark, bank).count() == 6
    assert (
        standard.deposits_with_accounts(spark, bank, active_deposits_only=True).count()
        == 4
    )


def test_high_debt_threshold_applies_per_card(spark, bank_of):
    balances = ["5000.00", "5000.01", None, "4000"]
    bank = bank_of(
        customers=[customer(1)],
        credit_cards=[card(n, 1, amount) for n, amount in enumerate(balances)],
    )
    assert values(
        standard.high_card_debt(spark, bank), "total_debt", "number_of_accounts"
    ) == [(money("5000.01"), 1)]


def test_apr_return_rounds_rate_to_whole_percent(spark, bank_of):
    bank = bank_of(
        fixed_deposits=[
            deposit(1, 1, 1000, "4.49"),
            deposit(2, 1, 1000, "4.50"),
            deposit(3, 1, status="Closed"),
        ]
    )
    actual = values(
        metrics.deposit_annual_return(spark, bank).drop("customer_id"),
        "apr_return",
        "corrected_return",
    )
    assert actual == [(40.0, 44.9), (50.0, 45.0), (None, None)]


def test_account_suggestion_changes_on_birthday(spark, bank_of):
    birth_dates = [
        date(year, 4, day) for year in (2007, 1999, 1965) for day in (16, 15)
    ] + [None, date(2004, 2, 29)]
    bank = bank_of(
        customers=[
            customer(n, cust_birth_date=birth_date)
            for n, birth_date in enumerate(birth_dates)
        ]
    )

    def get_products(as_of):
        return [
            name.split()[0]
            for name in values(
                metrics.account_suggestion(spark, bank, as_of), "suggested_account"
            )
        ]

    assert get_products(date(2025, 4, 15))[:7] == [
        "Youth",
        "Student",
        "Student",
        "Standard",
        "Standard",
        "Senior",
        "Senior",
    ]
    assert [get_products(date(2022, 2, 28))[7], get_products(date(2022, 3, 1))[7]] == [
        "Youth",
        "Student",
    ]
    known_age_products = values(
        metrics.account_suggestion(spark, bank, known_ages_only=True),
        "suggested_account",
    )
    assert [product is None for product in known_age_products] == [
        birth_date is None for birth_date in birth_dates
    ]


def test_card_utilization_edge_cases(spark, bank_of):
    cases = {
        (None, 0): "0.00%",
        (None, 5): None,
        (5, None): None,
        ("999.99", 100): "999.99%",
        ("9999.95", 1000): None,
        ("-0.01", 9000): "0.00%",
        ("-0.01", 200): "-0.01%",
    }
    bank = bank_of(credit_cards=[card(n, 1, *case) for n, case in enumerate(cases)])
    assert values(
        metrics.card_utilization(spark, bank), "utilization_percentage"
    ) == list(cases.values())


def test_loan_score_is_rounded_before_threshold_check(spark, bank_of):
    bank = bank_of(
        customers=[customer(n, credit_score=850) for n in (1, 2, 3, 4)],
        accounts=[
            account(1, 1, "1999.00"),
            account(2, 2, "1998.99"),
            account(3, 3, None),
        ],
        loan_applications=[
            application(n, *case)
            for n, case in enumerate([(1, 10000), (2, 10000), (3, 0), (3, 5), (4, 0)])
        ],
    )
    actual = [
        (score if score is None else float(score), decision)
        for score, decision in values(review_loans(spark, bank), "la_score", "decision")
    ]
    assert actual == [
        (0.6, "Accepted"),
        (0.5999, "Declined"),
        (0, "Declined"),
        (None, "Declined"),
        (None, "Declined"),
    ]


def test_previews_apply_filters(spark, bank_of):
    bank = bank_of(
        branches=[branch("B1", 10000, 20000)],
        cash_transactions=[
            event(1, "Deposit", 5),
            event(1, "Deposit", 6, channel="In-Store"),
        ],
        fixed_deposits=[deposit(1, 7), deposit(2, 7)],
    )
    assert values(
        previews.cash_activity_with_holdings(spark, bank, "ATM"), "amount", "vault_id"
    ) == [(5, 10), (5, 11)]
    assert values(
        previews.deposit_lookup(
            spark, bank, spark.range(2, 9).toDF("fixeddeposits_id")
        ),
        "fixeddeposits_id",
    ) == [2]


def test_sql_functions_on_known_and_unknown_ids(spark, bank_of):
    bank = bank_of(
        customers=[customer(1)],
        fixed_deposits=[deposit(4, 1, 200, "5.99"), deposit(5, 1, status="Closed")],
    )
    register_sql(spark, bank)
    result_df = register_sql(
        spark,
        bank,
        """SELECT debt_to_liquidity(1, 3), debt_to_liquidity(1, 0), card_utilization(1, 8), deposit_annual_return(4),
                  deposit_annual_return(5), deposit_annual_return(6), active_deposit_total(1), active_deposit_total(2),
                  left(account_suggestion(1), 8), left(account_suggestion(2), 6)""",
    )
    assert tuple(result_df.first()) == (
        0.333333,
        None,
        money("12.5"),
        12.0,
        None,
        None,
        200,
        0,
        "Standard",
        "Senior",
    )
