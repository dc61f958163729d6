from ledgerloom.jobs.cards import block_overlimit_cards, card_history
from ledgerloom.jobs.merges import MERGES, merge_customers, merge_duplicate_customers
from ledgerloom.policy import BUSINESS_TIME
from tests.rows import (
    account,
    application,
    card,
    customer,
    deposit,
    login,
    request,
    values,
)

HOLDINGS = (
    "accounts",
    "credit_cards",
    "fixed_deposits",
    "loan_applications",
    "online_banking_logins",
)


def test_merges_transitive_duplicates_and_reassigns_child_records(spark, bank_of):
    bank = bank_of(
        customers=[
            customer(
                1,
                cust_email="zoé@bank.test",
                cust_phone="",
                cust_address="",
                credit_score=None,
            ),
            customer(
                2,
                cust_email="ZOE@bank.test",
                cust_phone=None,
                cust_address=None,
                cust_ssn=b"same",
                credit_score=0,
            ),
            customer(3, cust_address=None, cust_ssn=b"same"),
            customer(4, cust_phone=""),
        ],
        accounts=[
            account(1, 1, 10),
            account(2, 3, 5),
            account(3, 3, None),
            account(4, None, 7),
        ],
        credit_cards=[
            card(1, 1, 9, 5),
            card(2, 2, 9, 5, status=" expired"),
            card(3, 3, 9, 5, status=None),
            card(4, 3, 5, 5),
        ],
        fixed_deposits=[deposit(1, 2, interest_schedule=[{"schedule_id": 8}])],
        loan_applications=[application(1, 3)],
        online_banking_logins=[login(1, 2, 0), login(1, 2, 0), login(2, 4, 0)],
    )
    for _ in range(2):
        merged_df = merge_duplicate_customers(spark, bank)
        assert values(merged_df, *merged_df.columns) == [
            (1, "zoé@bank.test", "phone-3", 0, "B1", 2, 3, 4, 1, 1, 1, 1, 15),
            (4, "c4@bank.test", "", 680, "B1", 0, 0, 0, 0, 0, 1, 0, 0),
        ]
    assert values(bank["customers"], "cust_address") == ["", "2 Row"]
    assert values(bank[MERGES], "cust_id", "survivor_id") == [(2, 1), (3, 1)]
    assert [values(bank[name], "customer_id") for name in HOLDINGS] == [
        [1, 1, 1, None],
        [1] * 4,
        [1],
        [1],
        [1, 4],
    ]
    assert values(bank["credit_cards"], "status") == [
        "Active",
        "Blocked",
        None,
        "Active",
    ]
    assert values(
        bank["blocked_card_audit"], "card_id", "customer_id", "old_status"
    ) == [(2, 1, "Expired")]
    assert values(bank["interest_schedule"], "schedule_id") == [8]


def test_later_merge_remaps_earlier_survivor_ids_and_preserves_card_history(
    spark, bank_of
):
    bank = bank_of(
        customers=[customer(1), customer(2), customer(3, cust_phone="phone-2")],
        credit_cards=[card(1, 3, 100)],
        change_requests=[
            request(1, "update_card", {"outstanding_balance": "40"}, card_id=1)
        ],
    )
    block_overlimit_cards(spark, bank)
    merge_duplicate_customers(spark, bank)
    with bank.change() as change_set:
        merge_customers(
            bank,
            change_set,
            spark.sql("SELECT 2L AS cust_id, 1L AS survivor_id"),
            BUSINESS_TIME,
        )
    assert values(bank[MERGES], "cust_id", "survivor_id") == [(2, 1), (3, 1)]
    assert values(bank["credit_cards"], "customer_id", "outstanding_balance") == [
        (1, 40)
    ]
    assert values(card_history(spark, bank), "version", "outstanding_balance") == [
        (0, 100),
        (1, 40),
    ]
