from collections import Counter
from datetime import date, timedelta
from itertools import pairwise
from math import log, log1p
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, upper

from ledgerloom import Bank
from ledgerloom.models.anomalies import BANK_WEIGHT, unusual_cash_activity
from ledgerloom.models.credit import credit_score_model
from ledgerloom.models.forecast import FORECAST_FROM, FORECASTS, branch_cash_forecast
from ledgerloom.models.segments import CENTRES, TOTALS, customer_segments
from ledgerloom.models.tickets import (
    TicketRouter,
    feedback_rating_model,
    ticket_category_model,
)
from ledgerloom.schema import EXTRACTS
from tests.rows import (
    account,
    timestamp_at,
    branch,
    customer,
    event,
    read_extracts,
    ticket,
    values,
)

NEW_TICKET = "created_date IS NULL OR created_date >= '2025-03-20'"


def extracts_with_replaced_column(spark, folder, table, column, sql_expr):
    """Load a folder's extracts, replacing one column with a SQL expression."""
    tables = {name: Bank(spark, folder).extract(name) for name in EXTRACTS}
    return tables | {table: tables[table].withColumn(column, expr(sql_expr))}


def collect_labels_and_predictions(result):
    """Return the training labels, the held-out labels and the held-out predictions."""
    pdf = (
        result.toDF("id", "held_out", "label", "prediction")
        .dropna()
        .toArrow()
        .to_pandas()
    )
    return (
        pdf.label[~pdf.held_out],
        pdf.label[pdf.held_out],
        pdf.prediction[pdf.held_out],
    )


def error_ratio(result):
    train_labels, actual, predicted = collect_labels_and_predictions(result)
    assert len(actual) >= 100
    return np.linalg.norm(actual - predicted) / np.linalg.norm(
        actual - train_labels.mean()
    )


def collect_predictions(result):
    return values(result, result.columns[-1])


def test_ticket_category_model_halves_baseline_errors_without_label_leakage(
    spark, sample
):
    result = ticket_category_model(spark, sample)
    train_labels, actual, predicted = collect_labels_and_predictions(result)
    assert (
        len(actual) >= 100
        and 2 * (actual != predicted).sum() <= (actual != train_labels.mode()[0]).sum()
    )
    assert set(collect_predictions(result)) <= set(train_labels)
    relabelled = extracts_with_replaced_column(
        spark,
        sample,
        "service_tickets",
        "issue_category",
        f"if({NEW_TICKET}, 'x', issue_category)",
    )
    assert collect_predictions(
        ticket_category_model(spark, relabelled)
    ) == collect_predictions(result)


def test_feedback_rating_model_beats_mean_baseline_without_label_leakage(spark, sample):
    result = feedback_rating_model(spark, sample)
    assert error_ratio(result) <= 0.75 and all(
        1 <= rating <= 5 for rating in collect_predictions(result)
    )
    feedback_expr = f"named_struct('rating', if({NEW_TICKET}, 1, feedback.rating), 'comments', upper(feedback.comments))"
    relabelled_result = feedback_rating_model(
        spark,
        extracts_with_replaced_column(
            spark, sample, "service_tickets", "feedback", feedback_expr
        ),
    )
    assert collect_predictions(relabelled_result) == pytest.approx(
        collect_predictions(result)
    )


def test_credit_score_model_beats_mean_baseline_without_label_leakage(spark, sample):
    result = credit_score_model(spark, sample)
    assert error_ratio(result) <= 0.85 and all(
        300 <= score <= 850 for score in collect_predictions(result)
    )
    relabelled = extracts_with_replaced_column(
        spark,
        sample,
        "customers",
        "credit_score",
        "if(cust_id % 5 = 0, 300S, credit_score)",
    )
    assert collect_predictions(credit_score_model(spark, relabelled)) == pytest.approx(
        collect_predictions(result)
    )


def test_saved_model_predicts_without_retraining(spark, bank_of):
    texts = {"Fees": "the fee is wrong", "Cards": "my card is gone"}
    bank = bank_of(
        service_tickets=[
            ticket(n, issue_category=name, description=texts[name])
            for n, name in enumerate(texts)
        ]
    )
    ticket_category_model(spark, bank)
    assert bank.warehouse.notes["model_ticket_category"].keys() == {
        "path",
        "held_out_rows",
        "accuracy",
        "baseline_accuracy",
    }
    unlabelled = bank.extract("service_tickets").withColumns(
        {"issue_category": lit(""), "description": upper("description")}
    )
    reopened_bank = Bank(
        spark, {"service_tickets": unlabelled}, bank.warehouse.folder.path
    )
    assert collect_predictions(ticket_category_model(spark, reopened_bank)) == [
        "fees",
        "cards",
    ]
    assert collect_predictions(
        ticket_category_model(spark, reopened_bank, retrain=True)
    ) == [None, None]


def test_ticket_category_model_predicts_rare_and_common_categories(spark, bank_of):
    def make_topic_ticket(topic, ticket_id, **overrides):
        return ticket(
            ticket_id,
            issue_category=f"topic {topic}",
            description=f"help with word{topic} please",
            **overrides,
        )

    training = [
        make_topic_ticket(topic, n)
        for n, topic in enumerate([*range(500), *range(200), *[0] * 50])
    ]
    held_out = [
        make_topic_ticket(topic, 1000 + topic, created_date=None)
        for topic in range(500)
    ]
    result = ticket_category_model(spark, bank_of(service_tickets=training + held_out))
    assert collect_predictions(result.where("held_out")) == [
        f"topic {topic}" for topic in range(500)
    ]


def test_ticket_router_matches_exhaustive_naive_bayes(spark):
    def extract_terms(text):
        return {"", *text.split(), *map(" ".join, pairwise(text.split()))}

    def compute_cost(text, category):
        evidence = (
            9
            * counts[term, category]
            / category_totals[category]
            * counts.total()
            / term_totals[term]
            for term in extract_terms(text) & term_totals.keys() - {""}
        )
        return round(-log(counts["", category]) - sum(map(log1p, evidence)), 9)

    rng = Random(0)
    rows = [
        (
            n,
            f"c{rng.randrange(150)}",
            " ".join(rng.choices("abcde", k=rng.randrange(9))),
        )
        for n in range(700)
    ]
    counts = Counter(
        (term, label) for _, label, text in rows[:600] for term in extract_terms(text)
    )
    category_totals = Counter()
    term_totals = Counter()
    for (term, label), count in counts.items():
        category_totals[label] += count
        term_totals[term] += count
    tickets = spark.createDataFrame(rows, "ticket_id long, label string, text string")
    expected = [
        min((compute_cost(text, category), category) for category in category_totals)[1]
        for _, _, text in rows
    ]
    assert (
        collect_predictions(
            TicketRouter.fit(tickets.where("ticket_id < 600")).transform(tickets)
        )
        == expected
    )


def test_ticket_router_join_scales_linearly_when_tickets_and_categories_double(
    spark, monkeypatch
):
    pair_counts = []
    original_costs = TicketRouter._costs
    monkeypatch.setattr(
        TicketRouter,
        "_costs",
        lambda router, pairs: pair_counts.append(pairs.count())
        or original_costs(router, pairs),
    )
    for num_categories in (500, 1000):
        text_expr = f"'please help me with' || if(id % 10 = 0, '', ' word' || id % {num_categories}) AS text"
        tickets = spark.range(2 * num_categories).selectExpr(
            "id AS ticket_id", f"string(id % {num_categories}) AS label", text_expr
        )
        TicketRouter.fit(tickets).transform(tickets)
    assert len(pair_counts) == 2 and pair_counts[1] < 2.1 * pair_counts[0]


def test_models_predict_from_single_training_row_with_missing_features(spark, bank_of):
    bank = bank_of(
        customers=[customer(1, cust_birth_date=None), customer(2, credit_score=900)],
        service_tickets=[
            ticket(1, feedback={"rating": 4, "comments": ""}),
            ticket(
                2,
                created_date=None,
                description="?",
                feedback={"rating": 9, "comments": "new words"},
            ),
        ],
    )
    assert collect_predictions(ticket_category_model(spark, bank)) == ["fees", "fees"]
    assert collect_predictions(feedback_rating_model(spark, bank)) == [4, 4]
    assert collect_predictions(credit_score_model(spark, bank)) == [680, 680]


def test_segments_explain_most_of_the_variance(spark, sample):
    bank = Bank(spark, sample)
    pdf = customer_segments(spark, bank).toArrow().to_pandas()
    features = np.log1p(pdf[list(TOTALS)].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((features - features.groupby(pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.45 * (features**2).to_numpy().sum()
    assert values(bank[CENTRES], "segment", "customers") == [
        (n, (pdf.segment == n).sum()) for n in range(4)
    ]


@pytest.mark.parametrize(
    ("balances", "used"),
    [([0, 0, -5], 1), ([0, 7, 7], 2), ([0, 9000, 9000, 9001, 9002], 4)],
)
def test_segment_count_matches_distinct_feature_vectors(spark, bank_of, balances, used):
    bank = bank_of(
        customers=[customer(n) for n in range(len(balances))],
        accounts=[account(n, n, balance) for n, balance in enumerate(balances)],
    )
    segments = values(customer_segments(spark, bank), "segment")
    assert (
        len(set(segments))
        == len(
            {(max(balance, 0), segment) for balance, segment in zip(balances, segments)}
        )
        == used
    )
    assert set(segments) <= {0, 1, 2, 3}


def test_forecast_beats_seasonal_naive_baseline_without_future_leakage(spark, sample):
    bank = Bank(spark, sample)
    result = branch_cash_forecast(spark, bank)
    last_week_rows = branch_cash_forecast(
        spark, sample, FORECAST_FROM - timedelta(7), 7
    ).collect()
    last_week_actuals = {
        (row.branch_id, row.service_day.weekday()): row.actual_amount
        for row in last_week_rows
    }
    rows = result.collect()
    mse = np.mean(
        [(float(row.actual_amount) - row.forecast_amount) ** 2 for row in rows]
    )
    baseline_mse = np.mean(
        [
            float(
                row.actual_amount
                - last_week_actuals[row.branch_id, row.service_day.weekday()]
            )
            ** 2
            for row in rows
        ]
    )
    assert len(rows) == 14 * bank["branches"].count() and mse < 0.8 * baseline_mse
    assert bank.warehouse.notes[FORECASTS] == pytest.approx(
        {"rmse": mse**0.5, "baseline_rmse": baseline_mse**0.5}
    )
    inflated = extracts_with_replaced_column(
        spark,
        sample,
        "cash_transactions",
        "amount",
        "if(service_date >= '2025-04-01', 9000, amount)",
    )
    forecasts = (
        df.orderBy("branch_id", "service_day").toArrow()
        for df in (result, branch_cash_forecast(spark, inflated))
    )
    np.testing.assert_allclose(*(table["forecast_amount"] for table in forecasts))


def test_forecast_learns_weekly_seasonality_and_is_zero_without_history(spark, bank_of):
    weekdays = [day for day in range(28) if timestamp_at(1440 * day).weekday() < 5]
    bank = bank_of(
        branches=[branch("B1"), branch("B2")],
        cash_transactions=[
            event(day, "Withdrawal", 100, service_date=timestamp_at(1440 * day))
            for day in weekdays
        ],
    )
    result = branch_cash_forecast(spark, bank, start=date(2025, 3, 29), days=3).orderBy(
        "branch_id", "service_day"
    )
    assert [row.forecast_amount for row in result.collect()] == pytest.approx(
        [0, 0, 100, 0, 0, 0]
    )


def test_anomalies_are_scored_per_branch(spark, bank_of):
    def make_withdrawal(transaction_id, branch_id, amount, hour):
        return event(
            transaction_id,
            "Withdrawal",
            amount,
            branch_id=branch_id,
            service_date=timestamp_at(60 * hour + transaction_id % 60),
        )

    inliers = [make_withdrawal(n, "B1", 100, 12) for n in range(500)] + [
        make_withdrawal(n, "B2", 5000, 3) for n in range(500, 1000)
    ]
    outliers = [
        make_withdrawal(1001, "B1", 5000, 3),
        make_withdrawal(1002, "B1", -100, 12),
        make_withdrawal(1003, "B2", 5000, 20),
    ]
    edge_cases = [
        event(1004, None, None, service_date=None),
        make_withdrawal(1005, "B9", 1, 1),
    ]
    bank = bank_of(
        branches=[branch("B1"), branch("B2")],
        cash_transactions=inliers + 2 * outliers + edge_cases,
    )
    result = unusual_cash_activity(spark, bank, threshold=2)
    assert values(result, "review_rank") == [1, 2, 3]
    assert values(result, "score") == sorted(values(result, "score"), reverse=True)
    reasons = dict(values(result, "transaction_id", "main_reason"))
    assert reasons.keys() == {1001, 1002, 1003} and (reasons[1002], reasons[1003]) == (
        "amount",
        "hour",
    )


def test_hour_surprise_matches_reference_implementation(spark, crowded):
    tables = read_extracts(crowded)
    branch_ids = {row["branch_id"] for row in tables["branches"]}
    events = {
        (row["channel"], row["transaction_id"]): row
        for row in tables["cash_transactions"]
        if row["branch_id"] in branch_ids
    }
    event_hours = [
        (row["channel"], row["branch_id"], row["service_date"].hour)
        for row in events.values()
        if row["service_date"]
    ]

    def compute_hour_surprise(row):
        if row["service_date"] is None:
            return 0
        bank_hours = [
            hour for channel, _, hour in event_hours if channel == row["channel"]
        ]
        branch_hours = [
            hour
            for *group_key, hour in event_hours
            if group_key == [row["channel"], row["branch_id"]]
        ]
        weights = {
            hour: branch_hours.count(hour)
            + BANK_WEIGHT * bank_hours.count(hour) / len(bank_hours)
            for hour in branch_hours
        }
        tail_weight = sum(
            weight
            for weight in weights.values()
            if weight <= weights[row["service_date"].hour]
        )
        return -np.log10(tail_weight / sum(weights.values()))

    actual = {
        (row.channel, row.transaction_id): row.hour_surprise
        for row in unusual_cash_activity(spark, crowded, 0).collect()
    }
    assert actual == pytest.approx(
        {key: compute_hour_surprise(row) for key, row in events.items()}, abs=1e-4
    )


@pytest.mark.parametrize(
    "model",
    [
        ticket_category_model,
        feedback_rating_model,
        credit_score_model,
        customer_segments,
        branch_cash_forecast,
    ],
)
def test_edge_case_rows_get_non_null_predictions(spark, crowded, model):
    result = model(spark, crowded)
    assert result.count() == result.dropna(subset=result.columns[-1]).count() > 0


def test_outlier_timestamp_does_not_lower_forecast(spark, bank_of):
    daily_events = [
        event(day, "Withdrawal", 100, service_date=timestamp_at(day * 24 * 60))
        for day in range(31)
    ]
    outlier = event(
        99, "Withdrawal", 100, service_date=timestamp_at(0).replace(year=1970)
    )
    bank = bank_of(branches=[branch()], cash_transactions=[*daily_events, outlier])
    assert values(
        branch_cash_forecast(spark, bank), "forecast_amount"
    ) == pytest.approx([100] * 14, rel=0.01)
