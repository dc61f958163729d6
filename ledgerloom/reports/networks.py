"""Graph reports on customers linked by shared identifiers or payees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, count, posexplode

from ledgerloom.functions.money import coalesce_zero, total
from ledgerloom.functions.text import is_code, match_key
from ledgerloom.operators.graph import components, nearest_sources
from ledgerloom.operators.joins import lookup_join, with_shuffle_hint
from ledgerloom.reports import holdings
from ledgerloom.sources.bank import Bank, Source, open_bank


def _aggregate_by_component(
    customers: DataFrame, edges: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return each customer with aggregates over their connected component. Isolated customers are singletons."""
    labels = components(edges).withColumnRenamed("member", "cust_id")
    members = customers.join(labels, "cust_id", "left").withColumn(
        "component", coalesce("component", "cust_id")
    )
    component_stats = members.groupBy("component").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(members, component_stats, "component", "inner").select(
        "cust_id", *aggregates
    )


def _known_accounts(bank: Bank) -> DataFrame:
    accounts = bank["accounts"].selectExpr(
        "account_id", "customer_id AS member", "status"
    )
    return accounts.join(
        with_shuffle_hint(bank["customers"]),
        col("member") == col("cust_id"),
        "left_semi",
    )


def _payee_links(bank: Bank) -> DataFrame:
    payees = bank["account_beneficiaries"].selectExpr(
        "account_id", "trim(beneficiary_account_number) AS token"
    )
    return (
        payees.filter("token <> ''")
        .join(with_shuffle_hint(_known_accounts(bank)), "account_id")
        .select("member", "token")
    )


def duplicate_customer_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster likely duplicate customers that share an email, phone or SSN, directly or transitively."""
    customers = open_bank(spark, source)["customers"]
    identifiers = posexplode(
        array(match_key("cust_email"), match_key("cust_phone"), F.hex("cust_ssn"))
    )
    edges = (
        customers.select(
            col("cust_id").alias("member"), identifiers.alias("kind", "value")
        )
        .filter("value <> ''")
        .select("member", concat("kind", "value").alias("token"))
    )
    return _aggregate_by_component(
        customers.select("cust_id"),
        edges,
        cluster_id=F.min("cust_id"),
        cluster_size=count("*"),
    )


def shared_payee_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers transitively linked by shared payees and compute each group's total balance."""
    bank = open_bank(spark, source)
    return _aggregate_by_component(
        bank["customers"]
        .select("cust_id")
        .join(holdings.account_totals(bank), "cust_id", "left"),
        _payee_links(bank),
        group_id=F.min("cust_id"),
        group_size=count("*"),
        group_balance=coalesce_zero(total("account_total")),
    )


def frozen_account_proximity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each customer's distance, in shared-payee hops, to the nearest holder of a frozen account."""
    bank = open_bank(spark, source)
    frozen_holders = (
        _known_accounts(bank)
        .filter(is_code("status", "Account Frozen"))
        .select("member")
        .distinct()
    )
    return nearest_sources(_payee_links(bank), frozen_holders).toDF(
        "cust_id", "hops", "nearest_source"
    )
