"""Compute a card's balance, limit and status after each partial update, applying automatic blocks.

An update blocks the card if it leaves the balance above the limit while the card is *live*, that is,
its status is neither null nor Blocked. The live state depends on earlier blocks, but no sequential
scan is needed, because an update can only affect it in one of three ways:

* reset it to a known value, if the update sets a status or ends above the limit;
* toggle it, if the update does both with a live status: a live card is blocked, any other is reactivated;
* leave it unchanged.

The live state is therefore the value of the last reset, inverted once for each subsequent toggle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from ledgerloom.operators.timeline import Timeline

CARD_VALUES = ("outstanding_balance", "credit_limit", "status")


def is_live(status: Column) -> Column:
    """Return whether ``status`` is neither null nor Blocked. Expects the canonical spelling."""
    return coalesce(status != "Blocked", lit(False))


def block_reason(balance: str, limit: str) -> Column:
    return expr(
        f"concat('Outstanding Balance (', {balance}, ') exceeded Credit Limit (', {limit}, ')')"
    )


def _add_old_and_new_values(updates: Timeline, *columns: str) -> Timeline:
    """Add ``old_<name>`` and ``new_<name>``. The struct distinguishes an explicit null from an unchanged value."""
    assignments = {
        f"set_{name}": expr(f"if(sets_{name}, struct({name}), NULL)")
        for name in columns
    }
    old_values = {
        f"old_{name}": expr(
            f"if(set_{name} IS NULL, opening.{name}, set_{name}.{name})"
        )
        for name in columns
    }
    new_values = {
        f"new_{name}": expr(f"if(sets_{name}, {name}, old_{name})") for name in columns
    }
    return (
        updates.running(previous=assignments)
        .with_columns(**old_values)
        .with_columns(**new_values)
    )


def card_states(updates: Timeline) -> Timeline:
    """Add ``blocked``, plus ``old_<value>`` and ``new_<value>`` for each of ``CARD_VALUES``.

    Input rows must have ``<value>``, ``sets_<value>`` and an ``opening`` struct with the card's values
    before the first update.
    """
    sets_live = col("sets_status") & is_live(col("status"))
    over_limit = expr("coalesce(new_outstanding_balance > new_credit_limit, false)")
    is_toggle = over_limit & sets_live
    is_reset = (over_limit | col("sets_status")) & ~is_toggle

    # Track the live state modulo 2: store each reset minus the running toggle count, which is added back later.
    updates = _add_old_and_new_values(
        updates, "outstanding_balance", "credit_limit"
    ).running(sums={"flips": is_toggle.cast("int")})
    updates = updates.running(
        previous={"fixed": when(is_reset, sets_live.cast("int") - col("flips"))}
    )
    last_reset = coalesce("fixed", is_live(col("opening.status")).cast("int"))
    was_live = (last_reset + col("flips") - is_toggle.cast("int")) % 2 == 1

    updates = updates.with_columns(blocked=over_limit & was_live).with_columns(
        sets_status=expr("sets_status OR blocked"),
        status=expr("if(blocked, 'Blocked', status)"),
    )
    return _add_old_and_new_values(updates, "status")
