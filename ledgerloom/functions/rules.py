"""Field-level validation rules, expressed as conditions that are true on a violation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ledgerloom.functions.text import canonicalize_code
from ledgerloom.schema import Field


def violation_conditions(field: Field) -> dict[str, str]:
    """Return a SQL violation condition for each of the field's rules. Nulls violate only ``not_null``."""
    name, conditions = field.name, {}
    if not field.optional:
        conditions["not_null"] = f"{name} IS NULL"
    if field.length:
        conditions["too_long"] = f"length({name}) > {field.length}"
    if field.codes:
        allowed_codes = ", ".join(f"'{code.lower()}'" for code in field.codes)
        conditions["enum"] = f"lower(trim({name})) NOT IN ({allowed_codes})"
    if field.bounds:
        low, high = field.bounds
        conditions["check"] = (
            f"{name} < {low}"
            if high is None
            else f"({name} < {low} OR {name} > {high})"
        )
    return conditions


def violates_any_rule(field: Field) -> str:
    """Build a SQL condition that is true if any of the field's rules is violated. It is never null."""
    return f"coalesce({' OR '.join(violation_conditions(field).values()) or 'false'}, false)"


def broken_rules(fields: Iterable[Field]) -> Column:
    """Return the rules a row violates as an array of ``<rule>:<column>`` labels."""
    labels = (
        f"CASE WHEN {condition} THEN '{rule}:{field.name}' END"
        for field in fields
        for rule, condition in violation_conditions(field).items()
    )
    return expr(f"array_compact(array({', '.join(labels)}))")


def canonicalize_code_columns(fields: Iterable[Field]) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that converts each code column to its canonical spelling."""
    return {
        field.name: canonicalize_code(field.name, field.codes)
        for field in fields
        if field.codes
    }
