"""Parse a request's ``new_values`` payload, a JSON object of string values, into typed columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.rules import (
    violation_conditions,
    violates_any_rule,
    canonicalize_code_columns,
)
from ledgerloom.schema import Field

# Accepted format for each type. A cast alone would also accept exponents, padding and partial dates.
_INTEGER = "-?[0-9]+"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FORMATS = {
    "smallint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "decimal": _INTEGER + "([.][0-9]{1,2})?",
    "date": _DATE,
    "timestamp": _DATE + "[T ].+",
}

# from_json stops after the first value. Wrapping the payload in an array makes trailing text a parse error.
_OBJECTS = "from_json(concat('[', new_values, ',{}]'), 'array<map<string,string>>', map('allowSingleQuotes', 'false'))"

# An object containing only strings and nulls matches _BARE_OBJECT once its string literals are stripped.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_BARE_OBJECT = r"\A\s*\{(?:[\s:,]|null)*+\}\s*\z"

_UNFIT_VALUES = "array<struct<column_name: string, raw_value: string, reason: string>>"


def _matches_type_format(text: str, field: Field) -> str | None:
    pattern = _FORMATS.get(field.type.split("(")[0])
    return pattern and rf"{text} RLIKE r'\A{pattern}\z'"


def _is_number(field: Field) -> bool:
    return field.type.endswith("int") or field.type.startswith("decimal")


def parse_field(text: str, field: Field) -> str:
    """Build SQL that casts ``text`` to the field's type. Invalid values become null."""
    value = f"try_cast({text} AS {field.type})"
    well_formed = _matches_type_format(text, field)
    return f"CASE WHEN {well_formed} THEN {value} END" if well_formed else value


def _parse_error_reason(text: str, field: Field) -> str:
    """Build SQL for the reason ``text`` is invalid, or null. The field's column must hold the parsed value."""
    rules = violation_conditions(field)
    reasons = {
        "overflow": _is_number(field)
        and f"{field.name} IS NULL AND {_matches_type_format(text, field)}",
        "malformed": f"{field.name} IS NULL AND {text} IS NOT NULL",
        "too_long": rules.get("too_long"),
        "unknown_code": rules.get("enum"),
    }
    return (
        "CASE "
        + " ".join(
            f"WHEN {cond} THEN '{reason}'" for reason, cond in reasons.items() if cond
        )
        + " END"
    )


def cast_error_reason(field: Field) -> str:
    """Build SQL for the reason the field's column, of any type, fails to cast to its declared type, or null."""
    is_number = (
        f"try_cast(string({field.name}) AS double) IS NOT NULL"
        if _is_number(field)
        else "false"
    )
    cast_fails = (
        f"{field.name} IS NOT NULL AND try_cast({field.name} AS {field.type}) IS NULL"
    )
    return f"CASE WHEN {cast_fails} THEN if({is_number}, 'overflow', 'malformed') END"


def unfit_values(checks: Iterable[tuple[str, str, str]]) -> str:
    """Build SQL for an array of ``(column_name, raw_value, reason)`` structs, one per failed check."""
    entries = ", ".join(
        f"named_struct('name', '{name}', 'raw', {raw}, 'reason', {reason})"
        for name, raw, reason in checks
    )
    return f"filter(CAST(array({entries}) AS {_UNFIT_VALUES}), entry -> entry.reason IS NOT NULL)"


def _with_payload(requests: DataFrame, is_sound: str = "true") -> DataFrame:
    """Replace ``new_values`` with a ``payload`` map, null unless it is one JSON object satisfying ``is_sound``."""
    # The generator blocks predicate pushdown, which would reparse the JSON for every value a filter references.
    payload = f"explode(array(CASE WHEN size(objects) = 2 AND {is_sound} THEN objects[0] END)) AS payload"
    passthrough_columns = [name for name in requests.columns if name != "new_values"]
    return requests.selectExpr("*", f"{_OBJECTS} AS objects").selectExpr(
        *passthrough_columns, payload
    )


def parse_payload(requests: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a typed column per field, ``given`` (the fields present) and ``unfit_values`` (validation errors).

    Defaults are not applied. A payload that is not a JSON object of strings and nulls produces a single
    ``no_object`` error with a null column name and raw value.
    """
    raw_values = {field: f"payload['{field.name}']" for field in fields}
    names = ", ".join(f"'{field.name}'" for field in fields)
    errors = unfit_values(
        (field.name, text, _parse_error_reason(text, field))
        for field, text in raw_values.items()
    )
    no_object_error = f"CAST(array(struct(NULL, NULL, 'no_object')) AS {_UNFIT_VALUES})"
    return (
        _with_payload(
            requests,
            f"regexp_replace(new_values, r'{_JSON_STRING}', '') RLIKE r'{_BARE_OBJECT}'",
        )
        .selectExpr(
            "*",
            *(
                f"{parse_field(text, field)} AS {field.name}"
                for field, text in raw_values.items()
            ),
        )
        .selectExpr(
            "*",
            f"filter(array({names}), name -> map_contains_key(payload, name)) AS given",
            f"if(payload IS NULL, {no_object_error}, {errors}) AS unfit_values",
        )
        .drop("payload")
        .withColumns(canonicalize_code_columns(fields))
    )


def _read(requests: DataFrame, fields: Sequence[Field], inserting: bool) -> DataFrame:
    exprs, violations = [], ["payload IS NULL"]
    for field in fields:
        name = field.name
        has_key = f"map_contains_key(payload, '{name}')"
        text = f"payload['{name}']"
        if inserting and field.default is not None:
            text = f"if({has_key}, {text}, '{field.default}')"
        exprs += [
            f"{parse_field(text, field)} AS {name}",
            *([] if inserting else [f"{has_key} AS sets_{name}"]),
        ]
        violation = (
            f"({text} IS NOT NULL AND {name} IS NULL OR {violates_any_rule(field)})"
        )
        violations.append(violation if inserting else f"{has_key} AND {violation}")
    return (
        _with_payload(requests)
        .selectExpr("*", *exprs)
        .selectExpr("*", f"NOT ({' OR '.join(violations)}) AS valid")
        .drop("payload")
        .withColumns(canonicalize_code_columns(fields))
    )


def parse_inserts(requests: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a typed column per field and a ``valid`` flag. Defaults apply to omitted fields, not explicit nulls."""
    return _read(requests, fields, inserting=True)


def parse_updates(requests: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add ``<field>`` and ``sets_<field>`` per field, and a ``valid`` flag. Omitted fields are not validated."""
    return _read(requests, fields, inserting=False)
