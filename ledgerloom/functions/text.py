"""Column expressions for normalizing and comparing text."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    length,
    lit,
    octet_length,
    regexp_replace,
    translate,
    trim,
    try_element_at,
    when,
)

# Latin, Greek and Cyrillic letters, with their extended blocks.
_ALPHABETS = (range(0x00C0, 0x0530), range(0x1E00, 0x2000))


def normalize_code(text: Column | str) -> Column:
    """Trim and lowercase a code for comparison."""
    return F.lower(trim(text))


def is_code(text: Column | str, *codes: str) -> Column:
    return normalize_code(text).isin([code.lower() for code in codes])


def map_codes(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in a small static mapping, returning null if the key is missing."""
    literals = (item.replace("'", r"\'") for entry in mapping.items() for item in entry)
    return try_element_at(
        expr("map(" + ", ".join(f"'{literal}'" for literal in literals) + ")"), text
    )


def code(text: Column | str, codes: Iterable[str]) -> Column:
    """Return the canonical spelling of a code, or null if it is not in ``codes``."""
    return map_codes(
        normalize_code(text), {canonical.lower(): canonical for canonical in codes}
    )


def canonicalize_code(text: Column | str, codes: Iterable[str]) -> Column:
    """Return the canonical spelling of a code, or the original value if it is not in ``codes``."""
    return coalesce(code(text, codes), text)


def normalize_category(text: Column | str) -> Column:
    """Trim and lowercase a free-text label, returning null if it is blank."""
    # Avoid nullif, which prevents Spark from pruning nested columns in the same projection.
    return when(normalize_code(text) != "", normalize_code(text))


def full_name(first: str = "cust_first_name", last: str = "cust_last_name") -> Column:
    """Concatenate the first and last name, returning null if either is null."""
    return concat(first, lit(" "), last)


@cache
def _base_letters() -> tuple[str, str]:
    """Return the ``translate`` arguments that map accented and variant lowercase letters to base letters."""
    bases = {}
    for letter in (
        chr(code_point) for alphabet in _ALPHABETS for code_point in alphabet
    ):
        base, *marks = unicodedata.normalize("NFD", letter.casefold())
        if (
            letter.islower()
            and base != letter
            and all(map(unicodedata.combining, marks))
        ):
            bases[letter] = base
    return "".join(bases), "".join(bases.values())


def match_key(text: Column | str) -> Column:
    """Build a case- and accent-insensitive match key. Whitespace is significant.

    A collation would be equivalent, but Spark uses sort-based aggregation for collated strings,
    which is several times slower than hash aggregation on this key.
    """
    lower = F.lower(text)
    unaccented = regexp_replace(
        translate(lower, *_base_letters()), r"\p{InCombiningDiacriticalMarks}", ""
    )
    return when(octet_length(text) == length(text), lower).otherwise(unaccented)
