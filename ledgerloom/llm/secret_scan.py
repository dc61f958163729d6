"""Detect credentials in text by regex pattern and by entropy. Runs entirely in the JVM, in a single scan."""

from __future__ import annotations

import operator
import re
import string
from collections.abc import Sequence
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from ledgerloom.llm.expressions import indices, let, running


class SecretPattern(NamedTuple):
    """A known secret format. The capture ``group`` must end the match and have at least ``shortest`` characters.

    With ``whole_match``, the span also covers the match before the group, such as the key in an assignment.
    """

    kind: str
    regex: str
    group: int = 0
    shortest: int = 1
    whole_match: bool = False


class CharacterClass(NamedTuple):
    """An ``alphabet`` and the window entropy, in ``bits`` per character, at which its strings count as secrets."""

    kind: str
    alphabet: str
    bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

# A candidate belongs to the first class that contains all of its characters. About 90% of random
# 20-character windows reach the threshold of their class, and longer strings have many windows.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.1),
    CharacterClass("entropy_base36", string.digits + string.ascii_uppercase, 3.6),
    CharacterClass(
        "entropy_base64", string.digits + string.ascii_letters + "+/_-", 3.8
    ),
)

# Candidates that match any of these are not secrets, regardless of their entropy.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[+/_-]|(?<![A-Za-z0-9])[A-Za-z]?[0-9]*+(?![A-Za-z]))++[0-9]{0,4}$",
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^sha(?:1|256|384|512)-",
    r"(?i)example|placeholder|changeme|xxxxxx|abcdefgh|01234567",
)


def scan_secrets(
    documents: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    window_size: int = 20,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array with the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Offsets are zero-based code point positions, and ends are exclusive. Secrets are sorted by start, then
    by the order of ``patterns``. Matches of a single pattern are leftmost and non-overlapping.

    Every run of at least ``window_size`` characters from ``classes`` is a candidate for the entropy check.
    High-entropy runs are reported in full, unless they overlap a pattern match or match the ``allow_list``.
    The default list covers identifiers and paths made of words, numbers, UUIDs, integrity digests and
    placeholders. The allow-list never suppresses a pattern match.

    Each input row produces one output row, including duplicates and rows with a null id. Null and empty texts
    have no secrets, long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    text = coalesce("text", lit(""))
    pattern_spans = [
        _find_match_spans(text, pattern, rank) for rank, pattern in enumerate(patterns)
    ]
    char_regex = (
        "["
        + re.escape(
            "".join(sorted({*"".join(char_class.alphabet for char_class in classes)}))
        )
        + "]"
    )
    candidates = _find_match_spans(
        text,
        SecretPattern("candidate", f"(?<!{char_regex}){char_regex}{{{window_size},}}"),
        len(patterns),
    )

    def classify_candidate(span: Column) -> Column:
        is_allowed = span["value"].rlike(
            "|".join(f"(?:{regex})" for regex in allow_list) or "(?!)"
        )
        return span.withField(
            "kind",
            when(
                ~is_allowed, _classify_by_entropy(span["value"], classes, window_size)
            ),
        )

    entropy_spans = F.filter(
        transform(candidates, classify_candidate), lambda span: span["kind"].isNotNull()
    )
    spans = let(
        sort_array(concat(*pattern_spans, entropy_spans)),
        lambda sorted_spans: _drop_overlapping_entropy_spans(
            sorted_spans, len(patterns)
        ),
    )
    secrets = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return documents.select("doc_id", secrets.alias("secrets"))


def _find_match_spans(text: Column, pattern: SecretPattern, rank: int) -> Column:
    """Return the spans matching ``pattern``. End offsets are cumulative sums of the match and gap lengths."""
    regex = lit(pattern.regex)

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            (end - length(match["match" if pattern.whole_match else "value"])).alias(
                "start"
            ),
            lit(rank).alias("rank"),
            end.alias("end"),
            lit(pattern.kind).alias("kind"),
            match["value"].alias("value"),
        )

    def locate_matches(full_matches: Column) -> Column:
        values = (
            regexp_extract_all(text, regex, pattern.group)
            if pattern.group
            else full_matches
        )
        matches = zip_with(
            full_matches,
            values,
            lambda match, value: struct(match.alias("match"), value.alias("value")),
        )
        offset_deltas = zip_with(
            full_matches,
            split(text, pattern.regex),
            lambda match, gap: length(gap) + length(match),
        )
        spans = zip_with(matches, running(offset_deltas, operator.add), build_span)
        valid_spans = F.filter(
            spans, lambda span: length(span["value"]) >= pattern.shortest
        )
        return when(size(full_matches) > 0, valid_spans).otherwise(array())

    return let(regexp_extract_all(text, regex, 0), locate_matches)


def _drop_overlapping_entropy_spans(spans: Column, entropy_rank: int) -> Column:
    """Drop entropy spans that overlap another span, which can only be a pattern match."""

    def should_keep(span: Column, index: Column, max_ends: Column) -> Column:
        overlaps = (get(max_ends, index - 1) > span["start"]) | (
            get(spans, index + 1)["start"] < span["end"]
        )
        return (span["rank"] < entropy_rank) | ~coalesce(overlaps, lit(False))

    return let(
        running(spans["end"], greatest),
        lambda max_ends: F.filter(
            spans, lambda span, index: should_keep(span, index, max_ends)
        ),
    )


def _classify_by_entropy(
    value: Column, classes: Sequence[CharacterClass], window_size: int
) -> Column:
    """Return the ``kind`` of the candidate's character class if it reaches that class's entropy threshold, else null."""
    result = lit(None).cast("string")
    for kind, alphabet, threshold in reversed(classes):
        detected_kind = when(
            max_window_entropy(value, alphabet, window_size) >= threshold, kind
        )
        result = when(translate(value, alphabet, "") == "", detected_kind).otherwise(
            result
        )
    return result


def max_window_entropy(value: Column, alphabet: str, window_size: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over sliding windows of ``window_size`` characters.

    A window's entropy is ``log2(window_size) - sum(c * log2(c)) / window_size`` over its character counts ``c``.
    Each slide changes two counts, so the sum is updated incrementally. Returns null if ``value`` is too short.
    """
    weights = [count * log2(max(count, 1)) for count in range(window_size + 1)]
    weight_deltas = lit(
        [next_weight - weight for weight, next_weight in zip(weights, weights[1:])]
    )
    initial_state = struct(
        array_repeat(lit(0), len(alphabet)).alias("counts"),
        lit(0.0).alias("total"),
        lit(None).cast("double").alias("least"),
    )

    def scan_windows(symbols: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            counts = state["counts"]
            incoming = symbols[index]
            outgoing = coalesce(get(symbols, index - window_size), lit(-1))
            outgoing_delta = when(
                outgoing >= 0, weight_deltas[counts[outgoing] - 1]
            ).otherwise(0.0)
            total = state["total"] + when(
                incoming != outgoing, weight_deltas[counts[incoming]] - outgoing_delta
            ).otherwise(0.0)
            new_counts = transform(
                counts,
                lambda count, symbol: count
                + (symbol == incoming).cast("int")
                - (symbol == outgoing).cast("int"),
            )
            min_total = least(state["least"], when(index >= window_size - 1, total))
            return struct(
                new_counts.alias("counts"),
                total.alias("total"),
                min_total.alias("least"),
            )

        return aggregate(
            indices(size(symbols)),
            initial_state,
            slide_window,
            lambda state: log2(window_size) - state["least"] / window_size,
        )

    return let(
        transform(split(value, ""), lambda char: instr(lit(alphabet), char) - 1),
        scan_windows,
    )
