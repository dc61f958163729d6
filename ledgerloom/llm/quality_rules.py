"""Flag documents whose text statistics are outliers for their language and source. Uses no Python UDFs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerloom.llm.expressions import array_sum, indices, let
from ledgerloom.llm.robust import chi_square_quantile, add_robust_distances
from ledgerloom.llm.tables import WORD_PATTERN, Columns, stage_table
from ledgerloom.operators.joins import lookup_join

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# Counts whose per-word rates are used for outlier detection. Repeated text is measured in units of two windows.
COUNT_FEATURES = (
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_dup_lines",
    f"n_repeat_words / {2 * REPEAT_WINDOW}",
    "n_doubled_words",
)


def compute_text_statistics(
    documents: DataFrame, keep: Columns = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus counts over the full ``text``, with words split on whitespace.

    ``word_chars`` counts code points in words, ``n_symbols`` characters in ``#*$%&|<>`` and ``n_capitals``
    uppercase letters. ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier
    line. ``n_repeat_words`` counts words covered by any 8-gram that occurs more than once, and
    ``n_doubled_words`` words equal to the previous word. All counts are 0 for null or empty text.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    passthrough_columns = documents.select(*keep).columns
    tokenized = documents.select(
        *keep, coalesce(text, lit("")).alias("text")
    ).withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(words, _repeated_words),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_doubled_words": let(
            words,
            lambda tokens: size(
                F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
            ),
        ),
    }
    return tokenized.select(
        *passthrough_columns,
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def _repeated_words(words: Column) -> Column:
    """Count words covered by duplicate n-grams. The exact comparison only runs on texts with a duplicate hash."""
    starts = indices(size(words) - REPEAT_WINDOW + 1)
    hashes = transform(words, lambda word: xxhash64(word))
    for offset in (1, 2, 4):
        hashes = let(
            hashes,
            lambda prev_hashes: transform(
                prev_hashes, lambda h, i: xxhash64(h, get(prev_hashes, i + offset))
            ),
        )

    def build_ngram(ngram_hashes: Column, start: Column) -> Column:
        content = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(
            ngram_hashes[start].alias("hash"),
            content.alias("content"),
            start.alias("at"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["content"].isin(
                get(sorted_ngrams, i - 1)["content"],
                get(sorted_ngrams, i + 1)["content"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(dup_starts: Column) -> Column:
        return array_sum(
            transform(
                dup_starts,
                lambda start, i: least(
                    get(dup_starts, i + 1) - start, lit(REPEAT_WINDOW)
                ),
            )
        )

    def count_repeated_words(ngram_hashes: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(starts, lambda start: build_ngram(ngram_hashes, start))
        )
        exact_count = let(
            let(sorted_ngrams, find_duplicate_starts), count_covered_words
        )
        return when(
            size(array_distinct(ngram_hashes)) < size(ngram_hashes), exact_count
        ).otherwise(0)

    return let(hashes, count_repeated_words)


def apply_quality_rules(
    documents: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    count_features: Sequence[str] = COUNT_FEATURES,
    false_positive_rate: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, the ``compute_text_statistics`` counts, ``base_failed``, ``distance`` and ``kept`` per row.

    A text fails the base rules if it has fewer than 20 words, or if over 30% of them are in duplicate n-grams.
    Null and empty texts always fail. Failing texts have a null distance and are excluded from the estimates.
    For all others, the feature vector is the square roots of the ``count_features`` per word, which are roughly
    normally distributed. A text is kept unless its within-group distance from ``add_robust_distances`` exceeds
    the chi-square threshold for ``false_positive_rate``. Rates are noisier for short texts, so the distance is
    scaled down for texts shorter than the group's geometric mean word count.

    Null is a valid group key. The only document in a group has distance 0. Texts are never truncated.
    Duplicate rows and rows with a null id are all counted and returned. Other columns are ignored, and empty
    input returns no rows.
    """
    group_key = to_json(struct(*group_by)).alias("group")
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )
    stats = stage_table(
        compute_text_statistics(documents, ["doc_id", group_key])
    ).withColumn("base_failed", base_failed)

    def sqrt_rates(increment: int) -> Column:
        return array(
            *(
                sqrt((expr(feature) + increment) / col("n_words"))
                for feature in count_features
            )
        )

    # Counts are discrete, so a feature's resolution is half the change from one additional occurrence.
    resolution = zip_with(
        sqrt_rates(1),
        sqrt_rates(0),
        lambda incremented, current: (incremented - current) / 2,
    )
    points = stats.filter("NOT base_failed").withColumns(
        {"point": sqrt_rates(0), "resolution": resolution}
    )
    typical_lengths = points.groupBy("group").agg(
        exp(avg(log("n_words"))).alias("typical_words")
    )
    scored = lookup_join(
        add_robust_distances(points, len(count_features)),
        typical_lengths,
        "group",
        "inner",
    )
    scored = scored.select(
        *stats.columns,
        expr("distance * sqrt(least(n_words / typical_words, 1)) AS distance"),
    )
    is_inlier = coalesce(
        col("distance") ** 2
        <= chi_square_quantile(1 - false_positive_rate, len(count_features)),
        lit(False),
    )
    return (
        scored.unionByName(stats.filter("base_failed"), True)
        .withColumn("kept", is_inlier)
        .drop("group")
    )
