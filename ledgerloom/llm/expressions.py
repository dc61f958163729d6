"""Array expression helpers for operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative sum or maximum of an array of non-negative integers, depending on ``combine``.

    Uses an O(n log n) Hillis-Steele prefix scan. Appending would copy the array each time and take O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(lit(2), step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    return let(
        values.cast("array<int>"),
        lambda array: aggregate(
            indices(ceil(log2(size(array))).cast("int")), array, scan_step
        ),
    )
