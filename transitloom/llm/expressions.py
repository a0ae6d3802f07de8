"""Column expression helpers for text and large arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    greatest,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    transform,
    when,
)

# Words are delimited by ASCII whitespace, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def count_matches(text: Column, pattern: str) -> Column:
    """Count non-overlapping regex matches."""
    return regexp_count(text, lit(pattern)).cast("bigint")


def share(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, or 0 if both are 0."""
    return numerator / greatest(denominator, lit(1))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Without this, an expression inside an array function is re-evaluated for every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative `combine` function.

    Uses log n passes, doubling the offset each time. Building the result by appending one element
    at a time would copy the array n times.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    def get_exponents(arr: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(arr), lit(1))).cast("int"))

    return let(values, lambda arr: aggregate(get_exponents(arr), arr, scan_step))


def to_java_pattern(pattern: str) -> str:
    """Adapt a regex to match Unicode whitespace, plus letters and numbers too new for the JVM."""
    code_points = np.r_[:0xD800, 0xE000:0x40000]
    characters = pa.array(map(chr, code_points.tolist()))
    for category, predicate in {
        r"\p{L}": pc.utf8_is_alpha,
        r"\p{N}": pc.utf8_is_numeric,
    }.items():
        members = code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        runs = np.split(members, np.flatnonzero(np.diff(members) > 1) + 1)
        char_ranges = "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs)
        # Only code points that Java considers unassigned are checked against the long range list.
        pattern = pattern.replace(category, rf"[{category}[\p{{Cn}}&&[{char_ranges}]]]")
    return f"(?U){pattern}"
