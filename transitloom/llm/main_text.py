"""Main content extraction from web pages, based on text density across lines.

With markup stripped, an article is a run of long lines, while boilerplate is short lines and gaps.
Line lengths are summed over a sliding window. The article starts where that sum first rises from
zero towards the page's peak (the surge), and ends where it last drops back to zero (the dive).
This is the only selection criterion: tags and attributes just weight the lengths (see `markup`).
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_prepend,
    array_remove,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from transitloom.execution import with_columns_computed_once
from transitloom.llm.expressions import let, null_to_empty
from transitloom.llm.markup import Line, extract_page_lines

WINDOW_LINES = 3
SURGE_RATIO = 0.5

# The threshold is at least one default-weight character, so boilerplate-only pages yield no text.
_MIN_SURGE = 1.0
_LINE_TYPE = pa.struct(
    [("text", pa.string()), ("length", pa.float64()), ("is_headline", pa.bool_())]
)


def extract_text_lines(html: Column | str) -> Column:
    """Strip markup and return the lines as structs of `text`, weighted `length`, `is_headline`."""

    @arrow_udf("array<struct<text: string, length: double, is_headline: boolean>>")
    def strip_markup(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_lines(page.as_py()) for page in pages], pa.list_(_LINE_TYPE)
        )

    return strip_markup(make_valid_utf8(null_to_empty(html)))


def _pad_gaps(lines: Column, window_size: int) -> Column:
    """Prepend a gap, then expand every gap to `window_size` empty lines."""
    gap = struct(*(lit(value).alias(name) for name, value in Line()._asdict().items()))

    def expand_gap(line: Column) -> Column:
        return array_repeat(line, when(line["text"] == "", window_size).otherwise(1))

    return flatten(transform(array_prepend(lines, gap), expand_gap))


def window_sums(lengths: Column, window_size: int) -> Column:
    """Return the total length of the `window_size` lines starting at each line."""

    def sum_windows(values: Column) -> Column:
        return transform(
            values,
            lambda _, i: sum(
                zeroifnull(get(values, i + n)) for n in range(window_size)
            ),
        )

    return let(lengths, sum_windows)


def find_content_bounds(
    sums: Column, surge_ratio: float, headlines: Column | None = None
) -> Column:
    """Return a struct of the first dense run's start (`surge`) and the last one's end (`dive`).

    A run is delimited by zero sums, and is dense if it reaches `surge_ratio` of the maximum sum.
    The run containing the last of the `headlines` before the end is also included, however short.
    Returns null if no run is dense.
    """
    indices = transform(sums, lambda _, i: i)
    zero_indices = F.filter(indices, lambda i: sums[i] == 0)

    def find_run_end(last: Column) -> Column:
        return coalesce(
            array_min(F.filter(zero_indices, lambda i: i > last)), size(sums)
        )

    def find_run_start(first: Column) -> Column:
        return coalesce(
            array_max(F.filter(zero_indices, lambda i: i < first)) + 1, lit(0)
        )

    def compute_bounds(dense_indices: Column) -> Column:
        def build_bounds(end: Column) -> Column:
            first = array_min(dense_indices)
            if headlines is not None:
                headline_indices = F.filter(indices, lambda i: headlines[i] & (i < end))
                first = least(first, array_max(headline_indices))
            return struct(let(first, find_run_start).alias("surge"), end.alias("dive"))

        return when(
            size(dense_indices) > 0,
            let(let(array_max(dense_indices), find_run_end), build_bounds),
        )

    threshold = greatest(surge_ratio * array_max(sums), lit(_MIN_SURGE))
    return let(
        let(threshold, lambda min_sum: F.filter(indices, lambda i: sums[i] >= min_sum)),
        compute_bounds,
    )


def extract_main_text(
    pages_df: DataFrame,
    window_size: int = WINDOW_LINES,
    surge_ratio: float = SURGE_RATIO,
) -> DataFrame:
    """Return each row's `page_id`, `url`, main `text` and length in code points `n_chars`.

    The text is all blocks within the content bounds, joined by blank lines. The threshold is
    relative to each page's own peak, so short and long pages are treated alike and duplicate rows
    get the same result. Null, empty and boilerplate-only pages yield an empty string. Malformed
    markup is parsed on a best-effort basis. No shuffle is required.
    """
    lines = col("lines")
    start = col("points.surge")
    end = col("points.dive")
    steps = [
        {"lines": extract_text_lines("html")},
        {"lines": _pad_gaps(lines, window_size)},
        {
            "sums": window_sums(lines["length"], window_size),
            "headlines": lines["is_headline"],
        },
        {"points": find_content_bounds(col("sums"), surge_ratio, col("headlines"))},
    ]
    df = pages_df.select("page_id", "url", "html")
    for step in steps:
        df = with_columns_computed_once(df, step)
    # The article's first line is the last line of the window at `start`.
    blocks = array_remove(
        F.slice(lines["text"], start + window_size, end - start - window_size + 1), ""
    )
    texts_df = df.select(
        "page_id", "url", null_to_empty(array_join(blocks, "\n\n")).alias("text")
    )
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))
