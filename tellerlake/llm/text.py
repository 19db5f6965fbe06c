"""Column expressions for words and word spans.

A word is a run of non-separator characters. Separators are given as the body of a regex character
class. A span has a zero-based ``start`` word index and an exclusive ``stop`` index.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

from tellerlake.operators.frames import named_struct

WHITE_SPACE = r"\x20\x09-\x0D"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), func)[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Split text into an array of words. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(f"[^{separators}]+"), 0)


def normalise_whitespace(text: Column) -> Column:
    """Trim and collapse whitespace to single spaces, without splitting the text into words."""
    pattern = rf"[\x09-\x0D][{WHITE_SPACE}]*| [{WHITE_SPACE}]+"
    return trim(regexp_replace(coalesce(text, lit("")), pattern, " "))


def covered_spans(starts: Column, width: int) -> Column:
    """Merge the windows of ``width`` words at ``starts`` into sorted, disjoint spans."""

    def merge_windows(sorted_starts: Column) -> Column:
        def has_gap(earlier: Column, later: Column) -> Column:
            return coalesce(earlier + width < later, lit(True))

        first_starts = F.filter(
            sorted_starts, lambda start, i: has_gap(get(sorted_starts, i - 1), start)
        )
        last_starts = F.filter(
            sorted_starts, lambda start, i: has_gap(start, get(sorted_starts, i + 1))
        )
        return zip_with(
            first_starts,
            last_starts,
            lambda first, last: named_struct(start=first, stop=last + width),
        )

    return evaluate_once(sort_array(starts), merge_windows)


def count_span_words(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span.stop - span.start
    )


def remove_spans(text: Column, spans: Column, separators: str = WHITE_SPACE) -> Column:
    """Remove the words in ``spans``, along with their trailing separators."""

    def join_gaps(tokens: Column) -> Column:
        gaps = zip_with(
            array_prepend(spans.stop, 0),
            array_append(spans.start, size(tokens)),
            lambda start, stop: array_join(
                F.slice(tokens, start + 1, stop - start), ""
            ),
        )
        return array_join(gaps, "")

    prefix = regexp_extract(text, f"^[{separators}]*", 0)
    tokens = regexp_extract_all(text, lit(f"[^{separators}]+[{separators}]*"), 0)
    return when(
        size(spans) > 0, concat(prefix, evaluate_once(tokens, join_gaps))
    ).otherwise(text)
