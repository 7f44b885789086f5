"""Helpers for word tokenization, tag lists and wildcard matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    contains,
    exists,
    forall,
    like,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
)

# A sequence of Unicode letters and digits.
WORD = r"[\p{L}\p{N}]+"

# Delimiters for tag lists and date lists in request parameters.
TERM_SEPARATOR = ";"
DATE_SEPARATOR = ","


def words(text: Column) -> Column:
    """Extract the sorted, distinct, lowercased words, without accent folding or stemming."""
    tokens = regexp_extract_all(text, lit(WORD), 0)
    # Lowercase after tokenizing, because it can expand a letter into a letter and a combining mark.
    return split_distinct_words(array_join(tokens, " "))


def split_distinct_words(text: Column) -> Column:
    """Split the text on spaces into sorted, distinct, lowercased tokens."""
    return sort_array(array_distinct(array_remove(split(lower(text), " "), "")))


def split_terms(text: Column) -> Column:
    """Split a tag list into sorted, distinct names, so that equivalent lists compare equal."""
    return sort_array(array_distinct(split(text, TERM_SEPARATOR)))


def join_terms(terms: Column) -> Column:
    """Join tag names into the delimited format used in requests."""
    return array_join(terms, TERM_SEPARATOR)


def join_dates(dates: Column) -> Column:
    """Join dates into the delimited format used in requests, skipping nulls."""
    return array_join(dates.cast("array<string>"), DATE_SEPARATOR)


def contains_all_terms(terms: Column, *texts: Column) -> Column:
    """Check whether every lowercase term is a substring of at least one text, ignoring case."""
    lower_texts = array_compact(array(*map(lower, texts)))
    return forall(
        terms, lambda term: exists(lower_texts, lambda text: contains(text, term))
    )


def matches_wildcard(text: Column, pattern: Column) -> Column:
    """Check whether the entire text matches, ignoring case. ``*`` is the only wildcard."""
    escaped = regexp_replace(lower(pattern), r"([\\%_])", r"\\$1")
    return like(lower(text), regexp_replace(escaped, r"\*+", "%"))
