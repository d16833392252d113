"""Cleaning helpers for manually entered text: null placeholders, units, lists and label variants."""

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    translate,
    trim,
    upper,
    when,
)

from tallyworks.functions.columns import ColumnOrName, as_column, decode, first_match

# Lowercase strings that represent a missing value.
PLACEHOLDERS = ("", "null", "nan")

_TRIMMED_ENTRY = "[^, ](?:[^,]*[^, ])?"


def has_text(text: ColumnOrName) -> Column:
    """Check whether a string is non-null and non-empty after trimming spaces."""
    return as_column(text).isNotNull() & (trim(text) != "")


def has_value(
    text: ColumnOrName, placeholders: Collection[str] = PLACEHOLDERS
) -> Column:
    """Check whether a string is neither null nor a placeholder, ignoring case and surrounding spaces."""
    return as_column(text).isNotNull() & ~lower(trim(text)).isin(*placeholders)


def value_or_null(text: ColumnOrName) -> Column:
    """Trim a string and convert placeholders to null."""
    return when(has_value(text), trim(text))


def first_number(text: ColumnOrName) -> Column:
    """Extract the first unsigned number from a string such as '7.2km' or 'about 18 mins', or null if absent."""
    number_text = regexp_extract(text, r"[0-9]+(?:\.[0-9]+)?", 0)
    return when(number_text != "", number_text).cast("double")


def list_entries(text: ColumnOrName) -> Column:
    """Split a comma-separated string into trimmed, lowercase entries, keeping duplicates and dropping placeholders."""
    entries = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_TRIMMED_ENTRY), 0)
    return reduce(array_remove, filter(None, PLACEHOLDERS), entries)


def join_sorted_distinct(entries: ColumnOrName) -> Column:
    """Deduplicate an array, sort it in byte order and join it into a comma-separated string."""
    return array_join(sort_array(array_distinct(entries)), ", ")


def canonical_label(text: ColumnOrName, labels: Iterable[str]) -> Column:
    """Normalise a string to one of `labels`, ignoring case, dots and spaces. Return null if none matches."""
    labels_by_key = {
        label.replace(".", "").replace(" ", "").upper(): label for label in labels
    }
    matched_label = decode(upper(translate(text, ". ", "")), labels_by_key)
    return when(
        as_column(text).isin(*labels_by_key.values()), as_column(text)
    ).otherwise(matched_label)


def first_keyword(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Return the first of `keywords` that is a case-insensitive substring of the text, or null if none matches."""
    lowercase_text = lower(text)
    return first_match(
        (lowercase_text.contains(keyword.lower()), keyword) for keyword in keywords
    )
