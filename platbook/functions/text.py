"""Text cleaning and extraction. Whitespace always means Unicode whitespace, including the non-breaking space."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from platbook.schema import MISSING_MARKERS

_EXACT_MARKER = "|".join(map(re.escape, MISSING_MARKERS))
_SPACED_MARKER = _EXACT_MARKER.replace(re.escape(" "), r"\s++")


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Return whether the entire text matches the pattern, ignoring surrounding whitespace. Null input returns null."""
    return F.rlike(text, F.lit(rf"(?U)\A\s*+(?:{pattern})\s*+\z"))


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it fully matches the pattern, else null."""
    return F.nullif(
        F.regexp_extract(text, rf"(?U)\A\s*+({pattern})\s*+\z", 1), F.lit("")
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def has_value(text: Column | str) -> Column:
    """Return whether the text is not null, blank or a missing-value marker, regardless of the marker's spacing."""
    return F.isnotnull(text) & ~is_full_match(text, f"{_SPACED_MARKER}|")


def clean_text(text: Column | str) -> Column:
    """Normalize whitespace, returning null for blank text and missing-value markers."""
    return F.when(has_value(text), normalize_whitespace(text))


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and exact, unpadded missing-value markers with null, leaving other text unchanged."""
    return F.when(~text.rlike(rf"\A(?:{_EXACT_MARKER}|)\z"), text)


def after_label(text: Column | str, label: str) -> Column:
    """Extract the trimmed text after the label, up to its next occurrence, or null if the label is absent.

    Expects whitespace-normalized input.
    """
    return F.trim(F.get(F.split(text, re.escape(label), 3), 1))


def class_code(text: Column | str, label: str) -> Column:
    """Extract the code from a cell of the form ``<label> <code> - <name>``."""
    return after_label(F.substring_index(text, "-", 1), label)


def after_dollar(text: Column | str) -> Column:
    """Extract the text after the first dollar sign, ignoring any preceding label."""
    return after_label(text, "$")


def strip_dollar(text: Column | str) -> Column:
    """Strip only leading and trailing dollar signs, so a credit such as ``-$5.00`` is unchanged."""
    return F.btrim(text, F.lit("$"))


def drop_commas(text: Column | str) -> Column:
    """Remove thousands separators."""
    return F.replace(text, F.lit(","))
