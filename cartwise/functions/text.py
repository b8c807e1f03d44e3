"""Text cleaning expressions shared by loading jobs and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from commodity labels: space, tab, CR, LF, vertical tab, form feed.
LABEL_WHITESPACE = r"[ \t\r\n\x0B\f]"
# Characters stripped from raw field values: space and tab.
FIELD_BLANKS = r"[ \t]"
# Characters stripped from dimension feed values: space, tab, CR, LF.
FEED_WHITESPACE = r"[ \t\r\n]"

# Texts that mean "no value" in uploaded files and feeds (compared exactly).
NULL_TOKENS = ["", "NA", "N/A", "null", "NULL"]


def strip_chars(col: Column | str, char_class: str) -> Column:
    """Remove leading and trailing characters of ``char_class`` (a regex class)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{char_class}+|{char_class}+$", "")


def trim_label(col: Column | str) -> Column:
    """Commodity label without surrounding whitespace; inner spaces and case kept."""
    return strip_chars(col, LABEL_WHITESPACE)


def null_if_token(col: Column) -> Column:
    """Null for the texts that mean no value, else the text unchanged."""
    return F.when(col.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def clean_field(col: Column | str, char_class: str = FIELD_BLANKS) -> Column:
    """Trim a raw value, then map null tokens to null."""
    return null_if_token(strip_chars(col, char_class))


def normalize_header(col: Column | str) -> Column:
    """Stored column name for a raw header: trimmed, spaces to '_', lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), " ", "_"))


def normalize_header_text(name: str) -> str:
    """Python twin of :func:`normalize_header` for headers read inside tasks."""
    return name.strip(" \t\n\x0b\f\r").replace(" ", "_").lower()


def digits_key(col: Column, max_digits: int = 18) -> Column:
    """A bigint key from text that is 1..max_digits ASCII digits after trimming
    spaces and tabs; null for anything else."""
    trimmed = strip_chars(col, FIELD_BLANKS)
    return F.when(
        trimmed.rlike(f"^[0-9]{{1,{max_digits}}}$"), trimmed.cast("long")
    )


def unordered_pair(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    """The lesser and greater of two labels by code point: an order-free pair key."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    return F.least(ca, cb), F.greatest(ca, cb)
