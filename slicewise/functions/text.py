"""Column expressions that read the feeds' dirty text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "missing" in the trip feed, compared after trimming white space and lower-casing.
MISSING_TOKENS = ("", "null")

_DIGITS = r"\A[0-9]+\z"


# White space removed around values: space, tab, line feed, carriage return, form feed and
# vertical tab.
WHITE_SPACE = " \t\n\r\f\x0b"


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def strip_spaces_and_tabs(c: Column) -> Column:
    return F.trim(c, F.lit(" \t"))


def is_missing_text(c: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True for NULL and for text that is a missing token once trimmed, case ignored."""
    return c.isNull() | F.lower(strip_white_space(c)).isin(*tokens)


def clean_text(c: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The trimmed text, or NULL where it spells a missing value."""
    return F.when(~is_missing_text(c, tokens), strip_white_space(c))


def id_from_text(c: Column) -> Column:
    """A bigint id typed as text: ASCII digits once spaces and tabs are stripped, else NULL.

    Leading zeros are allowed; signs, inner spaces and numbers beyond bigint give NULL.
    """
    stripped = strip_spaces_and_tabs(c)
    return F.when(stripped.rlike(_DIGITS), stripped.try_cast("bigint"))


# One id of a comma-separated list: ASCII digits between commas (or the ends), with optional
# spaces and tabs around them. Pieces with anything else in them never match.
_LIST_ID = r"(?:\A|,)[ \t]*([0-9]+)[ \t]*(?=,|\z)"


def id_list(c: Column) -> Column:
    """Parse a comma-separated id list into ``array<bigint>``.

    Pieces are stripped of spaces and tabs; pieces that are not ASCII digits fitting a bigint are
    dropped; order and repeats are kept. NULL and junk give an empty array, never NULL. One regex
    pass extracts the digit pieces and a plain array cast types them. Only a text holding a run
    of 19 or more digits can hold a piece beyond bigint (NULL after the cast); just those texts
    take the per-element pass that drops such pieces.
    """
    ids = F.regexp_extract_all(c, F.lit(_LIST_ID), 1).try_cast("array<bigint>")
    checked = F.when(~c.rlike("[0-9]{19}"), ids).otherwise(F.array_compact(ids))
    return F.coalesce(checked, F.array().cast("array<bigint>"))


def missing_spelling(c: Column) -> Column:
    """How a raw text value spells itself: 'null', 'empty', 'null_text' or 'value'."""
    stripped = F.lower(strip_spaces_and_tabs(c))
    return (F.when(c.isNull(), F.lit("null"))
            .when(stripped == "", F.lit("empty"))
            .when(stripped == "null", F.lit("null_text"))
            .otherwise(F.lit("value")))
