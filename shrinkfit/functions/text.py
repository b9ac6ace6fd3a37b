"""Strict parsing of numbers, fields, release years and genre lists out of text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept tabs, exponents and words such as NaN, so validate the format first.
_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_BRACKETED_YEAR = r"\A\([0-9]{4}\)\z"


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a bigint. Return null for anything else."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Like `parse_integer`, but allow a fractional part and return a double."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def split_fixed(text: Column, separator: str, n_fields: int) -> list[Column]:
    """Split text into exactly `n_fields` fields. The last keeps any extra separators; missing fields are empty."""
    fields = F.split(text, re.escape(separator), n_fields)
    return [F.coalesce(F.get(fields, index), F.lit("")) for index in range(n_fields)]


def release_year(title: Column) -> Column:
    """Parse the four characters before a title's last character as the year, as in `Nolhalor (2005)`.

    Parsing is positional, so a title without a year in parentheses gives null or a misleading number.
    Use `ends_in_bracketed_year` to detect such titles.
    """
    return parse_integer(F.substring(title, -5, 4)).cast("int")


def ends_in_bracketed_year(title: Column) -> Column:
    """Check whether the last six characters are four ASCII digits in parentheses. Never returns null."""
    return F.coalesce(F.substring(title, -6, 6).rlike(_BRACKETED_YEAR), F.lit(False))


def single_genres(genres: Column) -> Column:
    """Split a pipe-delimited genre list into an array of distinct, trimmed, non-empty names."""
    return F.array_distinct(
        F.array_remove(
            F.transform(F.split(genres, r"\|"), lambda name: F.trim(name)), ""
        )
    )
