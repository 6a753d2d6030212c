"""Presence tests, with the rule that null and the empty string are absent
while white space and any other text are present."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def present_text(c: Column) -> Column:
    """True when the string is non-null and not empty; never null."""
    return F.coalesce(c != F.lit(""), F.lit(False))


def clean_lower(c: Column) -> Column:
    """Trimmed, lower-cased text; null stays null."""
    return F.lower(F.trim(c))


def clean_upper(c: Column) -> Column:
    return F.upper(F.trim(c))


def usable(c: Column) -> Column:
    """A double that is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: Column) -> Column:
    return F.when(usable(c), c)
