"""Numeric expressions that return null instead of raising under ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def flag(c: Column) -> Column:
    """Boolean as 1.0 / 0.0, null as 0."""
    return F.coalesce(c.cast("double"), F.lit(0.0))
