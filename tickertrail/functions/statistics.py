"""Aggregates that return null for a constant series, avoiding errors and floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, try_divide, var_pop, when


def varies(value: Column | str) -> Column:
    """Return whether a group's values differ. Rounding can make a constant's variance nonzero."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either column is constant."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(varies(x) & varies(y), try_divide(covar_pop(x, y), stddev_product))


def slope(x: Column | str, y: Column | str) -> Column:
    """Return the least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    return when(varies(x), try_divide(covar_pop(x, y), var_pop(x)))
