"""Numeric expressions that return null for undefined results, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number in decimal or scientific notation, such as 12, -.5 or 1.5E9.
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number.cast("double")) < math.inf


def finite(number: Column) -> Column:
    """Cast a number to double, returning null if it is NaN or infinite."""
    return F.when(is_finite(number), number.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)


def number_in_text(text: Column) -> Column:
    """Parse a string as a double, or return null. Accepts padding, NaN and infinity.

    The regex runs first because a failed cast throws internally, which would happen on every row
    of a non-numeric column, and because the cast alone would parse ``12f`` as 12.
    """
    is_numeric = text.rlike(
        rf"\A\s*+(?:{NUMBER_PATTERN}|(?i:nan|[+-]?inf(?:inity)?))\s*+\z"
    )
    # Only NaN and infinity start with a letter, so most words can skip the regex.
    is_candidate = (text < "A") | (
        F.ascii(text).isin(*b"INin") & (F.octet_length(text) > 2)
    )
    return F.when(is_candidate & is_numeric, text.try_cast("double"))


def money_in_text(text: Column) -> Column:
    """Parse an amount such as ``$41,200`` or ``-$40``; return null for ``?``, ``NA``, etc."""
    cleaned = F.replace(F.replace(F.trim(text), F.lit("$")), F.lit(","))
    return F.when(
        cleaned.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z"), cleaned.try_cast("double")
    )
