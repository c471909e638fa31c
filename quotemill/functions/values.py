"""Value cleaning and the text form of the volume key."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """NaN becomes null, so that means skip it instead of turning NaN."""
    return F.nanvl(value, F.lit(None).cast("double"))


def volume_text(volume: Column) -> Column:
    """Integer text of a ``bigint`` volume (``71908577``, never ``7.1908577E7`` or ``100.0``)."""
    return volume.cast("bigint").cast("string")


CANONICAL_INTEGER = r"^-?(0|[1-9][0-9]*)$"
"""Canonical integer text: an optional minus sign and digits without leading zeros."""

WHOLE_NUMBER = r"^[+-]?([0-9]+)(\.0*)?$"
"""Text that denotes a whole number, such as ``123``, ``0123`` or ``123.0``."""


WITH_EXPONENT = r"^[+-]?[0-9]+(\.[0-9]*)?[eE][+-]?[0-9]+$"
"""A number with an exponent, such as ``7.1908577E7``."""


def canonical_volume_text(volume: Column) -> Column:
    """The canonical integer text a volume key denotes, or null when it is not a whole number.

    ``'123.0'``, ``'0123'`` and ``'1.23E2'`` give ``'123'``; ``'12.5'`` and ``'abc'`` give null.
    """
    # Doubles are written with an exponent from ten million on.
    exact = F.when(volume.rlike(WITH_EXPONENT), volume.try_cast("decimal(38,10)").cast("string"))
    volume = F.coalesce(exact, volume)
    sign = F.when(F.substring(volume, 1, 1) == "-", F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_extract(volume, WHOLE_NUMBER, 1)
    trimmed = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    text = F.when(trimmed == "0", F.lit("0")).otherwise(F.concat(sign, trimmed))
    return F.when(volume.rlike(WHOLE_NUMBER), text)
