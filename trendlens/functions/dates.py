"""Strict date parsing for text date columns."""

from pyspark.sql import Column, functions as F

# Whole text is year-month-day: four-digit year, one- or two-digit month and day.
STRICT_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def strict_date(col) -> Column:
    """Parse year-month-day text into a date; anything else becomes null.

    ``2025-3-6`` parses. Slashed or two-digit-year dates, surrounding spaces,
    trailing times, impossible dates such as ``2025-02-30``, year ``0000``,
    empty text and null give null. Never raises, whatever the ANSI setting.
    A cast reads such text several times faster than a date pattern does.
    """
    c = F.col(col) if isinstance(col, str) else col
    shaped = c.rlike(STRICT_YMD) & (F.substring(c, 1, 4) != F.lit("0000"))
    return F.when(shaped, c.try_cast("date"))


def is_valid_date_text(col) -> Column:
    """True when the text parses under :func:`strict_date`; null text is invalid."""
    return F.coalesce(strict_date(col).isNotNull(), F.lit(False))
