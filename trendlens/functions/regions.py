"""Region-name cleaning expressions.

Cleaning deletes administrative words, then looks the name up in an alias
table, then removes whitespace. Case and accents are never changed.
"""

from pyspark.sql import Column, functions as F

# Administrative words deleted from region names, in matching priority order.
ADMIN_WORDS = [
    "County", "Province", "State of", "State", "Governorate",
    "Region", "Special Region", "District", "City", "Prefecture", "Oblast",
]

# Whole words, any case, Unicode word boundaries; at one start the earlier
# listed phrase wins, so "State of" is tried before "State".
ADMIN_WORD_PATTERN = r"(?iU)\b(?:" + "|".join(ADMIN_WORDS) + r")\b"

# A backslash followed by one or more "s" letters. Cleaning has always deleted
# this literal sequence (it was meant as a whitespace class), so it is kept.
BACKSLASH_S_PATTERN = r"\\s+"

# Every Unicode whitespace character, no-break space included, plus the
# information separators U+001C..U+001F that Python also treats as space.
WHITESPACE_PATTERN = r"(?U)[\s\x{1c}-\x{1f}]+"


def strip_admin_words(col) -> Column:
    """Delete administrative words (and backslash-s runs); other characters stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(c, ADMIN_WORD_PATTERN, ""), BACKSLASH_S_PATTERN, "")


def squash_whitespace(col) -> Column:
    """Remove every whitespace character; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, WHITESPACE_PATTERN, "")
