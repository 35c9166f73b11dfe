"""Text tokenisation and field parsing."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, ltrim, split, substring_index, when

# Matches runs of ASCII whitespace and the 32 ASCII punctuation characters.
WORD_SEPARATORS = (
    "[" + "".join(f"\\{c}" for c in string.whitespace + string.punctuation) + "]+"
)


def split_words(text: Column) -> Column:
    """Lowercase the text and split it on word separators; the first and last tokens may be empty."""
    return split(lower(text), WORD_SEPARATORS)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, this does not allow a trailing newline."""
    # The JVM matches the explicit character class three times faster than its shorthand.
    expanded_pattern = pattern.replace(r"\S", r"[^ \t\n\x0B\f\r]")
    return text.rlike(rf"\A(?:{expanded_pattern})\z")


def space_field(text: Column, position: int) -> Column:
    """Extract the space-delimited field at the 1-based ``position``, assuming the text has enough fields.

    Operates on raw bytes, so it is much cheaper than a split or a regex capture group.
    """
    return substring_index(substring_index(text, " ", position), " ", -1)


def is_all_digits(text: Column) -> Column:
    """Check whether the text is empty or contains only ASCII digits."""
    return ltrim(text, lit(string.digits)) == ""


def digits_to_long(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint; null for any other text or on 64-bit overflow."""
    return when(is_all_digits(text), text.try_cast("bigint"))
