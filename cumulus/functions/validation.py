"""Validation rules for raw feed text.

The feeds arrive as text and nothing is trusted: counters must be whole numbers, coordinates
decimal numbers in range, names drawn from a small alphabet.  Each rule is a column
expression so that filtering, repairing and quarantining share one definition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number: optional minus sign, then ASCII digits, nothing else.
WHOLE_NUMBER = r"\A-?[0-9]+\z"

# Allowed name alphabet: ASCII letters, white space and the marks & ' ( ) * | -
# (\A and \z anchor the whole text; Java's $ would also accept a trailing line break).
NAME_ALPHABET = r"\A[A-Za-z\s&'()*|-]*\z"


def whole_number(text: Column) -> Column:
    """BIGINT value of a whole-number text, NULL for anything else (blanks, fractions, exponents)."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def decimal_in_range(text: Column, low: float, high: float) -> Column:
    """DOUBLE value of a decimal text within [low, high], bounds included; NULL otherwise.

    A text made only of digits, signs and points that casts to a double is exactly a decimal number:
    an optional sign and digits, with a fraction or not.  ``translate`` checks that cheaper than a regex.
    """
    only_decimal_marks = F.length(F.translate(text, "0123456789+-.", "")) == 0
    value = F.when(only_decimal_marks, text.try_cast("double"))
    return F.when(value.between(F.lit(low), F.lit(high)), value)


def valid_name(text: Column) -> Column:
    """True when every character of the text is in the name alphabet (the empty text passes)."""
    return F.coalesce(text, F.lit("")).rlike(NAME_ALPHABET)


def unquote_name(text: Column) -> Column:
    """Comma to space, as the feed's quoted names ``"A, B"`` become ``A  B``; NULL becomes ''."""
    return F.translate(F.coalesce(text, F.lit("")), ",", " ")


def clean_state(text: Column) -> Column:
    """A province name with a character outside the name alphabet is blanked, not dropped."""
    name = unquote_name(text)
    return F.when(valid_name(name), name).otherwise(F.lit(""))


def strip_blank(text: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
