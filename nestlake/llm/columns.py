"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"

#: The six ASCII white-space characters, as characters and as a pattern class.
SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is.

    For pure ASCII text that is ``lower``, which is much faster than ``translate``.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def count_of(text: Column, characters: str) -> Column:
    """How many of the given ASCII characters ``text`` holds."""
    total = F.lit(0).cast("long")
    for c in characters:
        total = total + (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit("")))).cast("long")
    return total


def words_of(text: Column) -> Column:
    """The words of ``text``: maximal runs without ASCII white space."""
    return F.filter(F.split(text, SPACE_CLASS + "+"), lambda w: w != "")
