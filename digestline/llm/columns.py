"""Small column expressions that the operators of this package share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that separate words: the space and the ASCII controls from tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = "[ \\t-\\r]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text, in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def run_hashes(text_words: Column, length: int) -> Column:
    """A hash of the ``length`` words from each word on; fewer words in all give one hash."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(text_words) - length, F.lit(0)))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(text_words, i + j) for j in range(length)]))
