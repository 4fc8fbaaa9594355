"""Built-in expressions that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def words(text: Column | str) -> Column:
    """The words of a text; a null text has none."""
    # Splitting at one plain character takes half the time of matching a pattern.
    spaced = F.coalesce(text, F.lit(""))
    for character in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def hash_uniform(*keys: Column | str) -> Column:
    """A number strictly between 0 and 1 that looks random but depends on ``keys`` alone."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2**52


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once even where the body uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
