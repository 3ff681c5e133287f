"""Words of a text as column expressions: runs of characters other than ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for a null, empty or blank text."""
    spaced = F.translate(text, BLANKS[1:], " " * (len(BLANKS) - 1))
    return F.coalesce(F.array_remove(F.split(spaced, " "), ""), F.array().cast("array<string>"))


def without(text: Column, characters: str) -> Column:
    """``text`` without any of ``characters``."""
    return F.translate(text, characters, "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)
