r"""Rows as lines of delimited text, in the escaped form that Hive's text tables use.

A backslash stands before a delimiter or backslash in a value, line breaks are written as \n and
\r, and a null is \N, so every text comes back as it was, and an empty text is not a null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_of(values: list[Column], delimiter: str) -> Column:
    """One line that holds ``values``, cast to text."""

    def escaped(value: Column) -> Column:
        text = value.cast("string")
        for plain, written in (("\\", "\\\\"), (delimiter, "\\" + delimiter), ("\n", "\\n"), ("\r", "\\r")):
            text = F.replace(text, F.lit(plain), F.lit(written))
        return F.coalesce(text, F.lit("\\N"))

    return F.concat_ws(delimiter, *[escaped(v) for v in values])


def values_of(line: Column, delimiter: str) -> Column:
    """The values of a line in order, as an array of texts."""
    mark = re.escape(delimiter)
    written = F.regexp_extract_all(F.concat(F.lit(delimiter), line), F.lit(rf"{mark}((?:[^{mark}\\]|\\[\s\S])*+)"), F.lit(1))

    def plain(piece: Column) -> Column:
        after = F.substring(piece, 2, 1)
        return F.when(~piece.startswith("\\"), piece).when(after == "n", "\n").when(after == "r", "\r").otherwise(after)

    def value(text: Column) -> Column:
        pieces = F.regexp_extract_all(text, F.lit(r"(\\[\s\S]|[^\\]+)"), F.lit(1))
        return F.when(~text.contains("\\"), text).when(text != "\\N", F.array_join(F.transform(pieces, plain), ""))

    return F.transform(written, value)
