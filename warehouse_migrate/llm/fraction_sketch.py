"""Document fingerprints that keep a fixed fraction of all word shingles.

A shingle is a run of five words. Its hash is kept if it lies below ``fraction`` of the range of
hashes, whatever text it comes from. So two sketches agree on every shared shingle they could
keep, sketches of any two texts are comparable, however unequal their lengths, and the sketch of
two texts together is their merged sketch. A text without a hash below the limit keeps its
smallest one, so that short texts have fingerprints too.

All functions are column expressions. A null, empty or blank text has no shingles and an empty
sketch; a text of fewer than five words is one shingle. Case is ignored for A-Z alone.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from warehouse_migrate.llm.words import let, words

WIDTH = 5
#: Sketches take about a quarter of the space of their texts at 1/8. A text of 100 words keeps 12 hashes.
FRACTION = 1 / 8
LARGEST = (1 << 63) - 1


def shingle_hashes(text: Column) -> Column:
    """A hash from 0 to ``LARGEST`` of every run of ``WIDTH`` words, in order and with repeats."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WIDTH)
        joined = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WIDTH)]))
        short = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(hashes) >= WIDTH, joined).otherwise(short)

    every = let(F.transform(words(lowered), lambda w: F.xxhash64(w)), runs)
    return F.transform(every, lambda h: h.bitwiseAND(F.lit(LARGEST)))


def reduced(hashes: Column, fraction: float = FRACTION) -> Column:
    """The distinct hashes below ``fraction`` of their range, sorted; the smallest one if none is."""
    limit = F.lit(int(fraction * (LARGEST + 1)))

    def kept(every: Column) -> Column:
        low = F.filter(every, lambda h: h < limit)
        return F.when(F.exists(every, lambda h: h < limit), F.array_sort(F.array_distinct(low))).otherwise(F.array_compact(F.array(F.array_min(every))))

    return let(hashes, kept)


def sketch(text: Column, fraction: float = FRACTION) -> Column:
    return reduced(shingle_hashes(text), fraction)


def merged(one: Column, other: Column, fraction: float = FRACTION) -> Column:
    """The sketch of all shingles of two texts, from their sketches."""
    return reduced(F.concat(one, other), fraction)


def containment(one: Column, other: Column) -> Column:
    """About which share of the shingles of ``one`` is in ``other``; an empty sketch is in every other."""
    return F.when(F.size(one) == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / F.size(one))


def likeness(one: Column, other: Column) -> Column:
    """Containment of the smaller sketch in the larger: 1 for equal texts, 0 if only one text has words."""
    smaller = F.least(F.size(one), F.size(other))
    shared = F.size(F.array_intersect(one, other)) / smaller
    return F.when(smaller > 0, shared).otherwise(F.when(F.size(one) == F.size(other), 1.0).otherwise(0.0))


def fingerprint(hashes: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash, in order."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def parsed(text: Column) -> Column:
    """The sketch that ``fingerprint`` wrote."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text), F.lit(16))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.conv(F.substring(text, i, F.lit(16)), 16, 10).cast("bigint"))
