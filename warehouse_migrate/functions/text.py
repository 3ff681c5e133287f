"""Column expressions that render SQL text: identifiers, quoted values and partition specs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Partition value that Hive uses for a null or empty-string key value.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Lower-case words that must be backticked even though they look like plain identifiers.
RESERVED_IDENTIFIERS = ("select", "order", "date", "user")

# A plain identifier: lower-case letters, digits and underscores, not starting with a digit.
PLAIN_IDENTIFIER = r"^[a-z_][a-z0-9_]*\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_ident(c: Column | str) -> Column:
    """Backtick an identifier unless it is plain and not reserved; inner backticks are doubled."""
    c = col_(c)
    plain = c.rlike(PLAIN_IDENTIFIER) & ~c.isin(*RESERVED_IDENTIFIERS)
    quoted = F.concat(F.lit("`"), F.replace(c, F.lit("`"), F.lit("``")), F.lit("`"))
    return F.when(plain, c).otherwise(quoted)


def escape_quote(c: Column | str) -> Column:
    """Escape single quotes with a backslash (for labels inside '...')."""
    return F.replace(col_(c), F.lit("'"), F.lit("\\'"))


def escape_value(c: Column | str) -> Column:
    """Escape a backslash and then a single quote with a backslash."""
    c = F.replace(col_(c), F.lit("\\"), F.lit("\\\\"))
    return F.replace(c, F.lit("'"), F.lit("\\'"))


def replace_literal(c: Column | str, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old``; the result is not searched again."""
    c = col_(c)
    if old == new or old == "":
        return c
    return F.replace(c, F.lit(old), F.lit(new))


def replace_pattern(c: Column | str, pattern: str, new: str) -> Column:
    """Replace every match of a Java regular expression."""
    return F.regexp_replace(col_(c), pattern, new)


def like(c: Column | str, pattern: str, case_sensitive: bool = True) -> Column:
    """SQL LIKE with % and _ as wildcards; a null never matches."""
    c = col_(c)
    matched = c.like(pattern) if case_sensitive else c.ilike(pattern)
    return c.isNotNull() & matched


def spec_from_pairs(pairs: Column | str) -> Column:
    """Render an idx-sorted array of (idx, key, value) as k1='v1',k2='v2'.

    Keys are not escaped; values escape a backslash and then a quote. Any null value makes
    the whole spec null, and an empty list gives null too.
    """
    pairs = col_(pairs)
    rendered = F.array_join(
        F.transform(
            pairs,
            lambda p: F.concat(p["key"], F.lit("='"), escape_value(p["value"]), F.lit("'")),
        ),
        ",",
    )
    has_null = F.exists(pairs, lambda p: p["value"].isNull())
    return F.when(pairs.isNull() | (F.size(pairs) == 0) | has_null, F.lit(None).cast("string")).otherwise(
        rendered
    )


def spec_from_columns(keys: list[str], values: list[Column]) -> Column:
    """Render k1='v1',k2='v2' from fixed key names and value columns; a null value gives null."""
    parts: list[Column] = []
    for i, (k, v) in enumerate(zip(keys, values)):
        prefix = ("," if i else "") + k + "='"
        parts.append(F.lit(prefix))
        parts.append(escape_value(v))
        parts.append(F.lit("'"))
    return F.concat(*parts)


def partition_value(c: Column | str) -> Column:
    """Map a null or empty key value to the default-partition token, as a Hive write does."""
    c = col_(c).cast("string")
    return F.when(c.isNull() | (c == ""), F.lit(DEFAULT_PARTITION)).otherwise(c)


# Characters that a Hive partition folder name writes as %XX (upper-case hex): the control
# characters 0x00-0x1F, then " # % ' * / : = ? \ 0x7F { [ ] ^ in this order.
PATH_ESCAPED_CHARS = [chr(c) for c in range(0x20)] + ['"', "#", "%", "'", "*", "/", ":", "=", "?", "\\", "\x7f", "{", "[", "]", "^"]


def escape_path_name(c: Column | str) -> Column:
    """A key or value as a partition folder name writes it ('%' first, then the others)."""
    out = col_(c)
    ordered = ["%"] + [ch for ch in PATH_ESCAPED_CHARS if ch != "%"]
    for ch in ordered:
        out = F.replace(out, F.lit(ch), F.lit(f"%{ord(ch):02X}"))
    return out


def strip_one_trailing_slash(c: Column | str) -> Column:
    """Remove one trailing '/' so that folder paths compare equal with or without it."""
    c = col_(c)
    return F.when(c.endswith("/"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
