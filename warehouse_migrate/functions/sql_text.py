"""Tell the names in a view's text apart, so that a rename reaches tables but not columns.

``scanned`` cuts SQL text into names, literals, comments and the rest and marks what each name
stands for by the clause it is in. It is no parser: it follows keywords and parentheses only,
which is enough for the texts of stored views.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from warehouse_migrate.functions.text import replace_literal

#: A name alone in a select list, in backticks: a column or its alias.
LISTED = "listed"
#: Any other name where columns stand; its last part is the column.
COLUMN = "column"
#: A table or view that is read.
TABLE = "table"
#: Literals, comments, aliases of tables, signs, and all that comes before the first SELECT.
OTHER = "other"

QUOTED = "`(?:[^`]|``)*`"
NAME = rf"\.*(?:{QUOTED}|[\p{{L}}\p{{N}}_]+)(?:\.(?:{QUOTED}|[\p{{L}}\p{{N}}_]+|\*))*\.*"
LITERAL = r"'(?:[^'\\]|\\[\s\S])*+'|\"(?:[^\"\\]|\\[\s\S])*+\""
COMMENT = r"--[^\n]*|/\*[\s\S]*?\*/"
PIECE = rf"{NAME}|{LITERAL}|{COMMENT}|[^\p{{L}}\p{{N}}_.`'\"(),/-]+|[\s\S]"

#: Keywords after which tables are named, those before the condition of a join, and others that columns follow.
TABLES_FOLLOW = ("JOIN", "WITH")
CONDITION_FOLLOWS = ("ON", "USING")
COLUMNS_FOLLOW = ("WHERE", "GROUP", "ORDER", "HAVING", "LATERAL", "WINDOW", "CLUSTER", "DISTRIBUTE", "SORT", "LIMIT", "UNION", "INTERSECT", "EXCEPT")


def scanned(text: Column) -> Column:
    """``text`` as an array of (kind, piece) in order; joined, the pieces are the text again.

    Each parenthesis has a clause of its own, the last of ``clauses``: "select" for a select list,
    "args" for columns in parentheses, where FROM belongs to a function such as EXTRACT.
    """
    pieces = F.regexp_extract_all(text, F.lit(f"({PIECE})"), F.lit(1))
    start = F.struct(F.array(F.lit("head")).alias("clauses"), F.lit("").alias("last"), F.array().cast("array<struct<kind:string,piece:string>>").alias("out"))

    def follow(state: Column, piece: Column) -> Column:
        clauses, word = state["clauses"], F.upper(piece)
        clause = F.element_at(clauses, -1)
        outer = F.slice(clauses, 1, F.greatest(F.size(clauses) - 1, F.lit(0)))

        def now(name: str) -> Column:
            return F.concat(outer, F.array(F.lit(name)))

        after = (
            F.when(piece == "(", F.concat(clauses, F.array(F.when(clause.isin("select", "condition"), "args").otherwise(clause))))
            .when((piece == ")") & (F.size(clauses) > 1), outer)
            .when(word == "SELECT", now("select"))
            .when(((word == "FROM") & (clause == "select")) | word.isin(*TABLES_FOLLOW), now("from"))
            .when((clause == "from") & word.isin(*CONDITION_FOLLOWS), now("condition"))
            .when((clause == "condition") & (piece == ","), now("from"))
            .when(word.isin(*COLUMNS_FOLLOW) & (clause != "args"), now("columns"))
            .otherwise(clauses)
        )
        named = piece.rlike(rf"^{NAME}$") & ~word.isin("SELECT", "FROM", *TABLES_FOLLOW, *CONDITION_FOLLOWS, *COLUMNS_FOLLOW)
        kind = (
            F.when(~named | (clause == "head"), OTHER)
            .when(clause == "from", F.when(state["last"].isin("FROM", "JOIN", ",", "("), TABLE).otherwise(OTHER))
            .when(clause.isin("select", "args") & piece.rlike(f"^{QUOTED}$"), LISTED)
            .otherwise(COLUMN)
        )
        blank = piece.rlike(rf"^(?:\s+|{COMMENT})$")
        out = F.concat(state["out"], F.array(F.struct(kind.alias("kind"), piece.alias("piece"))))
        return F.struct(after.alias("clauses"), F.when(blank, state["last"]).otherwise(F.trim(word)).alias("last"), out.alias("out"))

    return F.aggregate(pieces, start, follow, lambda state: state["out"])


def renamed_sql(pieces: Column, old: str, new: str, kept: Iterable[str] = (LISTED, COLUMN)) -> Column:
    """The text of ``scanned`` pieces with ``old`` replaced, but not in the columns of the ``kept`` kinds.

    The parts before a column's name, its table and database, are renamed.
    """

    def renamed(p: Column) -> Column:
        qualifier = F.regexp_extract(p["piece"], f"^(.*?)(?:{QUOTED}|[^`.]*)$", 1)
        column = F.concat(replace_literal(qualifier, old, new), F.substr(p["piece"], F.length(qualifier) + 1))
        return F.when(p["kind"].isin(*kept), column).otherwise(replace_literal(p["piece"], old, new))

    return F.array_join(F.transform(pieces, renamed), "")


def tables_read(pieces: Column) -> Column:
    """The names of the tables and views that ``scanned`` pieces read, as written."""
    return F.transform(F.filter(pieces, lambda p: p["kind"] == TABLE), lambda p: p["piece"])
