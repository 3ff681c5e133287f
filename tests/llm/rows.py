"""Small document tables made up for the tests."""

import random

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, lang=None, source=None):
    """One document per text, keys from 0; columns that operators add elsewhere clash on purpose."""
    rows = [(i, t, lang[i] if lang else "en", source[i] if source else "web", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def with_clashes(docs):
    """The same rows with extra columns named like those that operators use."""
    from pyspark.sql import functions as F

    names = ("size", "copies", "target", "n_bytes", "node", "component", "score", "n_words", "digest", "start")
    return docs.withColumns({name: F.lit("extra") for name in names})


def prose(seed, n, vocabulary=400):
    """``n`` invented words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioulnrst") for _ in range(2 + w % 6)) + str(w % 7) for w in (draw.randrange(vocabulary) for _ in range(n)))


ODD = [None, "", " \n\t ", "a", "word " * 3000, "x" * 20000, "ünï cødé\r\nline end ☃ \U0001f600"]
