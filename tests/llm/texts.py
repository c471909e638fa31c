"""Small documents made up for the tests, odd ones included, and plain yardsticks for them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, document string, kept long"


def made_up_texts(seed: int = 5) -> list[tuple[int | None, str | None]]:
    """Random words with copies, near copies, shared passages, null, empty and very long texts, and a repeated row."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 7))) for _ in range(400)] + ["Über", "x!!", "--", "A"]
    text = lambda n: "".join(w + pick.choice("      \n") for w in pick.choices(words, k=n))
    shared = text(90)
    texts: list[str | None] = [text(pick.randint(1, 300)) for _ in range(30)]
    texts += [text(40) + shared + text(40) for _ in range(6)] + [texts[0], texts[1] + " more", None, "", "  \n\t ", text(9000), "a " * 300]
    rows = list(enumerate(texts))
    return [*rows, rows[3], (None, shared)]


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """The texts as a table, with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", f"host{(i or 0) % 3}", len(t or ""), "own", 7) for i, t in rows], SCHEMA)
