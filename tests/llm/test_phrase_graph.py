"""Phrases against counts made in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from quotemill.llm import phrase_graph

SCHEMA = "doc_id long, text string, lang string, words string, n long"


def expected_phrases(rows, longest: int, min_count: int, top: int) -> set[tuple]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, count in counts.items():
        n = sum(c for p, c in count.items() if len(p) == 1)
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and inside(p, q) for q, b in candidates.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        found |= {(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])}
    return found


def made_up_rows() -> list[tuple]:
    """Random words with odd letters and marks, a passage that many texts share, null and empty texts."""
    pick = random.Random(8)
    words = ["a", "b", "A", "é", "É", "c\x01", "d-e", "f", "\x85", "g'"]
    text = lambda n: "".join(w + pick.choice([" ", " ", " ", "\t", ". ", "\n", "  "]) for w in pick.choices(words, k=n))
    passage = " one two three four five six seven eight "
    rows = [(pick.choice(["en", "fr", None]), text(pick.randint(0, 80))) for _ in range(60)]
    return rows + [("en", text(5) + passage + text(5)) for _ in range(20)] + [("en", None), (None, ""), ("fr", "a " * 500), ("de", "x")]


@pytest.mark.parametrize(("longest", "top", "shares"), [(3, 2000, 256), (2, 7, 3), (4, 2000, 1)])
def test_phrases(spark, monkeypatch, longest, top, shares):
    monkeypatch.setattr(phrase_graph, "SHARES", shares)
    rows = made_up_rows()
    table = spark.createDataFrame([(i, text, lang, "own", 1) for i, (lang, text) in enumerate(rows)], SCHEMA)
    found = phrase_graph.mine_phrases(table, longest=longest, min_count=5, top=top)
    assert {tuple(r)[:8] for r in found.collect()} == expected_phrases(rows, longest, 5, top)
    assert phrase_graph.mine_phrases(table.limit(0)).count() == 0


def test_paths_without_a_branch(spark):
    edges = [f"{a} {b} {c}" for a, b, c in ("abc", "bcd", "cde", "def", "deg", "xyx", "yxy", "zzz", "hij")]
    table = spark.createDataFrame([("en", e) for e in edges], "lang string, words string")
    found = {r.words: (r.path, r.path_words) for r in phrase_graph.compact_paths(table).collect()}
    assert {w: found[w] for w in ("a b c", "b c d", "c d e")} == {w: ("a b c", 5) for w in ("a b c", "b c d", "c d e")}
    assert all(found[w] == (w, 3) for w in ("d e f", "d e g", "x y x", "y x y", "z z z", "h i j"))
    assert len(found) == len(edges)
