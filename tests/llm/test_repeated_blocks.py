"""Repeated strings that end within a block of neighbours, and phrases too short to be repeats."""

from __future__ import annotations

from collections import Counter

import numpy as np

from quotemill.llm import repeated_bytes
from tests.llm.texts import documents


def letters(rng: np.random.Generator, n: int) -> str:
    return "".join(map(chr, rng.integers(97, 123, n)))


def test_strings_around_a_short_common_phrase_are_not_counted(spark, monkeypatch):
    rng, kept, store = np.random.default_rng(4), {}, repeated_bytes.stored
    phrase = letters(rng, 150)
    texts = [letters(rng, 300) + phrase + letters(rng, 300) for _ in range(20)]
    monkeypatch.setattr(repeated_bytes, "stored", lambda df, name: kept.setdefault(name, store(df, name)))
    rows = repeated_bytes.without_repeats(documents(spark, [*enumerate(texts)])).collect()
    assert [r.spans for r in rows] == [[]] * 20
    assert kept["open-strings"].count() == 0


def test_passages_of_any_length_and_periodic_text(spark):
    rng = np.random.default_rng(5)
    passage, period = letters(rng, 900), letters(rng, 32)
    texts = [letters(rng, 50 + 7 * i) + passage[i * 9 : i * 9 + 190 + 6 * i] + letters(rng, 90) for i in range(40)]
    texts += [period * 12, letters(rng, 60) + period * 7 + letters(rng, 60), "a" * 230, "b" * 200, letters(rng, 2500)]
    count = Counter(t[s : s + 200] for t in texts for s in range(len(t) - 199))
    expected = {}
    for i, text in enumerate(texts):
        gone = np.zeros(len(text), bool)
        for s in range(len(text) - 199):
            gone[s : s + 200] |= count[text[s : s + 200]] > 1
        expected[i] = "".join(c for c, g in zip(text, gone) if not g).encode()
    rows = repeated_bytes.without_repeats(documents(spark, [*enumerate(texts)])).collect()
    assert {r.document.doc_id: bytes(r.kept) for r in rows} == expected
