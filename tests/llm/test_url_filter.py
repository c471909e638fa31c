"""Rules, character models and verdicts on made-up URLs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from quotemill.llm import url_filter

CASES = [
    ("https://WWW.Example.com/en/1?q=/x", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://a.example.com/en/#top", "a.example.com", "/en/", "example.com/en/", "block"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("x://y.net/fr/a://b", "y.net", "/fr/a://b", "net/fr/", "block"),
    ("http://y.net/fr", "y.net", "/fr", None, None),
    ("http://example.com?en/", "example.com", "", None, None),
    ("http://a.com:80/", "a.com:80", "/", None, None),
    ("example.com/en/", "", "", None, None),
    ("http://", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_hosts_paths_and_rules(spark):
    rows = [(i, c[0], "own", 1) for i, c in enumerate(CASES)]
    table = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, host string, score int")
    found = url_filter.judge_urls(table, url_filter.fit([], []), keep=["page_id", "host"]).orderBy("document.page_id").collect()
    assert len(found) == len(CASES) + 1
    for row, (_, host, path, rule, verdict) in zip(found[1:], CASES):
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict or "allow")


def made_up_urls(n: int, seed: int) -> tuple[list[bytes], list[bytes]]:
    """URLs made up for the test: words of two different alphabets."""
    pick = random.Random(seed)
    word = lambda letters: "".join(pick.choices(letters, k=8))
    good = [f"http://{word('aeiolnrst')}.org/{word('aeiolnrst')}".encode() for _ in range(n)]
    return good, [f"http://{word('aeiolnxzq')}.org/{word('aeioxzq7')}".encode() for _ in range(n)]


def test_held_out_urls_are_told_apart():
    model = url_filter.fit(*made_up_urls(1500, 1))
    good, bad = (model.scores(pa.array(urls, pa.binary())) >= model.limit for urls in made_up_urls(500, 2))
    assert good.mean() > 0.95 and bad.mean() < 0.05


def test_chances_add_up_and_blocks_agree(monkeypatch):
    good, bad = made_up_urls(50, 3)
    model = url_filter.fit(good, bad)
    every = pa.array([b"http://aei" + bytes([b]) for b in range(256)], pa.binary())
    seen = []
    monkeypatch.setattr(np, "log", lambda x: seen.append(x) or x)
    model.scores(every)
    assert abs(seen[0].reshape(256, 11)[:, -1].sum() - 1) < 1e-9
    monkeypatch.undo()
    whole = model.scores(pa.array(good + [b"", None, b"x" * 1000], pa.binary()))
    monkeypatch.setattr(url_filter, "BLOCK_BYTES", 7)
    assert np.allclose(model.scores(pa.array(good + [b"", None, b"x" * 1000], pa.binary())), whole)


def test_models_learn_from_what_rules_decide(spark):
    good, bad = made_up_urls(200, 4)
    rows = [(u.decode().replace(".org/", ".com/"),) for u in good] + [(u.decode().replace(".org/", ".net/fr/"),) for u in bad]
    table = spark.createDataFrame(rows + rows[:30] + [(None,), ("no host",)], "url string")
    model = url_filter.fit_on_rules(table)
    assert np.mean(model.scores(pa.array(good, pa.binary()))) > np.mean(model.scores(pa.array(bad, pa.binary())))
    assert url_filter.judge_urls(table.limit(0), url_filter.fit_on_rules(table.limit(0))).count() == 0


def test_every_decided_url_counts(spark):
    good, bad = ([f"http://a.{end}{n:06}" for n in range(21_000)] for end in ("com/", "net/fr/"))
    table = spark.createDataFrame([(u,) for u in [*good, *bad, *bad[:50], "http://a.org/"]], "url string").repartition(5)
    model = url_filter.fit_on_rules(table)
    # Without context every byte counts once.
    counts = model.gram_counts[model.grams < 256]
    assert counts.sum(0).tolist() == [sum(map(len, good)), sum(map(len, bad))]
    local = url_filter.fit([u.encode() for u in good], [u.encode() for u in bad])
    assert np.array_equal(model.grams, local.grams) and np.array_equal(model.gram_counts, local.gram_counts)
