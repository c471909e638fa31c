"""Find secrets in documents: assignments, access keys, hex strings, and values too costly to guess.

After a word such as "password", any value may follow, also one that no fixed pattern covers. Its guess
cost tells a secret from a word: the cheapest way to compose the value of common words, dates, repeats,
keyboard walks and characters tried one by one, found by dynamic programming. The words are those that
people put into passwords and the most frequent ones of the documents themselves; a frequent word costs less.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Mapping
from math import log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.documents import map_texts, read_documents

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Names may end in these words, as DB_PASSWORD does. Words that also end others, such as "pin", must begin after no letter
#: or digit, or with a capital after a small letter.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_-]?key|credentials?|(?:(?<![^\W_])|(?-i:(?<=[a-z0-9])(?=[PL])))(?:pass|login|pin))["']?\x20*[:=]\x20*["']?([^\s"'<>]{6,})""",
    re.I | re.A,
)
#: Texts without a match have no secret of any kind; scanned in Arrow before any Python pattern runs.
ANY = r"""(?i:pass|passwd|password|passphrase|passcode|pwd|secret|token|api[_-]?key|credentials?|login|pin)["']?\x20*[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"""
KINDS = ("assign", "access", "hex", "costly")
#: A value is a secret from this many bits of guesses on.
MIN_BITS = 36.0
#: Words that people put into passwords.
COMMON_WORDS = (
    "admin changeme dragon example football guest hello letmein login love master monkey pass password princess "
    "qwerty root secret shadow sunshine super system test token user welcome winter summer spring autumn"
).split()
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
#: Longest word; repeats and keyboard walks may be longer.
LONGEST_SPAN = 32
#: A worker gets this many of the corpus's most frequent words at most, about six megabytes.
MOST_WORDS = 50_000
#: Bits to choose what kind of span comes next.
SPAN_BITS = 2.0


def _near_keys() -> set[str]:
    """Pairs of keys that touch, in either direction."""
    near = set()
    for r, row in enumerate(KEY_ROWS):
        for i, key in enumerate(row):
            below = KEY_ROWS[r + 1][max(0, i - 1) : i + 1] if r + 1 < len(KEY_ROWS) else ""
            for other in row[i + 1 : i + 2] + below:
                near |= {key + other, other + key}
    return near


NEAR_KEYS = _near_keys()
PASSWORD_WORDS = {word: log2(len(COMMON_WORDS)) for word in COMMON_WORDS}


def word_bits(ranked: list[str]) -> dict[str, float]:
    """Bits to guess each word, from a list with the most frequent first."""
    found = {word: log2(rank) for rank, word in enumerate(ranked, 2)}
    return found | {word: min(bits, found.get(word, bits)) for word, bits in PASSWORD_WORDS.items()}


def frequent_words(docs: DataFrame, text: str = "text", most: int = MOST_WORDS) -> list[str]:
    """The ``most`` most frequent words of three letters a-z or more over all rows, ties in order of the alphabet.

    Each batch of texts is counted by itself first. Only the words returned reach the driver.
    """

    def compute(texts: pa.BinaryArray) -> list[pa.Array]:
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string()).fill_null(""))).flatten()
        counted = words.value_counts()
        word = pc.ascii_trim(counted.field("values"), ".,;:!?()[]\"'")
        plain = pc.match_substring_regex(word, f"^[a-z]{{3,{LONGEST_SPAN}}}$")
        rows = pa.StructArray.from_arrays([word.filter(plain), counted.field("counts").filter(plain)], ["word", "n"])
        # All counts of the batch go with its first text.
        return [pa.ListArray.from_arrays(pa.array([0] + [len(rows)] * len(texts), pa.int32()), rows)]

    counts = map_texts(docs, text, [], "counts array<struct<word:string,n:long>>", compute).select(F.inline("counts"))
    ranked = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [row.word for row in ranked.collect()]


def char_bits(char: str) -> float:
    """Bits to guess one character by trying its class."""
    return log2(10 if char.isdigit() else 26 if char.isascii() and char.isalpha() else 33 if char.isascii() else 100)


def guess_bits(value: str, words: Mapping[str, float] = PASSWORD_WORDS) -> float:
    """Smallest cost, in bits, to compose ``value`` of spans that a guesser tries; ``words`` holds the bits of each word."""
    low, n = value.lower(), len(value)
    best = [0.0] + [float("inf")] * n
    repeat = walk = 0  # where the repeat and the keyboard walk that reach the last character begin
    dates: dict[int, list[int]] = {}
    for i in range(n):
        if m := DATE.match(value, i):
            dates.setdefault(m.end(), []).append(i)
    # Of a long run only the nearest starts are tried, and its beginning.
    starts = lambda run, end: {run, *range(max(run, end - LONGEST_SPAN), end - 2)} if end - run >= 3 else ()
    for end in range(1, n + 1):
        options = [best[end - 1] + char_bits(value[end - 1])]
        if end > 1 and value[end - 1] != value[end - 2]:
            repeat = end - 1
        if end > 1 and low[end - 2 : end] not in NEAR_KEYS:
            walk = end - 1
        options += [best[s] + SPAN_BITS + char_bits(value[s]) + log2(end - s) for s in starts(repeat, end)]
        options += [best[s] + SPAN_BITS + log2(47) + 1.5 * log2(end - s) for s in starts(walk, end)]
        options += [best[s] + SPAN_BITS + log2(366 * 120) for s in dates.get(end, ())]
        for s in range(max(0, end - LONGEST_SPAN), end - 2):
            if (bits := words.get(low[s:end])) is not None:
                options.append(best[s] + SPAN_BITS + bits + (value[s:end] != low[s:end]))
        best[end] = min(options)
    return best[n]


def find_secrets(text: str, words: Mapping[str, float] = PASSWORD_WORDS) -> list[tuple[int, int, int]]:
    """``(start, end, kind number)`` of every secret in a text, in order, in code points.

    The fixed patterns are matched from the left without overlap, each kind by itself. A costly value is added
    where no assignment holds it already.
    """
    assigned = [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    starts = [a for a, _ in assigned]
    spans = [(*s, 0) for s in assigned]
    spans += [(*m.span(), kind) for kind, pattern in ((1, ACCESS), (2, HEX)) for m in pattern.finditer(text)]
    for m in CONTEXT.finditer(text):
        value = m[1].rstrip(".,;:!?)]}")
        start, end = m.start(1), m.start(1) + len(value)
        before = bisect_right(starts, start)
        held = before > 0 and end <= assigned[before - 1][1]
        if len(value) >= 6 and not held and guess_bits(value, words) >= MIN_BITS:
            spans.append((start, end, 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def secret_spans(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Per row: the struct ``document`` (columns in ``keep``) and ``spans``: ``kind``, ``start`` and ``end`` of its secrets in
    code points. A null or empty text has none. Values are compared with the frequent words of all rows."""
    words = word_bits(frequent_words(docs, text))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def compute(texts: pa.BinaryArray) -> list[pa.Array]:
        maybe = pc.match_substring_regex(texts.cast(pa.string()), ANY).fill_null(False).to_pylist()
        found = [find_secrets(t.as_py().decode(), words) if m else [] for t, m in zip(texts, maybe)]
        return [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in spans] for spans in found], kind)]

    return map_texts(docs, text, keep or docs.columns, "spans array<struct<kind:string,start:long,end:long>>", compute)


def secrets_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the folder with counts of its secrets and where they are."""
    found = secret_spans(read_documents(spark, tables_dir), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "costly")
    return found.select(
        "document.doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans"), count("costly"),
    )
