"""Quality rules on documents, and on the hosts they come from.

A document that passes its own rules is still rejected if its host mostly serves documents that fail.
The failure rate of a host with few documents says little, so each rate is shrunk towards the corpus by
a beta prior fitted to the rates of all hosts. All of it is DataFrame expressions: the arrays of one
text stay in its row, and only one partial sum per host and task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.documents import read_documents, stored

SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A document also fails for the host's sake beyond these.
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.3
MEAN_WORD_CHARS = (2.0, 12.0)
#: A host is rejected if its shrunk failure rate passes this, and its odds of failure are also this many times those of all
#: other hosts together. Odds have no upper end as rates do, so a host can stand out from any corpus.
MAX_HOST_RATE = 0.5
MAX_HOST_LIFT = 2.0


def text_measures(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Per row of ``docs``: the columns in ``keep`` (all) as the struct ``document``, and the measures of its whole text.

    ``n_words`` (runs without white space), ``word_chars``, ``n_symbols``, ``n_lines`` (with a word),
    ``n_dup_lines`` (equal to an earlier line) and ``n_repeat_words`` (words inside a three-word window
    found twice or more). A null text counts as empty.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in keep or docs.columns]).alias("document"), F.coalesce(docs[text], F.lit("")).alias("body")
    )
    rows = rows.select(
        "document",
        F.regexp_count("body", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.filter(F.split("body", f"[{SPACES}]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("body", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
    )
    rows = rows.select(
        "document",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # The last two windows are short; their hashes differ from those of full windows and of each other.
        F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))).alias("windows"),
    )
    return _repeat_words(rows)


def _repeat_words(rows: DataFrame) -> DataFrame:
    """Replace ``windows`` (hashes by position) by ``n_repeat_words``.

    Longs sort many times faster than pairs of hash and position, so both share one long: the position
    in as many low bits as it needs, the hash in the others. Where two different hashes agree in those
    high bits, that text's pairs are sorted instead.
    """
    rest = [c for c in rows.columns if c != "windows"]
    rows = rows.withColumn("bits", F.length(F.bin(F.size("windows"))))
    high = lambda x: F.call_function("shiftright", x, F.col("bits"))
    packed = F.transform(
        "windows", lambda x, i: F.call_function("shiftleft", high(x), F.col("bits")).bitwiseOR(i.cast("long"))
    )
    rows = rows.withColumn(
        "packed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(packed))
    )
    alike = lambda x, i: high(x.bitwiseXOR(F.get("packed", i))) == 0
    rows = rows.withColumn("near", F.filter("packed", lambda x, i: alike(x, i + 1) | ((i > 0) & alike(x, i - 1))))
    place = lambda x: (x - F.call_function("shiftleft", high(x), F.col("bits"))).cast("int")
    window = lambda x: F.get("windows", place(x))
    mixed = F.exists(
        F.transform("near", lambda x, i: (high(x.bitwiseXOR(F.get("near", i + 1))) == 0) & (window(x) != window(F.get("near", i + 1)))),
        lambda clash: F.coalesce(clash, F.lit(False)),
    )
    pairs = lambda: F.array_sort(F.transform("windows", lambda x, i: F.struct(x.alias("window"), i.alias("at"))))
    rows = rows.withColumn("pairs", F.when(mixed, pairs()))
    same = lambda x, i: x["window"] == F.get("pairs", i)["window"]
    exact = F.filter("pairs", lambda x, i: same(x, i + 1) | ((i > 0) & same(x, i - 1)))
    rows = rows.withColumn(
        "starts",
        F.sort_array(F.when(F.col("pairs").isNull(), F.transform("near", place)).otherwise(F.transform(exact, lambda x: x["at"]))),
    )
    covered = F.transform("starts", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - at, F.lit(3))))
    words = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    return rows.select(*rest, F.coalesce(words, F.lit(0).cast("long")).alias("n_repeat_words"))


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _any_failed() -> Column:
    mean_chars = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return (
        base_failed()
        | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
        | (F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines"))
        | ~mean_chars.between(*MEAN_WORD_CHARS)
    )


def host_verdicts(measured: DataFrame, host: str = "source") -> DataFrame:
    """Per host: ``host``, ``n_docs``, ``n_failed``, ``shrunk_rate`` and ``host_rejected``.

    The beta prior has the mean failure rate of the corpus and the variance between hosts that sampling
    does not explain (method of moments); with no such variance every host takes the corpus rate.
    Documents without a host are no evidence and get no row.
    """
    hosts = stored(
        measured.select(F.col("document")[host].alias("host"), _any_failed().cast("long").alias("failed"))
        .where("host is not null")
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), F.sum("failed").alias("n_failed")),
        "host-failures",
    )
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(F.sum("n_docs").alias("n"), F.sum("n_failed").alias("failed"), F.count("*").alias("hosts")).first()
    mean = (total["failed"] or 0) / (total["n"] or 1)
    spread = hosts.agg(
        (F.sum(F.col("n_docs") * (rate - mean) ** 2) / (total["n"] or 1)).alias("seen"),
    ).first()["seen"]
    chance = mean * (1 - mean) * (total["hosts"] or 0) / (total["n"] or 1)
    between = max((spread or 0.0) - chance, 1e-9)
    weight = min(max(mean * (1 - mean) / between - 1, 1.0), 1e6)
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    # Without its own documents, a large bad host does not raise the limit that it is held to.
    others = F.when(F.col("n_docs") < total["n"], (total["failed"] - F.col("n_failed")) / (total["n"] - F.col("n_docs"))).otherwise(mean)
    limit = MAX_HOST_LIFT * others / (1 + (MAX_HOST_LIFT - 1) * others)
    return hosts.withColumn("shrunk_rate", shrunk).withColumn(
        "host_rejected", F.col("shrunk_rate") > F.greatest(F.lit(MAX_HOST_RATE), limit)
    )


def judge_documents(
    docs: DataFrame, text: str = "text", host: str = "source", keep: list[str] | None = None
) -> DataFrame:
    """``text_measures`` of every row with ``base_failed``, ``host_rate`` (null without a host) and ``kept``.

    Repeated rows are judged alike, and each counts for its host. An empty table gives an empty table.
    Measures are stored once, since hosts need those of all documents before any is judged.
    The join is on the host; the hosts' table is broadcast only if its stored size allows it.
    """
    measured = stored(text_measures(docs, text, keep), "text-measures")
    verdicts = stored(host_verdicts(measured, host).select("host", "shrunk_rate", "host_rejected"), "host-verdicts")
    judged = measured.withColumn("host_key", F.col("document")[host])
    judged = judged.join(verdicts, judged["host_key"] == verdicts["host"], "left")
    return judged.select(
        "document", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"),
        F.col("shrunk_rate").alias("host_rate"),
        (~base_failed() & ~F.coalesce("host_rejected", F.lit(False))).alias("kept"),
    )


def quality_rules(spark, tables_dir: str) -> DataFrame:
    """Judge every document of the folder: its measures, whether it fails by itself, whether it is kept."""
    judged = judge_documents(read_documents(spark, tables_dir), keep=["doc_id", "source"])
    return judged.select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host_rate",
    )
