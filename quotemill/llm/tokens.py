"""Token ids of whole texts, with a bounded store of words already encoded.

Merging bytes into tokens is by far the slowest step, and words repeat. No token of a byte-level
vocabulary with the usual split pattern reaches across the start of a single space, so texts are cut
into words there, each different word of a batch is looked up once, and a frequent one is encoded only
once in the life of a Python worker.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.documents import map_texts

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Words that a Python worker remembers; about 250 bytes each.
MOST_WORDS = 250_000
#: New words encoded in one call.
WORDS_AT_ONCE = 1 << 16
BATCH_BYTES = 8 << 20
#: Runs of spaces, and white space that libraries do not agree about: such texts are encoded as they are.
ODD_SPACE = (
    r"  | \n|[\t\r\v\f\x1c-\x1f\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200b}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]"
)


class TextEncoder(dict):
    """Encodes texts to little-endian 32-bit ids; as a dict, it holds the ids of words after a space."""

    def __init__(self, file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        (self.feed,) = self.tokenizer.encode("\n", add_special_tokens=False).ids

    def each(self, texts: list[str]) -> list[bytes]:
        """Encode every text by itself, without the store."""
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def lines(self, words: list[str]) -> list[bytes]:
        """Encode words, each with a space before it, as lines of one text: far quicker than one by one.

        Line feeds within a word must stand alone, between other characters: then each is one token.
        """
        text = "".join([f"\n {w}" for w in words])
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        own = np.cumsum([0, *(w.count("\n") + 1 for w in words[:-1])])
        starts, data = (np.flatnonzero(ids == self.feed)[own] * 4).tolist(), ids.tobytes()
        return [data[a + 4 : b] for a, b in zip(starts, [*starts[1:], len(data)])]

    def words(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a space before it."""
        known = list(map(self.get, words))
        new = [w for w, ids in zip(words, known) if ids is None]
        plain = [w for w in new if w and w[-1] != "\n" and "\n\n" not in w]
        other = [w for w in new if not w or w[-1] == "\n" or "\n\n" in w]
        found = dict(zip(other, self.each([f" {w}" for w in other])))
        for i in range(0, len(plain), WORDS_AT_ONCE):
            part = plain[i : i + WORDS_AT_ONCE]
            found.update(zip(part, self.lines(part), strict=True))
        self.update(islice(found.items(), MOST_WORDS - len(self)))
        return [found[w] if ids is None else ids for w, ids in zip(words, known)]

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """The ids that ``Tokenizer.encode`` without special tokens gives for each whole text; none for null."""
        texts = texts.fill_null("")
        odd = pc.match_substring_regex(texts, ODD_SPACE)
        split = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        firsts, ends = split.offsets.to_numpy()[:-1], split.offsets.to_numpy()[1:]
        words = split.flatten().dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int64) if len(words) else np.zeros(0, np.int64)
        first = split.flatten().take(pa.array(firsts)).to_pylist()
        known = self.words(words.dictionary.to_pylist()) + self.each(first)
        codes[firsts] = len(words.dictionary) + np.arange(len(first))
        together = pa.array(known, pa.large_binary()).take(pa.array(codes))
        place = np.frombuffer(together.buffers()[1], np.int64, len(codes) + 1)
        data = memoryview(together.buffers()[2] or b"")
        ids = [bytes(data[a:b]) for a, b in zip(place[firsts].tolist(), place[ends].tolist())]
        for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)):
            (ids[i],) = self.each([texts[int(i)].as_py()])
        return ids


@lru_cache(maxsize=1)
def text_encoder(file: str | None = None) -> TextEncoder:
    """The worker's encoder; without a file, the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return TextEncoder(file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def encoded_documents(
    docs: DataFrame,
    end_id: int,
    text: str = "text",
    keep: list[str] | None = None,
    tokenizer_file: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Per row: the struct ``document`` (columns in ``keep``, all by default) and ``ids`` (binary, little-endian
    32-bit) of its whole text with ``end_id`` after it. A null or empty text has the end id only."""
    end = np.array([end_id], "<u4").tobytes()

    def compute(texts: pa.BinaryArray) -> list[pa.Array]:
        return [pa.array([ids + end for ids in text_encoder(tokenizer_file).encode(texts.cast(pa.string()))], pa.binary())]

    return map_texts(docs, text, keep or docs.columns, "ids binary", compute, batch_bytes)


def n_ids(ids: str = "ids") -> Column:
    """How many ids a binary column holds."""
    return (F.octet_length(ids) / 4).cast("long")
