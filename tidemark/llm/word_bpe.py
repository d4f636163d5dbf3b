"""BPE over lower-cased words with end-of-word marks.

A text is normalised (NFC, lower case), cut into words by the vocabulary's split
pattern, and everything between words is dropped.  A word starts as one symbol per
byte, its last one marked as the end of a word.  The symbols form a doubly linked
list, and a priority queue holds the possible merges by rank, then place.  Each
merge joins two neighbours and queues the pairs that this makes possible; queued
pairs whose symbols have changed since are skipped.  A word of ``n`` bytes takes
``n log n`` steps.

Characters are classed as the installed Unicode data do; those added since Unicode 15
may be cut into words differently elsewhere.

Decoding joins the vocabulary's strings with single spaces, end marks included, so
that pieces stay apart.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import regex
from pyspark.sql import DataFrame

from tidemark.llm.bpe import WHITE_SPACE
from tidemark.llm.samples import Memo
from tidemark.llm.tokens import digest_tokens

#: Words that one Python worker remembers.
REMEMBERED = 400_000


def byte_characters() -> list[str]:
    """The visible character that stands for each byte in the vocabulary: itself where it has one, else the next from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes with one vocabulary file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        self.strings = {i: token.encode() for token, i in (vocabulary | special).items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.inner = [vocabulary[c] for c in byte_characters()]
        self.last = [vocabulary[c + suffix] for c in byte_characters()]
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.match = regex.compile(pattern.replace(r"\s", WHITE_SPACE)).findall
        self.words = Memo(self.merge, REMEMBERED)

    def merge(self, word: str) -> bytes:
        """Ids of one word."""
        data = word.encode("utf-8", "replace")
        symbols: list[int | None] = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue: list[tuple[int, int, int, int, int]] = []
        for at in range(size - 1):
            self.queue_pair(queue, symbols, at, at + 1)
        while queue:
            _, at, joined, a, b = heapq.heappop(queue)
            right = after[at]
            if symbols[at] != a or right >= size or symbols[right] != b:
                continue  # stale: one of the two has been merged since
            symbols[at], symbols[right] = joined, None
            after[at] = end = after[right]
            if end < size:
                before[end] = at
                self.queue_pair(queue, symbols, at, end)
            if before[at] >= 0:
                self.queue_pair(queue, symbols, before[at], at)
        return array("I", [s for s in symbols if s is not None]).tobytes()

    def queue_pair(self, queue: list, symbols: list, left: int, right: int) -> None:
        pair = symbols[left], symbols[right]
        if pair in self.merges:
            rank, joined = self.merges[pair]
            heapq.heappush(queue, (rank, left, joined, *pair))

    def encode_plain(self, text: str) -> bytes:
        """Ids of a stretch of text without special tokens."""
        # Every capital sigma becomes the same small letter, wherever in a word it stands.
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.words.__getitem__, self.match(lowered)))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; special tokens in the text keep their own ids."""
        first, *rest = self.marks.split(text)
        out = [self.encode_plain(first)]
        for mark, plain in zip(rest[::2], rest[1::2]):
            out += [array("I", [self.special[mark]]).tobytes(), self.encode_plain(plain)]
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The vocabulary's strings of the ids, parted by spaces, in UTF-8."""
        return b" ".join(map(self.strings.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def load(path: str) -> WordEncoder:
    """The encoder of a vocabulary file in JSON; kept by each Python worker."""
    with open(path, encoding="utf-8") as source:
        return WordEncoder(json.load(source))


def vocabulary_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Encodes every whole text and decodes the ids again; see ``digest_tokens`` for the result.

    Null texts count as empty, null and repeated ids give a row each, and an empty table gives none.
    ``vocabulary`` must lie at the same path on every executor.
    """
    return digest_tokens(docs, lambda: load(vocabulary), id_col, text_col, keep_ids)
