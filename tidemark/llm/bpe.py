"""Byte-level BPE encoding and decoding in linear time.

Byte-pair encoding merges the pair of lowest rank again and again, which takes
quadratic time on long words.  The same tokens can be found from left to
right, because a sequence of tokens is the BPE encoding of its bytes exactly
when every two neighbours are compatible: encoding the two together gives
the same two tokens.  The encoder therefore

1. finds the longest vocabulary entry at a position with an Aho-Corasick
   automaton (bytes are mapped to the Latin-1 characters of the same numbers,
   because the automaton works on text),
2. takes it if it is compatible with the token before it, else the next shorter
   entry, and steps back when none is left, never going on twice from a
   position that has led nowhere,
3. remembers the compatibility of each pair of tokens, which entry fits after a
   token, and the ids of each word.

Where many texts are at hand (``encode_all``), they are cut into words in arrays, each distinct
word is encoded once, and new short words are merged side by side, by the definition itself.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import accumulate, pairwise
from string import punctuation

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidemark.llm.samples import Memo
from tidemark.llm.tokens import digest_tokens

#: How texts are split before merging; each match is encoded by itself.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space as the pattern means it (the Unicode property, without the four separators 1C to 1F).
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words, and entries that fit after a token, remembered within a task; and pairs of tokens, which only new ones of those need.
REMEMBERED, PAIRS = 300_000, 50_000
#: Characters of text whose words are encoded together, words in one array, and bytes from which on a word is encoded by itself.
GROUP_CHARS, SIDE_BY_SIDE, SHORT = 1 << 21, 4096, 40
#: Stands between matches; UTF-8 never holds this byte.
CUT = b"\xff"
#: Stands for the token before the first.
START = -1

_MATCH = regex.compile(SPLIT_PATTERN.replace(r"[^\s", f"[^{WHITE_SPACE}").replace(r"\s", f"[{WHITE_SPACE}]").replace(r"\S", f"[^{WHITE_SPACE}]"))
_WORD_START = re.compile(f" (?=[^{WHITE_SPACE}])")
#: White space in UTF-8, as numbers of one to three bytes; and the kinds of single bytes.
_WHITE = [int.from_bytes(c.encode()) for c in map(chr, range(0x3001)) if re.match(f"[{WHITE_SPACE}]", c)]
_IS_WHITE, _LEADS_WHITE = np.isin(np.arange(256), _WHITE), np.isin(np.arange(256), [w >> 8 * (1 + (w > 0xFFFF)) for w in _WHITE if w > 0xFF])
_IS_LETTER, _IS_OTHER = (np.array([bytes([b]).isalpha() == letter and b < 128 for b in range(256)]) for letter in (True, False))


def word_bounds(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where texts in UTF-8, laid end to end, can be cut without changing the matches of the split pattern.

    That is at ``ends`` (0 and the end of each text), at a space before anything but white space, and
    between an ASCII letter and another ASCII character.
    """
    after = np.append(data[1:], np.zeros(3, dtype=np.uint8))
    spaces = np.flatnonzero(data == ord(" "))
    following = after[spaces]
    white = _IS_WHITE[following]
    at = np.flatnonzero(_LEADS_WHITE[following])
    two = after[spaces[at]].astype(np.int32) << 8 | after[spaces[at] + 1]
    white[at] = np.isin(two, _WHITE) | np.isin(two << 8 | after[spaces[at] + 2], _WHITE)
    # White space that ends a text stays whole.
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[spaces[~white]] = True
    cut[ends[1:] - 1] = False
    cut[1:-1] |= _IS_LETTER[data[:-1]] & _IS_OTHER[data[1:]]
    cut[ends] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes and decodes with the ranks of one vocabulary file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.made_of: dict[int, list[int]] = {}
        self.prefix: dict[int, int | None] = {}
        self.forget()
        self.automaton = ahocorasick.Automaton()
        for token, i in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()

    def forget(self) -> None:
        """Begins with no words and pairs remembered, so that a worker kept for other work does not hold them."""
        self.pairs: dict[tuple[int, int], bool] = {}
        # The entry to take after a token, by that token and the longest entry at the position.
        self.fits = Memo(self.fit, REMEMBERED)
        # Ids of each stretch of text that follows a space.
        self.words = Memo(self.encode_word, REMEMBERED)
        # Ids of the words of texts that were encoded together: of the latest ones, and of those before them.
        self.together: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def merge(self, data: bytes, until: int = 1) -> list[int]:
        """The definition: merges the adjacent pair of lowest rank again and again, here until ``until`` parts are left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > until:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def halves(self, token: int) -> list[int]:
        """The two tokens whose merge makes this one; a single byte stays whole."""
        found = self.made_of.get(token)
        if found is None:
            found = self.made_of[token] = self.merge(self.tokens[token], 2)
        return found

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their bytes are encoded together.

        Their merges are undone, latest first.  Were the two parts that then
        touch mergeable earlier than the merge just undone, that merge would
        have joined the tokens instead.  Equal ranks merge from the left.
        """
        known = self.pairs.get((left, right))
        if known is not None:
            return known
        a, b, before = left, right, len(self.ranks)
        while known is None:
            if self.ranks.get(self.tokens[a] + self.tokens[b], len(self.ranks)) < before:
                known = False
            elif a > b and len(self.tokens[a]) > 1:
                before, a = a, self.halves(a)[1]
            elif len(self.tokens[b]) > 1:
                before, b = b + 1, self.halves(b)[0]
            elif len(self.tokens[a]) > 1:
                before, a = a, self.halves(a)[1]
            else:
                known = True
        if len(self.pairs) >= PAIRS:
            self.pairs.clear()
        self.pairs[left, right] = known
        return known

    def shorter(self, token: int) -> int | None:
        """The longest other vocabulary entry that this one begins with."""
        if token not in self.prefix:
            data = self.tokens[token]
            self.prefix[token] = next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), None)
        return self.prefix[token]

    def fit(self, left_and_longest: tuple[int, int | None]) -> int | None:
        """The longest entry that the second one begins with and that may follow the first; itself, if it may."""
        left, token = left_and_longest
        while token is not None and left != START and not self.compatible(left, token):
            token = self.shorter(token)
        return token

    def encode_bytes(self, data: bytes) -> list[int]:
        """The BPE encoding of one match of the split pattern."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        text, longest, fits, tokens = data.decode("latin-1"), self.automaton.iter_long, self.fits, self.tokens
        ids: list[int] = []
        dead: set[int] = set()  # positions from which no encoding continues
        at, size, left, found = 0, len(data), START, longest(text)
        last, token = next(found)
        while True:
            token = fits[left, token]
            if token is None:
                dead.add(at)
                token = ids.pop()
                at -= len(tokens[token])
                left = ids[-1] if ids else START
                token = self.shorter(token)
                continue
            end = at + len(tokens[token])
            if end in dead:
                token = self.shorter(token)
                continue
            ids.append(token)
            if end == size:
                return ids
            if end != last + 1:  # else the search goes on behind its latest match by itself
                found = longest(text, end)
            at, left = end, token
            last, token = next(found)

    def encode_matches(self, text: str) -> bytes:
        """Ids of a stretch of text, split by the pattern."""
        return array("I", [i for match in _MATCH.findall(text) for i in self.encode_bytes(match.encode("utf-8", "replace"))]).tobytes()

    def encode_word(self, word: str) -> bytes:
        """Ids of a space and the stretch of text after it; letters, and signs behind them, need no pattern."""
        letters = word.rstrip(punctuation)
        if not letters.isalpha():
            return self.encode_matches(" " + word)
        if letters != word:
            return self.words[letters] + array("I", self.encode_bytes(word[len(letters) :].encode())).tobytes()
        return array("I", self.encode_bytes(b" " + word.encode())).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers.

        A space before anything but white space always begins a new match, so
        the stretches between such spaces are encoded apart and remembered.
        """
        first, *rest = _WORD_START.split(text)
        return self.encode_matches(first) + b"".join(map(self.words.__getitem__, rest))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """``encode`` of each text in turn, faster where many words are new."""
        group, held = [], 0
        for text in texts:
            group.append(text.encode("utf-8", "replace"))
            held += len(text)
            if held > GROUP_CHARS:
                yield from self.encode_group(group)
                group, held = [], 0
        yield from self.encode_group(group)

    def encode_group(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of texts in UTF-8, each distinct word of which is encoded once."""
        ends = np.cumsum([0, *map(len, texts)])
        if not ends[-1]:
            yield from texts
            return
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        bounds = word_bounds(data, ends)
        words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        _, offsets, ids = pa.array(self.encode_words(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices).buffers()
        for a, b in pairwise(np.frombuffer(offsets, dtype=np.int64)[bounds.searchsorted(ends)].tolist()):
            yield ids[a:b].to_pybytes()

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of distinct stretches of text, which no match of the split pattern exceeds."""
        if len(self.together) > REMEMBERED // 2:
            self.older, self.together = self.together, {}
        ids, older = self.together, self.older
        new = set(words).difference(ids)
        again = new.intersection(older)
        ids.update(zip(again, map(older.__getitem__, again)))
        new = sorted(new.difference(again), key=len)
        short = bisect_left(new, SHORT, key=len)
        for at in range(0, short, SIDE_BY_SIDE):
            some = new[at : min(short, at + SIDE_BY_SIDE)]
            matches = [word if (text := word.decode()).removeprefix(" ").isalpha() else self.cut(text) for word in some]
            ids.update(zip(some, self.merge_all(matches)))
            if self.unmade:
                ids.update((word, self.encode_matches(word.decode())) for word, found in zip(some, matches) if not self.unmade.isdisjoint(found.split(CUT)))
        ids.update((word, self.encode_matches(word.decode())) for word in new[short:])
        found = [*map(ids.__getitem__, words)]
        for word in new[short:]:
            del ids[word]
        return found

    def cut(self, text: str) -> bytes:
        """A stretch of text with ``CUT`` between its matches."""
        return CUT.join([match.encode() for match in _MATCH.findall(text)])

    @cached_property
    def unmade(self) -> set[bytes]:
        """Vocabulary entries that merging does not lead to; they are only taken for a whole match."""
        entries = sorted(self.ranks, key=len)
        groups = [entries[at : at + SIDE_BY_SIDE] for at in range(0, len(entries), SIDE_BY_SIDE)]
        return {entry for group in groups for entry, ids in zip(group, self.merge_all(group)) if len(ids) != 4} - {CUT}

    @cached_property
    def joins(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that merge, as sorted numbers (see ``join``), and the tokens that they make."""
        made = {self.ranks[t[:i]] * self.none + self.ranks[t[i:]]: r for t, r in self.ranks.items() for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        keys = sorted(made)
        return np.array([*keys, np.iinfo(np.int64).max]), np.array([*map(made.get, keys), self.none], dtype=np.int32)

    @cached_property
    def none(self) -> int:
        """Stands for no token in arrays; greater than all tokens."""
        return max(self.tokens) + 1

    @cached_property
    def of_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """The token of each byte, and of each pair of bytes; ``none`` for ``CUT``."""
        single = np.array([*(self.ranks[bytes([b])] for b in range(CUT[0])), self.none], dtype=np.int32)
        return single, self.join(single[:, None], single[None, :]).astype(np.int32)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges to, which is its rank, too; ``none`` where it does not merge."""
        keys, made = self.joins
        pair = np.where((left == self.none) | (right == self.none), -1, left.astype(np.int64) * self.none + right)
        at = keys.searchsorted(pair)
        return np.where(keys[at] == pair, made[at], self.none)

    def merge_all(self, words: Sequence[bytes]) -> Iterator[bytes]:
        """The ids of each word.  Every step merges the first pair of lowest rank in each word that has one."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        width, column = sizes.max() + 2, np.arange(sizes.max() + 2)
        # A row holds ``CUT``, the bytes of its word, and ``CUT`` to its end.
        data = np.full((len(words), width), CUT[0], dtype=np.uint8)
        data[(column > 0) & (column <= sizes[:, None])] = np.frombuffer(b"".join(words), dtype=np.uint8)
        data, (single, double) = data.ravel(), self.of_bytes
        tokens, pairs = single[data], np.append(double[data[:-1], data[1:]], self.none)
        before, after = np.arange(len(tokens)) - 1, np.arange(len(tokens)) + 1
        rows, live = pairs.reshape(-1, width), np.arange(len(words))
        while len(live):
            at = live * width + rows[live].argmin(1)
            made = pairs[at]
            more = made < self.none
            live, at, made = live[more], at[more], made[more]
            gone, left = after[at], before[at]
            right = after[gone]
            tokens[at], tokens[gone], pairs[gone] = made, self.none, self.none
            after[at], before[right] = right, at
            pairs[at], pairs[left] = self.join(made, tokens[right]), self.join(tokens[left], made)
        kept = tokens != self.none
        ids, ends = tokens[kept].astype("<u4").tobytes(), (4 * kept.reshape(-1, width).sum(1)).tolist()
        return (ids[a:b] for a, b in pairwise(accumulate(ends, initial=0)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def load(path: str) -> Encoder:
    """The encoder of a rank file, whose lines hold a token in base64 and its rank; kept by each Python worker."""
    with open(path, "rb") as lines:
        return Encoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Encodes every whole text and decodes the ids again; see ``digest_tokens`` for the result.

    Null texts count as empty, null and repeated ids give a row each, and an empty table gives none.
    ``ranks`` must lie at the same path on every executor.
    """
    return digest_tokens(docs, lambda: load(ranks), id_col, text_col, keep_ids, lambda: load(ranks).forget())
