"""Token counts of whole texts for byte-level pair vocabularies, by rank-synchronous merging.

A text is cut into words by the vocabulary's own rule. The words not met before are
held together as one ragged array of symbols, at first their bytes. In every round each
word merges its lowest-ranked pair, at all places at once; what is left when no word
has a pair to merge are its tokens. Words recur, so their counts are remembered.

A merged pair is only ever part of pairs that rank after it, so merging a pair at all
its places at once gives the same tokens as merging one place after another.
"""

from __future__ import annotations

import heapq
import json
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scoreline.llm.packing import read_tokenizer
from scoreline.llm.tables import read

LIMIT = 1024
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: No word reaches across such a place, so long texts may be cut there.
CUT = regex.compile(r"\S(?= \S)")
SLICE = 1 << 20  # characters whose words are held at a time
LONG_WORD = 1024  # bytes from which a word is merged by itself
CACHED_WORDS = 1_000_000
NONE = 1 << 40  # rank of pairs that never merge


@lru_cache(maxsize=1)
def _unassigned() -> np.ndarray:
    """Whether a character has no meaning in this Python's Unicode version; libraries may differ on those."""
    return np.array([unicodedata.category(chr(c)) == "Cn" for c in range(sys.maxunicode + 1)])


def _alternate(at: np.ndarray, touching: np.ndarray) -> np.ndarray:
    """Of places that overlap (a symbol three times and more in a row), every other one from the left."""
    n = np.arange(len(at))
    first = np.maximum.accumulate(np.where(np.concatenate([[False], touching]), 0, n))
    return at[(n - first) % 2 == 0]


class TokenCounter:
    """Number of tokens of texts, as the tokenizers library gives them for ``definition``."""

    def __init__(self, definition: str):
        rules = json.loads(definition)
        model, cut, added = rules["model"], rules["pre_tokenizer"] or {}, rules["added_tokens"]
        plain = not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
        if (model["type"], cut.get("type"), cut.get("use_regex"), cut.get("add_prefix_space"), rules["normalizer"], plain) != (
                "BPE", "ByteLevel", True, False, None, True):
            raise ValueError("not a plain byte-level pair vocabulary")
        self.cut = Tokenizer.from_str(definition).pre_tokenizer
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in added) or r"(?!)")
        # Printable bytes stand for themselves in the vocabulary, the others for characters from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        names = {b: chr(b) for b in printable} | {
            b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in printable)}
        ids, self.size = model["vocab"], max(model["vocab"].values()) + 1
        self.bytes = np.array([ids[names[b]] for b in range(256)])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs])
        self.merged = np.array([ids[a + b] for a, b in pairs])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.known: dict[str, int] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NONE)

    def _merge_words(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word, all words merging one pair a round."""
        sizes = np.array([len(w) for w in words])
        symbols = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        tokens, of = sizes.copy(), np.arange(len(words))
        ranks = self._ranks(symbols, np.append(symbols[1:], 0))
        ranks[np.cumsum(sizes) - 1] = NONE
        while len(of):
            lowest = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            busy = lowest < NONE
            if not busy.all():  # finished words leave
                stay = np.repeat(busy, sizes)
                symbols, ranks, of, sizes, lowest = symbols[stay], ranks[stay], of[busy], sizes[busy], lowest[busy]
                if not len(of):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            at = _alternate(at, at[1:] == at[:-1] + 1)
            symbols[at] = self.merged[ranks[at]]
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(sizes) - 1] = True
            last[at] = last[at + 1]
            sizes -= np.bincount(np.searchsorted(np.cumsum(sizes), at, "right"), minlength=len(sizes))
            symbols, ranks, last = (np.delete(x, at + 1) for x in (symbols, ranks, last))
            at -= np.arange(len(at))
            at = np.concatenate([at, at[at > 0] - 1])
            ranks[at] = np.where(last[at], NONE, self._ranks(symbols[at], symbols[np.minimum(at + 1, len(symbols) - 1)]))
            tokens[of] = sizes
        return tokens

    def _merge_long(self, word: bytes) -> int:
        """Tokens of one long word. Places wait by rank, so a round looks only at those that it merges."""
        symbols = np.append(self.bytes[np.frombuffer(word, np.uint8)], 0)
        end = tokens = len(word)
        after, before = np.arange(1, end + 2), np.arange(-1, end)
        ranks = np.full(end + 1, NONE)
        waiting: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []

        def place(at: np.ndarray) -> None:
            ranks[at] = np.where(after[at] < end, self._ranks(symbols[at], symbols[after[at]]), NONE)
            at = at[ranks[at] < NONE]
            at = at[np.argsort(ranks[at], kind="stable")]
            values, first = np.unique(ranks[at], return_index=True)
            for rank, part in zip(values.tolist(), np.split(at, first[1:])):
                if rank not in waiting:
                    waiting[rank] = []
                    heapq.heappush(heap, rank)
                waiting[rank].append(part)

        place(np.arange(end))
        while heap:
            rank = heapq.heappop(heap)
            at = np.unique(np.concatenate(waiting.pop(rank)))
            at = at[ranks[at] == rank]
            at = _alternate(at, after[at[:-1]] == at[1:])
            gone = after[at]
            symbols[at], ranks[gone], after[at] = self.merged[rank], NONE, after[gone]
            before[after[at]] = at
            tokens -= len(at)
            place(np.unique(np.concatenate([at, before[at][before[at] >= 0]])))
        return tokens

    def _words(self, text: str) -> list[str]:
        if text.isascii() or not _unassigned()[np.frombuffer(text.encode("utf-32-le"), "<u4")].any():
            return WORD.findall(text)
        return [text[a:b] for _, (a, b) in self.cut.pre_tokenize_str(text)]

    def _parts(self, texts: list[str]) -> Iterator[tuple[int, str]]:
        """Texts without special tokens, in parts that may be cut into words by themselves."""
        for i, text in enumerate(texts):
            for part in self.special.split(text):
                at = 0
                while len(part) - at > SLICE and (cut := CUT.search(part, at + SLICE)):
                    yield i, part[at : cut.end()]
                    at = cut.end()
                yield i, part[at:]

    def count(self, texts: list[str]) -> np.ndarray:
        tokens = np.array([len(self.special.findall(t)) for t in texts], np.int64)
        held: list[tuple[int, list[str]]] = []
        room = SLICE

        def settle() -> None:
            new = [w for w in set().union(*(words for _, words in held)) if w not in self.known]
            short = [w.encode() for w in new if len(w) <= LONG_WORD]
            counts = iter(self._merge_words(short).tolist() if short else [])
            found = {w: next(counts) if len(w) <= LONG_WORD else self._merge_long(w.encode()) for w in new}
            self.known.update(found)
            for i, words in held:
                tokens[i] += sum(map(self.known.__getitem__, words))
            held.clear()
            if len(self.known) > CACHED_WORDS:
                self.known.clear()

        for i, part in self._parts(texts):
            held.append((i, self._words(part)))
            room -= len(part)
            if room <= 0:
                settle()
                room = SLICE
        settle()
        return tokens


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    """One counter per Python worker, kept from task to task."""
    return TokenCounter(definition)


def tokens_of(text: Column, definition: str) -> Column:
    """Number of tokens of a text. Null counts as empty; special strings in a text count as their token."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            yield pd.Series(_counter(definition).count([t or "" for t in series]))

    return count(text)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over ``LIMIT`` tokens. Repeated rows are counted each."""
    found = read(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens_of(F.col("text"), read_tokenizer(name="byte_bpe_50k.json")).alias("n_tokens"))
    return found.withColumn("over_limit", F.col("n_tokens") > LIMIT)
