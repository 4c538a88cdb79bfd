"""Sentence pieces of whole texts, encoded and decoded, with giant texts spread over tasks.

The vocabulary merges pieces by rank, which looks sequential. But a sequence of pieces
is the right one exactly if every two neighbours are what merging their joint text
gives. So encoding is a best path through a lattice: an allowed pair of neighbours
weighs 0, any other minus infinity, and weights add up along a path. Only one path to
each place survives.

That makes it a parallel scan. A giant text is cut into chunks anywhere, even within a
word. The state at a cut is the piece that reaches over or up to it. For each chunk, a
transfer matrix tells which state on its left leads to which on its right; as only
weight 0 survives, it is kept as the set of such pairs. The matrices of a text combine
associatively, a few neighbours to a task, which settles the state at every cut. Then
each chunk finds its own pieces independently of the others.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from scoreline.llm.tables import read
from scoreline.session import checkpoint_dir

SPACE = "▁"
CHUNK = 1 << 16
CACHED_WORDS, CACHED_PAIRS = 300_000, 400_000
ROWS = 1000  # texts whose ids are held at once
SHORT_WORD = 48  # characters; longer words are rare and not worth keeping the paths to their beginnings
PIECE, BEGINNING = 1, 2
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
LONE = PIECE  # a character outside the vocabulary stands for itself
NEVER = float("inf")
State = tuple[str, int]  # a piece, and how many of its characters lie beyond the cut
START: State = ("", 0)
SPAN = 8  # neighbouring matrices multiplied in one task
MATRIX = "array<struct<a: string, i: int, b: string, j: int>>"


class Vocabulary:
    """Pieces, their merge scores and ids, read from a model file's content."""

    def __init__(self, model: bytes):
        source = SentencePieceProcessor(model_proto=model)
        usual = [i for i in range(source.vocab_size())
                 if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        self.ids = {source.id_to_piece(i): i for i in usual}
        self.ranks = {source.id_to_piece(i): -source.get_score(i) for i in usual}
        self.octets = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.touching = {pair for p in self.ids for pair in zip(p, p[1:])}  # no piece reaches across any other pair
        self.longest = max(map(len, self.ids), default=1)
        self.kinds = dict.fromkeys((p[:i] for p in self.ids for i in range(1, len(p))), BEGINNING)
        for p in self.ids:
            self.kinds[p] = self.kinds.get(p, 0) | PIECE
        for p in self.kinds:
            if len(p) == 1:
                self.kinds[p] |= PIECE
        self.pairs: dict[str, dict[str, bool]] = defaultdict(dict)
        self.count = 0
        self.known: dict[str, bytes] = {}
        self.packed = {p: self.pack([p]) for p in self.ids}
        self.unpacked = {ids: p for p, ids in self.packed.items()}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best pair, leftmost first, until none is left."""
        parts, rank = list(text), self.ranks.get
        costs = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while costs and (least := min(costs)) < NEVER:
            i = costs.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i:
                costs[i - 1] = rank(parts[i - 1] + parts[i], NEVER)
            if i < len(costs):
                costs[i] = rank(parts[i] + parts[i + 1], NEVER)
        return parts

    def apart(self, left: str, right: str) -> bool:
        """Weight 0 of a pair of neighbours: whether merging would leave them as they are."""
        found = not left or left + right not in self.ids and self.merged(left + right) == [left, right]
        if self.count < CACHED_PAIRS:
            self.count += 1
            self.pairs[left][right] = found
        return found

    def paths(self, text: str, state: State, stop: int) -> dict[int, str]:
        """The piece that ends at each place, for pieces that begin before ``stop`` and follow ``state``."""
        piece, start = state
        ends = {start: piece}
        size, kinds, pairs = len(text), self.kinds, self.pairs
        for at in range(start, stop):
            if (before := ends.get(at)) is None:
                continue
            apart = pairs[before]
            for end in range(at + 1, size + 1):
                part = text[at:end]
                kind = kinds.get(part, LONE if end == at + 1 else 0)
                if kind & PIECE and end not in ends:  # only one piece can end there
                    if (allowed := apart.get(part)) is None:
                        allowed = self.apart(before, part)
                    if allowed:
                        ends[end] = part
                if not kind & BEGINNING:
                    break
        return ends

    def path(self, text: str, state: State, end: int) -> list[str]:
        """Pieces from ``state`` to ``end``, traced back from there."""
        ends, out = self.paths(text, state, end), []
        while end > state[1]:
            out.append(ends[end])
            end -= len(ends[end])
        return out[::-1]

    def encode_short(self, word: str) -> bytes:
        """Ids of a short word's pieces, found from its last piece. Words that begin alike share the paths to there."""
        if (found := self.known.get(word)) is None:
            head, last = b"", len(word) - 1
            for start in range(max(0, len(word) - self.longest), len(word)):
                piece = word[start:]
                if start == last or piece in self.ids:
                    if not start:
                        break
                    head = self.known.get(word[:start]) or self.encode_short(word[:start])
                    before = self.unpacked.get(head[-4:]) or word[start - 1]
                    if (allowed := self.pairs[before].get(piece)) is None:
                        allowed = self.apart(before, piece)
                    if allowed:
                        break
            found = self.known[word] = head + (self.packed.get(piece) or self.pack([piece]))
        return found

    def encode_long(self, word: str) -> bytes:
        """Ids of a long word's pieces, each part that no piece reaches out of on its own."""
        cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in self.touching]
        parts = [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]
        return b"".join(self.encode_short(p) if len(p) <= SHORT_WORD else self.pack(self.path(p, START, len(p))) for p in parts)

    def pack(self, pieces: list[str]) -> bytes:
        """Ids of pieces as 32-bit integers; a character outside the vocabulary becomes its bytes."""
        ids: list[int] = []
        for p in pieces:
            ids += [self.ids[p]] if p in self.ids else [self.octets[b] for b in p.encode()]
        return np.array(ids, "<i4").tobytes()

    def words(self, text: str) -> list[str]:
        """Parts that no piece reaches across: each begins with the spaces before a word."""
        return WORD.findall(text)

    def encode_words(self, words: list[str]) -> bytes:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self.encode_short(word) if len(word) <= SHORT_WORD else self.encode_long(word)
        return b"".join(map(self.known.__getitem__, words))

    def _resets(self, text: str, stop: int) -> tuple[int, int] | None:
        """First and last place up to ``stop`` where a word begins, so that no piece reaches across."""
        found = [i for i in range(1, min(stop, self.longest * 64) + 1) if text[i : i + 1] == SPACE != text[i - 1]]
        first = found[0] if found else next(
            (i for i in range(1, stop + 1) if text[i : i + 1] == SPACE != text[i - 1]), None)
        if first is None:
            return None
        last = next(i for i in range(stop, 0, -1) if text[i : i + 1] == SPACE != text[i - 1])
        return first, last

    def transfer(self, before: str, body: str, after: str, first: bool) -> list[tuple[State, State]]:
        """Pairs of states at a chunk's two cuts that some path of weight 0 connects."""
        text, cut = body + after, len(body)
        entries = [START] if first else [
            (piece, over) for i in range(1, len(before) + 1) for over in range(self.longest - i + 1)
            if over <= len(text) and ((piece := before[-i:] + text[:over]) in self.ids or len(piece) == 1)]
        resets = self._resets(text, cut)

        def exits(state: State, origin: int) -> list[State]:
            ends = self.paths(text[origin:], state, cut - origin)
            return [(p, end + origin - cut) for end, p in ends.items() if end + origin >= cut and p]

        if resets is None or any(over > resets[0] for _, over in entries):
            return [(e, x) for e in entries for x in exits(e, 0)]
        right = exits(START, resets[1]) if resets[1] < cut else None
        pairs = []
        for e in entries:  # all words from the first reset on are the same for every entry
            ends = self.paths(text[: resets[0]], e, resets[0])
            if resets[0] in ends:
                last = right if right is not None else [(ends[resets[0]], 0)] if resets[0] == cut else [
                    (self.path(text[:cut], (ends[resets[0]], resets[0]), cut)[-1], 0)]
                pairs += [(e, x) for x in last]
        return pairs

    def encode_chunk(self, body: str, after: str, entry: State, exit_: State) -> bytes:
        """Ids of the pieces that begin in a chunk, given the states at its cuts."""
        text, end = body + after, len(body) + exit_[1]
        resets = self._resets(text, len(body))
        if resets is None or entry[1] > resets[0]:
            return self.pack(self.path(text, entry, end))
        head = self.pack(self.path(text[: resets[0]], entry, resets[0]))
        tail = self.path(text[resets[1] :], START, end - resets[1]) if end > resets[1] else []
        return head + self.encode_words(self.words(text[resets[0] : resets[1]])) + self.pack(tail)


def joined(left: set[tuple], right: set[tuple]) -> set[tuple]:
    """Product of two transfer matrices; it is associative."""
    on: dict = {}
    for a, b in right:
        on.setdefault(a, []).append(b)
    return {(a, c) for a, b in left for c in on.get(b, ())}


def states_at_cuts(matrices: list[set[tuple[State, State]]], entry: State, exit_: State) -> list[State]:
    """The state after each of some neighbouring chunks: those on the only path through their matrices."""
    ahead: list[set] = [set()] * len(matrices)
    wanted = {exit_}
    for i in range(len(matrices) - 1, -1, -1):
        ahead[i] = {(a, b) for a, b in matrices[i] if b in wanted}
        wanted = {a for a, _ in ahead[i]}
    out, state = [], entry
    for pairs in ahead:
        state = next(b for a, b in sorted(pairs) if a == state)
        out.append(state)
    return out


def _matrix(pairs: list[dict]) -> set[tuple[State, State]]:
    return {((p["a"], p["i"]), (p["b"], p["j"])) for p in pairs}


def chunk_states(matrices: DataFrame) -> DataFrame:
    """The states before (a, i) and after (b, j) each chunk, from a table of _row, number and matrix.

    Going up, each task multiplies at most SPAN neighbouring matrices, until a text has one.
    Going down, each span's states settle those of the chunks or spans in it. So no task
    sees all chunks of a text.
    """
    levels = [matrices.checkpoint()]
    span = F.floor(F.col("number") / SPAN).cast("int")
    last = levels[0].agg(F.max("number")).first()[0] or 0

    def product(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = reduce(joined, map(_matrix, rows.sort_values("number")["matrix"]))
        return pd.DataFrame({"_row": rows["_row"][:1], "number": rows["number"][:1] // SPAN, "matrix": [
            [{"a": a, "i": i, "b": b, "j": j} for (a, i), (b, j) in sorted(pairs)]]})

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        entry, exit_ = ((rows[piece].iloc[0], int(rows[over].iloc[0])) for piece, over in ("ai", "bj"))
        after = states_at_cuts([_matrix(m) for m in rows["matrix"]], entry, exit_)
        before = [entry, *after[:-1]]
        return pd.DataFrame({
            "_row": rows["_row"], "number": rows["number"], "a": [s[0] for s in before], "i": [s[1] for s in before],
            "b": [s[0] for s in after], "j": [s[1] for s in after]})

    while last:
        levels.append(levels[-1].groupBy("_row", span).applyInPandas(product, f"_row long, number int, matrix {MATRIX}").checkpoint())
        last //= SPAN
    # A whole text begins with nothing before it and has one way to end.
    states = levels.pop().select("_row", "number", F.inline("matrix")).where((F.col("a") == START[0]) & (F.col("i") == START[1]))
    for level in reversed(levels):
        states = level.withColumn("_span", span).join(states.withColumnRenamed("number", "_span"), ["_row", "_span"]).groupBy(
            "_row", "_span").applyInPandas(settle, "_row long, number int, a string, i int, b string, j int")
    return states


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> Vocabulary:
    """One vocabulary per Python worker, kept from task to task."""
    return Vocabulary(model)


@lru_cache(maxsize=1)
def _texts(model: bytes) -> list[bytes]:
    """What each id stands for; control ids stand for nothing."""
    source = SentencePieceProcessor(model_proto=model)
    return [
        bytes([int(source.id_to_piece(i)[1:-1], 16)]) if source.is_byte(i)
        else b"" if source.is_control(i) or source.is_unknown(i) or source.is_unused(i)
        else source.id_to_piece(i).replace(SPACE, " ").encode()
        for i in range(source.vocab_size())]


def _marked(text: str) -> str:
    return SPACE + text.replace(" ", SPACE) if text else ""


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (batch.slice(i, ROWS) for batch in batches for i in range(0, len(batch), ROWS))


def _encode(text: Column, model: bytes) -> Column:
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(model)
        for texts in _slices(batches):
            found = [vocabulary.encode_words(vocabulary.words(_marked(t.as_py() or ""))) for t in texts]
            ends = np.cumsum([0, *map(len, found)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
        vocabulary.known.clear()  # idle workers keep no words

    return encode(text)


def _encode_giants(docs: DataFrame, model: bytes, chunk: int) -> DataFrame:
    """doc_id, text and ids of texts that span several chunks; each chunk is a row of its own, in any task."""
    checkpoint_dir(docs.sparkSession)
    docs = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reach = _vocabulary(model).longest
        for batch in batches:
            for row, text in zip(batch["_row"], batch["text"]):
                marked = _marked(text)
                starts = range(0, len(marked), chunk)
                yield pd.DataFrame({
                    "_row": row, "number": range(len(starts)), "before": [marked[max(0, i - reach) : i] for i in starts],
                    "body": [marked[i : i + chunk] for i in starts],
                    "after": [marked[i + chunk : i + chunk + reach] for i in starts]})

    chunks = docs.select("_row", "text").mapInPandas(
        cut, "_row long, number int, before string, body string, after string"
    ).repartition("_row", "number").checkpoint()

    @F.pandas_udf(MATRIX)
    def transfer(before: pd.Series, body: pd.Series, after: pd.Series, number: pd.Series) -> pd.Series:
        vocabulary = _vocabulary(model)
        return pd.Series([
            [{"a": a, "i": i, "b": b, "j": j} for (a, i), (b, j) in vocabulary.transfer(x, y, z, n == 0)]
            for x, y, z, n in zip(before, body, after, number)])

    states = chunk_states(chunks.select("_row", "number", transfer("before", "body", "after", "number").alias("matrix")))

    @F.pandas_udf("array<int>")
    def encode(body: pd.Series, after: pd.Series, a: pd.Series, i: pd.Series, b: pd.Series, j: pd.Series) -> pd.Series:
        vocabulary = _vocabulary(model)
        return pd.Series([
            np.frombuffer(vocabulary.encode_chunk(x, y, (p, q), (r, s)), "<i4") for x, y, p, q, r, s in zip(body, after, a, i, b, j)])

    parts = chunks.join(states, ["_row", "number"]).select("_row", "number", encode("body", "after", "a", "i", "b", "j").alias("ids"))
    whole = parts.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("number", "ids"))).alias("parts"))
    return docs.join(whole, "_row").select("doc_id", "text", F.flatten("parts.ids").alias("ids"))


def encode_documents(docs: DataFrame, model: bytes, chunk: int = CHUNK) -> DataFrame:
    """doc_id, text and the ids of its pieces, for every document. A null or empty text has none."""
    docs = docs.select("doc_id", "text")
    giant = F.coalesce(F.length("text"), F.lit(0)) >= chunk  # one character more is put in front
    short = docs.where(~giant).select("doc_id", "text", _encode(F.col("text"), model).alias("ids"))
    return short.unionByName(_encode_giants(docs.where(giant), model, chunk))


def decoded(ids: Column, model: bytes) -> Column:
    """The text that ids stand for."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = _texts(model)

        def text(ids: pa.Array) -> str:
            parts = (ids.slice(i, CHUNK).to_numpy().tolist() for i in range(0, len(ids), CHUNK))
            return b"".join(b"".join(map(texts.__getitem__, part)) for part in parts).decode(errors="replace")[1:]

        for rows in _slices(batches):
            yield pa.array([text(ids.values) for ids in rows], pa.string())

    return decode(ids)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Content of a model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text again."""
    model = read_model()
    encoded = encode_documents(read(spark, root, "documents"), model)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
        (decoded(F.col("ids"), model) == F.coalesce("text", F.lit(""))).alias("round_trip"))
