"""Phrases, token counts and shared conversation prefixes against brute force and the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from scoreline.llm import packing, phrases, prefixes, token_counts

RNG = random.Random(5)


# Phrases

def phrase_table(rows: list[tuple[str | None, str | None]], min_count: int, top: int) -> set[tuple]:
    found, total = Counter(), Counter()
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(low)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            found.update((lang, tuple(words[i : i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    candidates = {p: a for p, a in found.items() if a >= min_count and len(p[1]) > 1}
    contained = {
        (lang, part) for (lang, p), a in candidates.items() if len(p) == 3 for part in (p[:2], p[1:])
        if 2 * a >= candidates.get((lang, part), 3 * a)}
    best = defaultdict(list)
    for (lang, p), a in candidates.items():
        if (lang, p) not in contained:
            cuts = [(found[lang, p[:k]], found[lang, p[k:]]) for k in range(1, len(p))]
            score, k = min((10**6 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
            best[lang].append((-score, -a, " ".join(p).encode(), *cuts[k]))
    return {(lang, i, p.decode(), -a, left, right, total[lang], -score)
            for lang, rows in best.items() for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}


def phrase_rows() -> list[tuple[str | None, str | None]]:
    """Made up for the test: few words in many orders, all separators, nulls and repeated rows."""
    words = ["New", "York", "é", "of", "the", "a\x85b", "x-y", "İ", "q", "Z"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "!"]
    texts = ["".join(RNG.choice(words[: 4 + i % 7]) + RNG.choice(gaps) for _ in range(60)) for i in range(80)]
    return [(RNG.choice(["en", "fr", None, ""]), t) for t in texts] + [("en", texts[0])] * 12 + [("en", None), (None, ""), ("de", " . ")]


def test_phrases_match_brute_force(spark, monkeypatch):
    rows = phrase_rows()
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n long, phrase string")
    want = phrase_table(rows, 10, 15)
    assert len(want) > 40 and {tuple(r) for r in phrases.collocations(docs, top=15).collect()} == want
    assert phrases.collocations(docs.limit(0)).count() == 0
    words, texts = phrases._Words(), [text or "" for _, text in rows]
    whole = Counter(h for hashes, *_ in phrases._sequences(words, texts, "en") for h in hashes.tolist())
    monkeypatch.setattr(phrases, "SLICE", 50)  # sequences across slices are counted once
    assert Counter(h for hashes, *_ in phrases._sequences(words, texts, "en") for h in hashes.tolist()) == whole


# Token counts

def test_token_counts_match_the_library(spark, monkeypatch):
    """The texts are made up: random characters, long unbroken words, special strings, odd white space."""
    definition = packing.read_tokenizer(name="byte_bpe_50k.json")
    texts = [
        "", " ", "a", "aaaaaaa" * 400, "<|endoftext|>", "x<|endoftext|> y <|endoftext|><|endoftext|>", " \n\n  a", "it's WE'LL 's",
        "".join(RNG.choice("abcdefgh+/0123") for _ in range(20_000)), "é" * 3000, "漢字かな交じり文" * 300, "՘a 1\U000323b0x",
        "\x1c\x85   x", "  " * 3000, *("".join(chr(RNG.choice([RNG.randrange(32, 127), RNG.randrange(0x600), RNG.randrange(0x4E00, 0x9FFF)]))
                                               for _ in range(RNG.randrange(150))) for _ in range(300))]
    want = [len(e.ids) for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    docs = spark.createDataFrame([*enumerate(texts), (len(texts), None)], "doc_id int, text string")
    found = docs.select("doc_id", token_counts.tokens_of(docs.text, definition).alias("n")).orderBy("doc_id").collect()
    assert [r["n"] for r in found] == [*want, 0]
    monkeypatch.setattr(token_counts, "SLICE", 64)
    monkeypatch.setattr(token_counts, "CACHED_WORDS", 10)
    assert token_counts.TokenCounter(definition).count(texts).tolist() == want
    with pytest.raises(ValueError):
        token_counts.TokenCounter(packing.read_tokenizer())


# Conversations

def tree(conversations: dict[int, tuple]) -> set[tuple]:
    """The prefix tree of conversations given as sequences of (role, text)."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[conversations[c][:d]].append(c)
    children, saved, leaves = Counter(n[:-1] for n in members if n), Counter(), Counter()
    for node, own in members.items():
        words = len(re.findall("[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(own) - 1) * words
            leaves[node[:d]] += not children[node]
    return {(own[0], len(n), members[n[:-1]][0] if n else None, len(own), children[n], leaves[n], saved[n],
             hashlib.sha256(",".join(str(c) for c in own if len(conversations[c]) == len(n)).encode()).hexdigest())
            for n, own in members.items()}


@pytest.mark.parametrize("stretch", [1, 4096])
def test_prefix_tree_matches_brute_force(spark, monkeypatch, stretch):
    """Made-up chats: shared and branching beginnings over several rows of columns, copies, nulls and ties."""
    monkeypatch.setattr(prefixes, "STRETCH", stretch)
    rows = []
    for c in range(-3, 60):
        turns = [("user" if i % 2 else None, f"turn {i} {RNG.randrange(3) if i in (0, 5, 9, 17) else ''}") for i in range(RNG.choice([1, 3, 8, 9, 20]))]
        rows += [(c, None if i == 0 else i, role, text, 0) for i, (role, text) in enumerate(turns)]
    rows += [(r[0] + 5000, *r[1:]) for r in rows if r[0] < 20]
    rows += [(70, 1, "b", "y", 0), (70, 1, "a", "z", 0), (70, 1, "a", None, 0), (70, 1, "a", None, 0), (None, 1, "a", "b", 0)]
    RNG.shuffle(rows)
    chats = defaultdict(list)
    for c, turn, role, text, _ in rows:
        if c is not None:
            chats[c].append((turn is not None, turn or 0, role or "", text or ""))
    want = tree({c: tuple(t[2:] for t in sorted(turns)) for c, turns in chats.items()})
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    found = [tuple(r) for r in prefixes.prefix_tree(prefixes.numbered_turns(table)).collect()]
    assert len(found) == len(want) and set(found) == want
    assert prefixes.prefix_tree(prefixes.numbered_turns(table.limit(0))).count() == 0
