"""Text jobs against brute force, round trips and held-out labels, on small rows built here and on the test tables."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from scoreline.llm import (
    chain, language, license_rules, licenses, lines, neighbours, packing, pieces, quality, simhash, substring, toxicity)
from conftest import data_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, text_hash string, n_words int"
RNG = random.Random(11)
WORDS = ["".join(RNG.choice("abcdeéß") for _ in range(RNG.randint(1, 7))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", ". ", "\t"]) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Made up for the tests: nulls, blanks, copies, a near copy, shared lines and passages, and one long text."""
    passage = " ".join(WORDS[:60])
    shared = "one line here\nand the next line\nand a third"
    return [
        None, "", "   \n\t", "a", "a b", "12 34 !!", prose(300, 1), prose(300, 1), prose(300, 1) + " end", prose(80, 2),
        prose(50, 3) + passage + prose(50, 4), passage, prose(20, 5) + "\n" + shared, shared + "\n" + prose(20, 6),
        "x " * 200, "line\nline\nline\nline", "Licensed under the MIT License. The mit  license, again", prose(6000, 7),
        "\x1c odd spaces here \x85 İstanbul ŞŞ", "unbroken" * 900,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """The odd texts with null and repeated ids, repeated rows, and columns whose names the jobs use themselves."""
    rows = [(i, t, "xx" if i % 2 else None, None, -1, 0.5, "h", 3) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[6], (None, prose(90, 8), *rows[0][2:]), (3, "another a", *rows[3][2:])], SCHEMA)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, name: str, root: str = "sf0.01"):
    return spark.read.parquet(os.path.join(data_root(root), f"{name}.parquet"))


# Chains

def chain_scores(odds, move):
    """Score of every labelling of one sequence."""
    for y in itertools.product((0, 1), repeat=len(odds)):
        yield y, sum(o * a for o, a in zip(odds, y)) + sum(move[a, b] for a, b in zip(y, y[1:]))


def test_chain_decoding_matches_enumeration():
    rng = np.random.default_rng(0)
    lengths, move = np.array([3, 0, 6, 1, 5]), rng.normal(size=(2, 2))
    odds = rng.normal(size=lengths.sum())
    marginal, best = chain.marginals(odds, move, lengths), chain.viterbi(odds, move, lengths)
    for end, n in zip(np.cumsum(lengths), lengths):
        own = list(chain_scores(odds[end - n : end], move))
        assert best[end - n : end].tolist() == [bool(v) for v in max(own, key=lambda s: s[1])[0]]
        for i in range(n):
            yes, no = (sum(math.exp(s) for y, s in own if y[i] == v) for v in (1, 0))
            assert marginal[end - n + i] == pytest.approx(math.log(yes / no))


# Language

def test_language_gradients_match_differences():
    rng = np.random.default_rng(1)
    p = {k: v.astype(float) for k, v in language._initial(3, rng).items()}
    codes, target = rng.integers(0, 256, (5, 4)).astype(np.uint8), np.array([0, 1, 2, 1])

    def loss(q):
        found = language._position_probabilities(q, language._run(q, "0", codes), language._run(q, "1", codes))
        return -np.log(found[target, :, np.arange(4)]).mean()

    for name, grad in language._gradients(p, codes, target).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        up, down = ({**p, name: p[name] + step * (np.arange(grad.size).reshape(grad.shape) == np.ravel_multi_index(at, grad.shape))}
                    for step in (0.01, -0.01))
        assert grad[at] == pytest.approx((loss(up) - loss(down)) / 0.02, rel=1e-3)


def test_languages_of_held_out_documents(spark, docs):
    known = {r["doc_id"]: r["lang"] for r in table(spark, "documents").select("doc_id", "lang").collect()}
    found = language.document_languages(spark, data_root("sf0.01")).collect()
    held = [r for r in found if r["held_out"]]
    assert len(found) == len(known) and all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in found)
    assert sum(r["lang_pred"] == known[r["doc_id"]] for r in held) >= 0.97 * len(held)
    model = {"languages": [], "weights": {}}
    assert {r[0]["lang"] for r in docs.select(language.language_of(docs.text, model)).collect()} == {"und"}
    model = language.train([prose(50, 1), "zzz yyy " * 20], ["a", "z"], steps=5)
    rows = docs.select("text", language.language_of(docs.text, model).alias("f")).collect()
    assert all((r["f"]["lang"] == "und") == (not re.search(r"[^\W\d_]", r["text"] or "")) for r in rows)
    assert all(0 <= r["f"]["score"] <= 1 for r in rows)


def test_null_ids_are_predicted_and_nothing_is_toxic_without_labels(spark, tmp_path):
    rows = [(None, "one text"), (1, "another"), (2, None), (2, "another")]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert language.document_languages(spark, str(tmp_path)).where("lang_pred = 'en'").count() == 3
    assert [r["predicted"] for r in toxicity.document_toxicity(spark, str(tmp_path)).collect()] == [0] * 4


# Licences

def test_license_phrases_match_brute_force(docs):
    found = {(r["doc_id"], r["n_words"], tuple(d["start"] for d in r["found"] if d["rank"] == 0)) for r in licenses.scan(docs).collect()}
    want = set()
    for r in docs.collect():
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r["text"] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = [i for p in licenses.PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        want.add((r["doc_id"], len(words), tuple(sorted(places))))
    assert found == want


def test_contained_mentions_are_suppressed(spark):
    texts = ["Licensed under the Apache License, Version 2.0", "GPLv3 or later", "(c) all rights reserved", "SPDX-License-Identifier: MIT"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = {r["doc_id"]: r["resolved"]["labels"] for r in licenses.scan(docs).collect()}
    assert [sorted(labels[i]) for i in range(4)] == [["apache"], ["gpl"], ["all-rights-reserved"], ["mit"]]


def test_license_rules_can_match_where_their_keyword_stands():
    rules = [line.split(" ", 2) for line in license_rules.RULES.strip().splitlines() if line[0] in "123"]
    assert len(rules) > 190
    for _, keywords, expression in rules:
        plain = set(re.findall(r"[a-z0-9]+", re.sub(r"licen\[cs\]ed", "licensed", expression)))
        assert plain & set(keywords.split("|")), expression


# Quality

def test_quality_counts_match_brute_force():
    model = quality.train([prose(60, 1), "# $ % & " * 20], [1, 0])
    texts = [t or "" for t in odd_texts()]
    for text, row in zip(texts, quality.assess(model, texts).itertuples()):
        words = split(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        own = [line for line in text.split("\n") if split(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(own) - len(set(own)), len(repeated))


def test_line_measures_do_not_depend_on_length():
    short, *longer = quality._line_features(["Ab" * n for n in (16, 64, 5000)], [1] * 3)
    assert all((row == short).all() for row in longer)


def test_good_documents_are_kept(spark):
    good = {r["doc_id"]: r["quality"] for r in table(spark, "labels").collect()}
    kept = [(good[r["doc_id"]], r["kept"]) for r in quality.document_quality(spark, data_root("sf0.01")).collect()
            if r["doc_id"] in good and not r["base_failed"]]
    assert np.mean([k for g, k in kept if g]) > 0.97
    assert np.mean([k for g, k in kept if not g]) < 0.1


def test_only_the_menu_between_paragraphs_is_boilerplate(spark):
    model = quality.fit(table(spark, "documents"), table(spark, "labels"))
    before = ["The committee met on Tuesday to discuss the plans for the new bridge over the river.",
              "Work would begin in the early spring of the following year, or so it was agreed."]
    menu = ["HOME | NEWS | $$$", "LOGIN | SIGN UP #", "SHARE * * * | 100%"]
    after = ["Nobody had expected the old mill to be repaired before the end of the summer."]
    words = [sum(len(line.split()) for line in part) for part in (before + after, menu)]
    found = quality.assess(model, ["\n".join(before + menu + after), "\n".join(before + after), "\n".join(menu)])
    assert found["content_share"].tolist() == pytest.approx([words[0] / sum(words), 1, 0])


# Toxicity

def test_toxicity_of_held_out_documents(spark):
    toxic = {r["doc_id"]: r["toxic"] for r in table(spark, "labels", "sf0.1").collect()}
    rows = [(toxic[r["doc_id"]], r) for r in toxicity.document_toxicity(spark, data_root("sf0.1")).collect()
            if r["held_out"] and r["doc_id"] in toxic]
    assert np.mean([r["predicted"] for label, r in rows if label]) > 0.8
    assert np.mean([r["predicted"] for label, r in rows if not label]) < 0.01


def test_toxic_spans_are_offsets_into_the_text(docs):
    # The texts and the insult are made up for this test.
    clean = [prose(40, i) for i in range(80)]
    model = toxicity.train(clean + [f"{t} Blockhead {t}" for t in clean], [0] * 80 + [1] * 80)
    scores, spans = toxicity.assess(model, ["", "İ BLOCKHEAD, you", prose(40, 99)])
    assert spans[1] == [(2, 11)] and not spans[0] and not spans[2]
    assert scores[1] >= 0.5 > max(scores[0], scores[2])
    assert docs.select(toxicity.toxicity_of(docs.text, model)).count() == docs.count()


# Nearest neighbours

def test_neighbours_reach_most_of_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    vectors = {i: (centres[i % 40] + 0.5 * rng.normal(size=16)).astype(np.float32).tolist() for i in range(3000)}
    vectors |= {i: vectors[1] for i in range(100, 900, 3)}
    odd = {9001: None, 9002: [0.0] * 16, 9003: [None] * 16, 9004: [float("nan")] * 16, 9005: [float("inf")] * 16, 9006: []}
    table = spark.createDataFrame(list({**vectors, **odd}.items()), "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    ids, all_ = np.array(list(vectors)), np.array(list(vectors.values()), float)
    all_ /= np.linalg.norm(all_, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 100):
        score = all_ @ all_[q]
        order = [int(ids[i]) for i in np.lexsort((ids, -score.round(12))) if ids[i] != q][:5]
        assert len(found[q]) == 5 and all(s == pytest.approx(score[v]) for v, s in found[q])
        hits += len(set(order) & {v for v, _ in found[q]})
    assert hits >= 0.9 * 5 * 30
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_are_reached_over_hundreds_of_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 25)
    vectors = np.random.default_rng(6).normal(size=(10_000, 64)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = defaultdict(set)
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0")).collect():
        found[r["query_id"]].add(r["vec_id"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    order = np.argsort(-(unit[::20] @ unit.T), axis=1)[:, 1:6]
    assert np.mean([len(found[20 * i] & set(own.tolist())) / 5 for i, own in enumerate(order)]) >= 0.9


# Packing

@pytest.mark.parametrize("counts", [
    {}, {1: 1}, {2048: 5}, {1: 5000}, {700: 1000, 650: 900, 1300: 50, 1: 3},
    dict(Counter(random.Random(4).randint(1, 2048) for _ in range(20_000)))])
def test_plans_place_every_piece_once(counts):
    numbers, filled = Counter(), Counter()
    for length, first, n, each, sequence, offset in packing.plan(counts):
        assert first == numbers[length] and n % each == 0
        numbers[length] += n
        for s in range(sequence, sequence + n // each):
            assert filled[s] == offset
            filled[s] += each * length
    assert numbers == Counter(counts) and max(filled.values(), default=0) <= 2048
    if len(counts) > 1000:
        assert len(filled) <= 1.01 * sum(k * n for k, n in counts.items()) / 2048


def test_packed_pieces_hold_the_tokenizer_ids(docs):
    definition = packing.read_tokenizer()
    reference, found, places = Tokenizer.from_str(definition), Counter(), defaultdict(list)
    for r in packing.pack(docs, definition, 256).collect():
        found[r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]] += 1
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    want = Counter()
    for r in docs.collect():
        ids = [*reference.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        for i in range(0, len(ids), 256):
            part = ids[i : i + 256]
            want[r["doc_id"], i // 256, i, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert found == want
    for own in places.values():
        assert [o for o, _ in sorted(own)] == [0, *itertools.accumulate(n for _, n in sorted(own))][:-1]
        assert sum(n for _, n in own) <= 256


# Near duplicates

def test_codeword_numbers_meet_for_values_one_bit_apart():
    values = np.random.default_rng(3).integers(0, 1 << 23, 500)
    keys = simhash.golay_keys(values)
    for bit in range(23):
        for a, b in zip(keys, simhash.golay_keys(values ^ 1 << bit)):
            assert set(a[a >= 0]) & set(b[b >= 0])


def plain_fingerprint(text: str | None) -> int:
    words = split("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark, docs):
    rows = docs.collect()
    prints = [plain_fingerprint(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, j in itertools.combinations(range(len(rows)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group[i] = group[j] = min(group[i], group[j])
    first = {g: min((r["doc_id"] for r, own in zip(rows, group) if own == g and r["doc_id"] is not None), default=None) for g in group}
    want = Counter((r["doc_id"], p, first[g]) for r, p, g in zip(rows, prints, group))
    found = Counter((r["doc_id"], r["fingerprint"] % (1 << 64), r["first"]["doc_id"]) for r in simhash.near_duplicates(docs).collect())
    assert found == want
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_dense_groups_of_fingerprints_are_linked(spark):
    near = [5 ^ 1 << i ^ 1 << j for i in range(0, 64, 3) for j in range(i)]
    far = np.random.default_rng(4).integers(0, 1 << 62, 300).tolist()
    table = spark.createDataFrame([(v if v < 1 << 63 else v - (1 << 64),) for v in {*near, *far}], "fingerprint long")
    linked = {v for r in simhash._links(table).collect() for v in (r["src"] % (1 << 64), r["dst"] % (1 << 64))}
    assert linked == set(near)


# Repeated lines and passages

def test_repeated_runs_of_lines(docs):
    rows = sorted({(r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or "") for r in docs.collect() if r["text"] is not None})
    # Texts that share an id count in order of their hash; here they have no line in common.
    seen, want = set(), {}
    for named, doc_id, text in rows:
        own = text.split("\n")
        filled, gone = [i for i, line in enumerate(own) if re.search(r"\S", line, re.ASCII)], set()
        for a, b in zip(filled, filled[1:]):
            if (own[a], own[b]) in seen:
                gone |= {a, b}
            seen.add((own[a], own[b]))
        for i in filled:
            if own[i] in seen and (len(filled) == 1 or len(split(own[i])) >= lines.LONG_WORDS):
                gone.add(i)
            seen.add(own[i])
        want[doc_id if named else None, text] = "\n".join(line for i, line in enumerate(own) if i not in gone)
    done = lines.without_repeated_lines(docs)
    assert done.columns == [*docs.columns, "_deleted_lines"] and done.count() == docs.count()
    assert Counter((r["doc_id"], r["text"]) for r in done.collect() if r["text"] is not None) == Counter(
        (r["doc_id"], want[r["doc_id"], r["text"]]) for r in docs.collect() if r["text"] is not None)


def test_long_lines_and_whole_documents_go_without_a_neighbour(spark):
    long, short = " ".join(WORDS[:12]), "two words"
    texts = [f"{short}\n{long}\nfirst", f"second\n{long}\nthird", long, f"fourth\n{short}\nfifth", f"\n{short}", "sixth", "sixth"]
    done = lines.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["_deleted_lines"] for r in done.orderBy("doc_id").collect()] == [[], [1], [0], [], [1], [], [0]]


@pytest.mark.parametrize("block", [substring.TEXT_BLOCK, 50])
def test_repeated_windows_match_brute_force(docs, block, monkeypatch):
    monkeypatch.setattr(substring, "TEXT_BLOCK", block)
    rows = docs.collect()
    often = Counter(tuple(w[i : i + 35]) for r in rows for w in [split(r["text"])] for i in range(len(w) - 34))
    want = Counter()
    for r in rows:
        words = split(r["text"])
        gone = {i + k for i in range(len(words) - 34) if often[tuple(words[i : i + 35])] > 1 for k in range(35)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want[r["doc_id"], len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    done = substring.without_repeated_passages(docs)
    assert Counter((r["doc_id"], *r["_cut"]) for r in done.collect()) == want


def test_copies_of_a_row_share_its_windows(spark):
    rows = spark.createDataFrame([(1, prose(200, 1))], "doc_id long, text string")
    for copies in (2, 60):
        own = rows.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("n").repartition(copies)
        found = substring.repeated_windows(own).collect()
        assert [len(r["starts"]) + len(r["settled"]) for r in found] == [200 - substring.WINDOW + 1]


# Sentence pieces

def test_pieces_match_the_library_whole_and_in_chunks(docs):
    model = pieces.read_model()
    reference = SentencePieceProcessor(model_proto=model)
    want = Counter((r["doc_id"], tuple(reference.encode(r["text"] or ""))) for r in docs.collect())
    for chunk in (pieces.CHUNK, 40):
        found = pieces.encode_documents(docs, model, chunk)
        assert Counter((r["doc_id"], tuple(r["ids"])) for r in found.collect()) == want
        texts = found.select("text", pieces.decoded(found.ids, model).alias("again")).collect()
        assert all((r["text"] or "") == r["again"] for r in texts)


# Pipeline

def test_stages_keep_the_columns_and_take_empty_tables(spark, docs, tmp_path):
    for name, rows in (("odd", docs), ("empty", docs.limit(0))):
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            path = str(tmp_path / f"{name}-{number}")
            stage(spark, rows, "").write.parquet(path)
            if number < len(corpus_pipeline.STAGES) - 1:
                rows = spark.read.parquet(path)
                assert rows.columns == docs.columns
