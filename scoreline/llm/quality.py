"""Quality rules over whole documents, with boilerplate lines found by sequence labelling.

Fixed counts (symbols, repeated lines, repeated three-word windows) fail a document
outright. For the others a linear-chain conditional random field labels the lines:
Viterbi decoding marks each as content or boilerplate from its looks and its
neighbours, and the share of words in content lines decides whether to keep the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm import chain
from scoreline.llm.tables import labelled_sample, read

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
#: Upper bounds of the bins that each measure of a line falls into; above the last is one more bin.
BINS = (0.0, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7)
MEASURES = 6
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window occurring at least twice in the text."""
    n = len(words)
    if n < 4:
        return 0
    ids: dict[bytes, int] = {}
    code = np.fromiter(map(ids.setdefault, words, count()), np.int64, n)
    pair = code[:-1] * n + code[1:]
    if n > 2_000_000:  # the cube of a larger n overflows 64 bits: number the pairs first
        pair = np.unique(pair, return_inverse=True)[1]
    window = pair[:-1] * n + code[2:]
    order = np.argsort(window, kind="stable")
    same = window[order[1:]] == window[order[:-1]]
    repeated = np.zeros(n, bool)
    at = np.concatenate([order[1:][same], order[:-1][same]])
    for k in range(3):
        repeated[at + k] = True
    return int(repeated.sum())


def _line_features(lines: list[str], sizes: list[int]) -> np.ndarray:
    """Ids of the features present at each line: one bin for each of its measures."""
    out = np.empty((len(lines), MEASURES))
    for i, (line, n) in enumerate(zip(lines, sizes)):
        chars = len(line)
        out[i] = (
            sum(map(line.count, SYMBOLS)) / chars,
            line.count("!") / chars,
            sum(map(str.isupper, line)) / chars,
            1 - len(set(line.split())) / n,
            sum(map(line.count, "0123456789@_=/")) / chars,
            1 / n,
        )
    return np.searchsorted(BINS, out) + np.arange(MEASURES) * (len(BINS) + 1)


def _lines(text: str) -> tuple[list[str], list[int], int]:
    """Lines that hold a word, their word counts, and how many of them equal an earlier one."""
    lines, sizes = [], []
    for line in text.split("\n"):
        if n := len(line.encode().split()):
            lines.append(line)
            sizes.append(n)
    return lines, sizes, len(lines) - len(set(lines))


def _line_labels(features: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Which lines look like boilerplate, judged by how often each of their looks occurs in bad and in good documents.

    Only whole documents are labelled, yet bad ones hold content and good ones a menu now and then.
    """
    size = MEASURES * (len(BINS) + 1)
    among_bad, among_good = (np.bincount(features[x].ravel(), minlength=size) + 1.0 for x in (bad, ~bad))
    odds = np.log(among_bad / (bad.sum() + len(BINS) + 1)) - np.log(among_good / ((~bad).sum() + len(BINS) + 1))
    return odds[features].sum(axis=1) > 0


def train(texts: list[str], good: list[int]) -> dict:
    """Fit the chain on lines that are labelled by their looks, so that labels change within a document."""
    parts = [_lines(t) for t in texts]
    lengths = np.array([len(lines) for lines, _, _ in parts], np.int64)
    if not lengths.sum():
        return {"weights": np.zeros(MEASURES * (len(BINS) + 1)), "move": np.zeros((2, 2))}
    features = np.concatenate([_line_features(lines, sizes) for lines, sizes, _ in parts])
    bad = np.repeat(~np.array(good, bool), lengths)
    weights, move = chain.fit(features, MEASURES * (len(BINS) + 1), _line_labels(features, bad), lengths)
    return {"weights": weights, "move": move}


def assess(model: dict, texts: list[str]) -> pd.DataFrame:
    """Counts of each text and the share of its words that stand in content lines."""
    rows, features, sizes = [], [], []
    for text in texts:
        words = text.encode().split()
        lines, own_sizes, repeated = _lines(text)
        features.append(_line_features(lines, own_sizes))
        sizes.append(own_sizes)
        rows.append((len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                     repeated, repeated_words(words)))
    lengths = np.array([len(s) for s in sizes], np.int64)
    ids = np.concatenate([*features, np.empty((0, MEASURES), np.int64)])
    boilerplate = chain.viterbi(model["weights"][ids].sum(axis=1), model["move"], lengths)
    out = pd.DataFrame(rows, columns=COUNTS)
    ends = np.cumsum(lengths)
    out["content_share"] = [
        float(np.dot(s, ~boilerplate[e - len(s) : e]) / sum(s)) if s else 0.0 for s, e in zip(sizes, ends)]
    return out


def quality_of(text: Column, model: dict) -> Column:
    """Column struct of the counts and the content share of a text. Null counts as empty."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", content_share double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in batches:
            yield assess(model, [t or "" for t in series])

    return measure(text)


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 1500, max_chars: int = 20_000) -> dict:
    """Train on at most ``per_label`` good and as many bad documents."""
    known = labels.select("doc_id", F.col("quality").alias("label"))
    drawn = sorted((r["text"], r["label"]) for r in labelled_sample(docs, known, per_label, max_chars).collect())
    return train([t for t, _ in drawn], [label for _, label in drawn])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, fixed rules and the keep decision for every document."""
    docs = read(spark, root, "documents")
    model = fit(docs, read(spark, root, "labels"))
    found = docs.select("doc_id", quality_of(F.col("text"), model).alias("_found")).select("doc_id", "_found.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= MIN_CONTENT_SHARE))
