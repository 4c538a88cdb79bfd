"""Toxic spans and document toxicity scores from a linear-chain conditional random field.

Only whole documents carry toxicity labels. Words that occur in significantly more
toxic than clean documents label the tokens of the toxic ones; a two-label chain is
fitted on those sequences, so neighbouring tokens inform each other. Forward-backward
marginals say how likely each token is toxic. A document's score is a logistic
function of its highest marginal and of its expected number of toxic tokens, and its
offending spans are the tokens with a marginal of at least one half.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain as joined

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm import chain
from scoreline.llm.tables import fold, labelled_sample, read

TOKEN = re.compile(r"[^\W\d_]+")
SIGNIFICANT = 24.0  # log-likelihood ratio; chance alone reaches it in one word of a million
NO_TOKEN = -30.0
CHAIN_TEXTS = 400


def _lower(text: str) -> str:
    """Lower case that keeps every character at its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c if len(c.lower()) != 1 else c.lower() for c in text)


def _telling_words(documents: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Words whose share of toxic documents exceeds their share of clean ones beyond chance."""
    bad, clean = Counter(), Counter()
    for words, label in zip(documents, toxic):
        (bad if label else clean).update(words)
    names = sorted(bad)
    a, b = np.array([bad[w] for w in names], float), np.array([clean[w] for w in names], float)
    n_a, n_b = toxic.sum(), len(toxic) - toxic.sum()
    share = (a + b) / max(1, len(toxic))
    ratio = 2 * (a * np.log(np.maximum(a, 1e-9) / (share * n_a))
                 + b * np.log(np.maximum(b, 1e-9) / np.maximum(share * n_b, 1e-9)))
    return [w for w, r, up in zip(names, ratio, a * n_b > b * n_a) if up and r >= SIGNIFICANT]


def _evidence(odds: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: 1, its highest marginal log-odds and the log of its expected toxic tokens plus one."""
    out = np.ones((len(lengths), 3))
    out[:, 1:] = NO_TOKEN / 10, 0
    some = lengths > 0
    if some.any():
        first = (np.cumsum(lengths) - lengths)[some]
        out[some, 1] = np.clip(np.maximum.reduceat(odds, first), NO_TOKEN, -NO_TOKEN) / 10
        out[some, 2] = np.log1p(np.add.reduceat(1 / (1 + np.exp(-np.clip(odds, -50, 50))), first))
    return out


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30, penalty: float = 0.5) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
    return w


def train(texts: list[str], toxic: list[int], toxic_share: float | None = None) -> dict:
    """Fit on labelled texts: telling words on all of them, the chain and the score on ``CHAIN_TEXTS`` of each label.

    ``toxic_share`` is the share of toxic documents where the texts were drawn from,
    if the draw has another; the score allows for the difference.
    """
    labels = np.array(toxic, bool)
    tokens = [TOKEN.findall(_lower(t)) for t in texts]
    telling = {w: i + 1 for i, w in enumerate(_telling_words([set(t) for t in tokens], labels))}
    if not telling:  # nothing tells toxic texts apart: all get the share of toxic ones
        # Without any label, a text counts as clean.
        share = (labels.sum() + 0.5) / (len(labels) + 2) if toxic_share is None else np.clip(toxic_share, 1e-6, 1 - 1e-6)
        return {"words": {}, "other": NO_TOKEN, "move": np.zeros((2, 2)),
                "document": np.array([np.log(share / (1 - share)), 0, 0])}
    chosen = np.sort(np.concatenate([np.flatnonzero(labels == x)[:CHAIN_TEXTS] for x in (False, True)]))
    labels, tokens = labels[chosen], [tokens[i] for i in chosen]
    lengths = np.array([len(t) for t in tokens])
    ids = np.array([telling.get(w, 0) for w in joined.from_iterable(tokens)])
    weights, move = chain.fit(ids[:, None], len(telling) + 1, (ids > 0) & np.repeat(labels, lengths), lengths)
    evidence = _evidence(chain.marginals(weights[ids], move, lengths), lengths)
    document = _logistic(evidence, labels.astype(float))
    if toxic_share and 0 < labels.mean() < 1:
        document[0] += np.log(toxic_share / (1 - toxic_share)) - np.log(labels.mean() / (1 - labels.mean()))
    return {"words": {w: float(weights[i]) for w, i in telling.items()}, "other": float(weights[0]), "move": move,
            "document": document}


def assess(model: dict, texts: list[str]) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """Score of each text, and its offending spans as (start, end) character offsets."""
    low = [_lower(t) for t in texts]
    weight, other = model["words"].get, model["other"]
    lengths, odds = np.empty(len(texts), np.int64), []
    for i, text in enumerate(low):
        own = np.array([weight(w, other) for w in TOKEN.findall(text)], np.float64)
        odds.append(own)
        lengths[i] = len(own)
    found = chain.marginals(np.concatenate([*odds, np.empty(0)]), model["move"], lengths)
    scores = 1 / (1 + np.exp(-_evidence(found, lengths) @ model["document"]))
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    hits, ends = np.flatnonzero(found >= 0), np.cumsum(lengths)
    of = np.searchsorted(ends, hits, side="right")
    for i in np.unique(of):
        wanted = set((hits[of == i] - (ends[i] - lengths[i])).tolist())
        spans[i] = [m.span() for k, m in enumerate(TOKEN.finditer(low[i])) if k in wanted]
    return scores, spans


def toxicity_of(text: Column, model: dict) -> Column:
    """Column struct<score, spans>: toxicity from 0 to 1 and offending spans of a text. Null counts as empty."""

    @F.pandas_udf("score double, spans array<struct<start: int, end: int>>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in batches:
            scores, spans = assess(model, [t or "" for t in series])
            yield pd.DataFrame({"score": scores, "spans": [[{"start": a, "end": b} for a, b in s] for s in spans]})

    return predict(text)


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 3000, max_chars: int = 20_000) -> dict:
    """Train on at most ``per_label`` toxic and as many clean documents of the folds that are not held out."""
    known = labels.where(fold("doc_id", 5) != 0).select("doc_id", F.col("toxic").alias("label"))
    rows = labelled_sample(docs, known, per_label, max_chars).orderBy(F.xxhash64("text"), "text", "label").collect()
    share = known.agg(F.avg("label")).first()[0]
    return train([r["text"] for r in rows], [r["label"] for r in rows], share)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and offending spans of every document, learned from four fifths of the labels.

    Equal texts get equal scores. Without labels no document is marked.
    """
    docs = read(spark, root, "documents")
    model = fit(docs, read(spark, root, "labels"))
    found = docs.select("doc_id", toxicity_of(F.col("text"), model).alias("_found"))
    return found.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("_found.score").alias("score"),
        (F.col("_found.score") >= 0.5).cast("int").alias("predicted"), F.col("_found.spans").alias("spans"),
    )
