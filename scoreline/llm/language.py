"""Language identification with a bidirectional gated recurrent network over bytes.

A text is read as UTF-8 in windows of ``WINDOW`` bytes. Two recurrences, one from
the left and one from the right, run over each window; their states give language
probabilities for every byte position, and a document's probabilities are the mean
over all its positions. The network is trained in numpy by backpropagation through
time on a bounded sample. Windows are independent, so a text of any length takes
constant memory and every byte of it counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.tables import fold, labelled_sample, read

UNDETERMINED = "und"
HIDDEN = 8
WINDOW = 256
BATCH_WINDOWS = 512
TRAIN_WINDOW = 48
LETTER = re.compile(r"[^\W\d_]")


def _squash(x: np.ndarray) -> None:
    """x / (1 + |x|) in place: bounded like tanh, several times cheaper. Its slope is (1 - |y|)^2."""
    bound = np.abs(x)
    bound += 1
    x /= bound


def _initial(languages: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Parameters of both directions (suffix 0 from the left, 1 from the right) and the output layer.

    ``in`` holds a column per byte value, ``back`` the recurrent weights; their rows
    are the update gate, the reset gate and the candidate state. Hidden units lead
    and windows follow in every array, so that each part is contiguous.
    """
    out = {"out": rng.normal(0, 0.3, (languages, 2 * HIDDEN)), "bias": np.zeros((languages, 1))}
    for d in "01":
        out |= {"in" + d: rng.normal(0, 0.3, (3 * HIDDEN, 256)), "back" + d: rng.normal(0, 0.3, (3 * HIDDEN, HIDDEN))}
    return {k: v.astype(np.float32) for k, v in out.items()}


def _run(p: dict[str, np.ndarray], d: str, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (hidden, time, window) of one direction over ``codes`` (time, window)."""
    steps, n = codes.shape
    h = np.zeros((HIDDEN, n), np.float32)
    states = np.empty((HIDDEN, steps, n), np.float32)
    inputs, back = p["in" + d], p["back" + d]
    for t in range(steps) if d == "0" else range(steps - 1, -1, -1):
        given, recalled = inputs.take(codes[t].astype(np.intp), axis=1), back @ h
        gates = given[: 2 * HIDDEN]
        gates += recalled[: 2 * HIDDEN]
        _squash(gates)
        gates *= 0.5
        gates += 0.5
        update, reset, recalled = gates[:HIDDEN], gates[HIDDEN:], recalled[2 * HIDDEN :]
        fresh = given[2 * HIDDEN :]
        fresh += reset * recalled
        _squash(fresh)
        if keep is not None:
            keep.append((t, h, update, reset, recalled, fresh))
        h = fresh + update * (h - fresh)
        states[:, t] = h
    return states


def _position_probabilities(p: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Language probabilities (language, time, window) of every position."""
    flat = p["out"][:, :HIDDEN] @ left.reshape(HIDDEN, -1) + p["out"][:, HIDDEN:] @ right.reshape(HIDDEN, -1)
    flat += p["bias"]
    flat -= flat.max(axis=0)
    np.exp(flat, out=flat)
    flat /= flat.sum(axis=0)
    return flat.reshape(-1, *left.shape[1:])


def _gradients(p: dict[str, np.ndarray], codes: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean cross-entropy over every position, by backpropagation through time."""
    tapes: dict[str, list] = {"0": [], "1": []}
    states = [_run(p, d, codes, tapes[d]) for d in "01"]
    error = _position_probabilities(p, *states)
    error[target, :, np.arange(len(target))] -= 1
    error /= codes.size
    flat = error.reshape(len(error), -1)
    grad = {"out": np.concatenate([flat @ s.reshape(HIDDEN, -1).T for s in states], axis=1),
            "bias": flat.sum(axis=1, keepdims=True)}
    letters = np.eye(256, dtype=np.float32)
    for d, columns in (("0", slice(None, HIDDEN)), ("1", slice(HIDDEN, None))):
        from_output = (p["out"][:, columns].T @ flat).reshape(HIDDEN, *codes.shape)
        carried = np.float32(0)
        g_in, g_back = np.zeros_like(p["in" + d]), np.zeros_like(p["back" + d])
        for t, before, update, reset, recalled, fresh in reversed(tapes[d]):
            g = from_output[:, t] + carried
            g_fresh = g * (1 - update) * (1 - np.abs(fresh)) ** 2
            g_gates = np.concatenate([  # a gate is (1 + y) / 2
                g * (before - fresh) * 2 * np.minimum(update, 1 - update) ** 2,
                g_fresh * recalled * 2 * np.minimum(reset, 1 - reset) ** 2])
            g_in += np.concatenate([g_gates, g_fresh]) @ letters[codes[t]]
            g_recalled = np.concatenate([g_gates, g_fresh * reset])
            g_back += g_recalled @ before.T
            carried = g * update + p["back" + d].T @ g_recalled
        grad |= {"in" + d: g_in, "back" + d: g_back}
    return grad


def train(texts: list[str], languages: list[str], steps: int = 500, batch: int = 96, seed: int = 7) -> dict:
    """Fit the network with Adam on random windows of ``texts``; returns {"languages", "weights"}."""
    names = sorted(set(languages))
    if not names:
        return {"languages": [], "weights": {}}
    rng = np.random.default_rng(seed)
    raw = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    of = [np.flatnonzero([x == name for x in languages]) for name in names]
    p = _initial(len(names), rng)
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        target = rng.integers(0, len(names), batch)
        codes = np.zeros((TRAIN_WINDOW, batch), np.uint8)
        for i, label in enumerate(target):
            text = raw[rng.choice(of[label])]
            piece = text[rng.integers(0, max(1, len(text) - TRAIN_WINDOW + 1)):][:TRAIN_WINDOW]
            codes[: len(piece), i] = piece
        grad = _gradients(p, codes, target)
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grad.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            p[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return {"languages": names, "weights": p}


def document_probabilities(model: dict, texts: list[bytes]) -> np.ndarray:
    """Mean language probabilities over every byte of each text; zeros for an empty text."""
    total = np.zeros((len(texts), len(model["languages"])))
    sizes = np.array([len(t) for t in texts], np.int64)
    of = np.repeat(np.arange(len(texts)), -(-sizes // WINDOW))
    firsts = np.concatenate([[0], np.cumsum(-(-sizes // WINDOW))])
    for start in range(0, len(of), BATCH_WINDOWS):
        docs = of[start : start + BATCH_WINDOWS]
        codes = np.zeros((len(docs), WINDOW), np.uint8)
        lengths = np.empty(len(docs), np.int64)
        for i, d in enumerate(docs):
            at = (start + i - firsts[d]) * WINDOW
            piece = texts[d][at : at + WINDOW]
            codes[i, : len(piece)] = np.frombuffer(piece, np.uint8)
            lengths[i] = len(piece)
        codes = np.ascontiguousarray(codes[:, : lengths.max()].T)
        left, right = (_run(model["weights"], d, codes) for d in "01")
        there = np.arange(len(codes))[:, None] < lengths
        np.add.at(total, docs, (_position_probabilities(model["weights"], left, right) * there).sum(axis=1).T)
    return total / np.maximum(sizes, 1)[:, None]


def language_of(text: Column, model: dict) -> Column:
    """Column struct<lang, score>: the likeliest language of a text and its probability.

    A null text, one without any letter, or a model fitted on no rows gives
    ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in batches:
            out = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0}, index=series.index)
            known = [i for i, t in enumerate(series) if t is not None and model["languages"] and LETTER.search(t)]
            if known:
                found = document_probabilities(model, [series.iloc[i].encode() for i in known])
                out.iloc[known, 0] = np.array(model["languages"], object)[found.argmax(axis=1)]
                out.iloc[known, 1] = np.minimum(found.max(axis=1), 1.0)
            yield out

    return predict(text)


def fit(docs: DataFrame, per_language: int = 400, max_chars: int = 20_000) -> dict:
    """Train on at most ``per_language`` documents per language of the folds that are not held out."""
    rows = docs.where(fold("doc_id", 3) != 1)
    sample = labelled_sample(rows, rows.select("doc_id", F.col("lang").alias("label")), per_language, max_chars)
    drawn = sorted((r["label"], r["text"]) for r in sample.collect())
    return train([t for _, t in drawn], [label for label, _ in drawn])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the texts of two thirds of them."""
    docs = read(spark, root, "documents")
    found = docs.select("doc_id", language_of(F.col("text"), fit(docs)).alias("_found"))
    return found.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"),
        F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"),
    )
