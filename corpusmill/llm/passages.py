"""Text quality by attention over passages.

A document's label says nothing about which part of it earned the label. So the
classifier encodes every passage of ``PASSAGE_WORDS`` words, learns from the
documents' labels how much attention each passage deserves, and scores the
weighted mean of the passages. The attention is gated: a passage's weight comes
from the product of two learned views of it.

A passage is described by how its characters follow each other, as kinds of
characters, by its word lengths and by its repetitions. Nothing else about a
document is looked at. The model is fitted on about ``TRAIN_DOCS`` labelled
documents at most, those with the smallest hashes; all documents are scored, with all of
their passages.

Texts over ``PIECE_BYTES`` bytes are read in pieces, cut after white space where
there is some; a passage and a repetition end with the piece.

Odd input: null and empty texts have one empty passage. Labels that are null or
neither 0 nor 1 are ignored, and so are labels without a document. Repeated rows
get equal scores. If all labels are equal, all documents get that label as their
score, and 1 if there are none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSAGE_WORDS = 64
PIECE_BYTES = 1 << 21
TRAIN_DOCS = 8_000
HIDDEN = 24
STEPS = 2_500
BATCH_DOCS = 128

#: Kinds of bytes; what isn't listed is of kind 0, white space.
KINDS = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b"!?;:", b"'\"()-",
    b"#*$%&|<>", b"[]{}/\\_=+~^@`", bytes(range(128, 256)),
)
_KIND = np.zeros(256, dtype=np.uint8)
for _number, _bytes in enumerate(KINDS, 1):
    _KIND[list(_bytes)] = _number
_PAIRS = (len(KINDS) + 1) ** 2
FEATURES = _PAIRS + 4
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, dtype=np.uint64))


def _pieces(text: str | None) -> list[bytes]:
    """A text's bytes without white space at the ends, in pieces."""
    raw = (text or "").encode("utf-8").strip()
    found = []
    while len(raw) > PIECE_BYTES:
        cut = max(raw.rfind(space, 0, PIECE_BYTES) for space in (b" ", b"\n")) + 1 or PIECE_BYTES
        found.append(raw[:cut].rstrip())
        raw = raw[cut:].lstrip()
    return found + [raw]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key equals an earlier one."""
    again = np.ones(len(keys), dtype=bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return again


def encode_pieces(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and the piece it comes from; an empty piece has one row of zeros."""
    raw = np.frombuffer(b"  ".join(pieces) + b"  ", dtype=np.uint8)
    starts_of = np.cumsum([0] + [len(p) + 2 for p in pieces[:-1]])
    kind = _KIND[raw]
    inside = kind > 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    empty = np.flatnonzero([not p for p in pieces])
    if not len(starts):
        return np.zeros((len(empty), FEATURES), dtype=np.float32), empty
    piece = np.searchsorted(starts_of, starts, "right") - 1
    in_piece = np.arange(len(starts)) - np.searchsorted(piece, piece)
    first = in_piece % PASSAGE_WORDS == 0
    passage, begins = np.cumsum(first) - 1, starts[first]
    count = len(begins)

    sizes = np.diff(np.append(begins, len(raw)))
    pairs = kind[begins[0]:].astype(np.int64)
    pairs[:-1] = pairs[:-1] * (len(KINDS) + 1) + pairs[1:]
    # What follows a passage isn't part of it.
    pairs[begins[1:] - begins[0] - 1] = 0
    pairs[-1] = 0
    pairs += np.repeat(np.arange(count) * _PAIRS, sizes)
    shares = np.bincount(pairs, minlength=count * _PAIRS).reshape(count, _PAIRS).astype(np.float32)
    shares[:, 0] = 0
    shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1)

    letters = np.arange(starts[0], len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    values = np.where(inside, raw + np.uint64(1), np.uint64(0))[starts[0]:] * _POWERS[letters % 64] + (inside[starts[0]:] * (letters // 64).astype(np.uint64))
    word = np.add.reduceat(values, starts - starts[0])
    length = np.add.reduceat(inside[starts[0]:].astype(np.int64), starts - starts[0])
    words = np.bincount(passage, minlength=count)
    mean = lambda of_words: np.bincount(passage, of_words, minlength=count) / words
    mixed = lambda keys, group: (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + group.astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    window = word.copy()
    window[:-1] = window[:-1] * np.uint64(3) + word[1:] * np.uint64(5)
    window[:-2] += word[2:] * np.uint64(7)
    whole = np.zeros(len(word), dtype=bool)
    whole[:-2] = piece[2:] == piece[:-2]
    extra = np.column_stack([
        mean(_repeated(mixed(word, passage))), mean(_repeated(mixed(window, piece)) & whole), np.log1p(mean(length)), np.log1p(words) / 4,
    ])
    rows = np.concatenate([np.concatenate([shares, extra.astype(np.float32)], axis=1), np.zeros((len(empty), FEATURES), dtype=np.float32)])
    owner = np.concatenate([piece[first], empty])
    order = np.argsort(owner, kind="stable")
    return rows[order], owner[order]


def encode_texts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Passages of consecutive texts and the number of passages of each; long texts come alone."""
    held, owners, size = [], [], 0

    def encoded() -> tuple[np.ndarray, np.ndarray]:
        parts, start = [], 0
        while start < len(held):
            end, total = start, 0
            while end < len(held) and (end == start or total + len(held[end]) <= PIECE_BYTES):
                total += len(held[end])
                end += 1
            rows, piece = encode_pieces(held[start:end])
            parts.append((rows, np.asarray(owners[start:end])[piece]))
            start = end
        return np.concatenate([rows for rows, _ in parts]), np.bincount(np.concatenate([owner for _, owner in parts]))

    for text in texts:
        pieces = _pieces(text)
        if held and size + sum(map(len, pieces)) > PIECE_BYTES:
            yield encoded()
            held, owners, size = [], [], 0
        owners += [owners[-1] + 1 if owners else 0] * len(pieces)
        held += pieces
        size += sum(map(len, pieces))
    if held:
        yield encoded()


@dataclass(frozen=True)
class Attention:
    """Weights of the passage encoder, of the two attention views and of the final score."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def scores(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The chance of a good label for documents with ``counts`` passages each."""
        return _forward(self.weights, (rows - self.centre) / self.scale, counts)["score"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: dict[str, np.ndarray], rows: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    starts = np.cumsum(counts) - counts
    code = np.tanh(np.clip(rows, -8, 8) @ w["encode"] + w["shift"])
    view, gate = np.tanh(code @ w["view"]), _sigmoid(code @ w["gate"])
    raw = (view * gate) @ w["attend"]
    weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), counts))
    weight /= np.repeat(np.add.reduceat(weight, starts), counts)
    pooled = np.add.reduceat(weight[:, None] * code, starts)
    return {"code": code, "view": view, "gate": gate, "weight": weight, "pooled": pooled, "score": _sigmoid(pooled @ w["final"] + w["bias"])}


def _gradients(w: dict[str, np.ndarray], rows: np.ndarray, counts: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss."""
    s = _forward(w, rows, counts)
    error = (s["score"] - good) / len(good)
    of_pooled = np.repeat(error[:, None] * w["final"], counts, axis=0)
    of_weight = (of_pooled * s["code"]).sum(axis=1)
    starts = np.cumsum(counts) - counts
    of_raw = s["weight"] * (of_weight - np.repeat(np.add.reduceat(s["weight"] * of_weight, starts), counts))
    of_view = of_raw[:, None] * w["attend"] * s["gate"] * (1 - s["view"] ** 2)
    of_gate = of_raw[:, None] * w["attend"] * s["view"] * s["gate"] * (1 - s["gate"])
    of_code = s["weight"][:, None] * of_pooled + of_view @ w["view"].T + of_gate @ w["gate"].T
    inner = of_code * (1 - s["code"] ** 2)
    return {
        "encode": np.clip(rows, -8, 8).T @ inner, "shift": inner.sum(axis=0), "view": s["code"].T @ of_view, "gate": s["code"].T @ of_gate,
        "attend": (s["view"] * s["gate"]).T @ of_raw, "final": s["pooled"].T @ error, "bias": error.sum(keepdims=True),
    }


def fit_attention(rows: np.ndarray, counts: np.ndarray, good: np.ndarray, steps: int = STEPS, seed: int = 7) -> Attention:
    """A model fitted with Adam to documents with ``counts`` passages each and labels ``good``."""
    rng = np.random.default_rng(seed)
    model = Attention(rows.mean(axis=0), rows.std(axis=0) + 1e-3, {
        "encode": rng.normal(0, 0.1, (rows.shape[1], HIDDEN)), "shift": np.zeros(HIDDEN), "view": rng.normal(0, 0.3, (HIDDEN, HIDDEN)),
        "gate": rng.normal(0, 0.3, (HIDDEN, HIDDEN)), "attend": rng.normal(0, 0.3, HIDDEN), "final": rng.normal(0, 0.3, HIDDEN), "bias": np.zeros(1),
    })
    x, starts, w = (rows - model.centre) / model.scale, np.cumsum(counts) - counts, model.weights
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        some = rng.choice(len(counts), min(BATCH_DOCS, len(counts)), replace=False)
        places = np.repeat(starts[some] - np.cumsum(counts[some]) + counts[some], counts[some]) + np.arange(counts[some].sum())
        rate = 0.004 * (1 - step / (steps + 1))
        for name, gradient in _gradients(w, x[places], counts[some], good[some]).items():
            gradient = gradient + 1e-4 * w[name]
            mean[name] = 0.9 * mean[name] + 0.1 * gradient
            square[name] = 0.99 * square[name] + 0.01 * gradient ** 2
            w[name] -= rate * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
    return model


@F.pandas_udf(T.ArrayType(T.FloatType()))
def _encoded(texts: pd.Series) -> pd.Series:
    found = []
    for rows, counts in encode_texts(texts.tolist()):
        found += np.split(rows.ravel(), np.cumsum(counts[:-1]) * FEATURES)
    return pd.Series(found, dtype=object)


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", train_docs: int = TRAIN_DOCS) -> Attention:
    """A model of ``labels`` (doc_id, quality), fitted to the texts of these documents."""
    marks = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(F.col("doc_id").alias("of_doc"), F.col("quality").cast("int").alias("good")).distinct()
    share = int(min(1.0, train_docs / max(marks.count(), 1)) * (1 << 30))
    # About ``train_docs`` small rows, however many labels there are.
    chosen = F.broadcast(marks.where(F.pmod(F.xxhash64("of_doc"), F.lit(1 << 30)) < share))
    known = docs.select(F.col(doc_id).alias("of_doc"), F.col(text).alias("of_text")).join(chosen, "of_doc")
    found = known.select("of_doc", "good", _encoded("of_text").alias("rows")).toPandas().sort_values(["of_doc", "good"], ignore_index=True)
    good = found["good"].to_numpy(dtype=float)
    if len(set(good)) < 2:
        sure = 30.0 if good.all() else -30.0
        still = {k: np.zeros(v) for k, v in {"encode": (FEATURES, 1), "shift": 1, "view": (1, 1), "gate": (1, 1), "attend": 1, "final": 1}.items()}
        return Attention(np.zeros(FEATURES), np.ones(FEATURES), still | {"bias": np.array([sure])})
    return fit_attention(np.concatenate(found["rows"].tolist()).reshape(-1, FEATURES), found["rows"].map(len).to_numpy() // FEATURES, good)


def score(text: Column, model: Attention) -> Column:
    """The chance that a text is good, from 0 to 1."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([model.scores(*encoded) for encoded in encode_texts(texts.tolist())] or [np.zeros(0)]))

    return scores(text)
