"""The passage classifier on texts made for the tests, and held-out accuracy on labelled documents."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusmill.llm import jobs, passages


def test_passages_depend_on_their_own_text_only(monkeypatch):
    texts = ["plain words here " * 40, None, "", " \n", "ONE!! TWO!!", "é" * 500, "x" * 3000, "a b\n\nc  " * 300]
    together = list(passages.encode_texts(texts))
    rows, counts = np.concatenate([r for r, _ in together]), np.concatenate([c for _, c in together])
    assert counts.tolist() == [2, 1, 1, 1, 1, 1, 1, 15]
    alone = [next(passages.encode_texts([t])) for t in texts]
    assert np.array_equal(rows, np.concatenate([r for r, _ in alone]))
    # A text longer than a piece is cut at white space, and no word is lost.
    monkeypatch.setattr(passages, "PIECE_BYTES", 1000)
    assert b" ".join(passages._pieces(texts[0])).split() == texts[0].encode().split()
    assert sum(c.sum() for _, c in passages.encode_texts(texts)) >= counts.sum()


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    rows, counts, good = rng.normal(size=(9, 5)), np.array([2, 3, 4]), np.array([1.0, 0.0, 1.0])
    w = {k: rng.normal(size=v) for k, v in {"encode": (5, 3), "shift": 3, "view": (3, 3), "gate": (3, 3), "attend": 3, "final": 3, "bias": 1}.items()}

    def loss() -> float:
        p = passages._forward(w, rows, counts)["score"]
        return -np.mean(good * np.log(p) + (1 - good) * np.log(1 - p))

    for name, gradient in passages._gradients(w, rows, counts, good).items():
        for at in np.ndindex(w[name].shape):
            kept = w[name][at]
            w[name][at] = kept + 1e-6
            above = loss()
            w[name][at] = kept - 1e-6
            below = loss()
            w[name][at] = kept
            assert gradient[at] == pytest.approx((above - below) / 2e-6, abs=1e-6)


def test_one_bad_passage_is_noticed(spark):
    good = "these are plain words of a quiet text that goes on and on without any noise "
    bad = "BUY!! NOW!! $$$ ### CHEAP!! "
    rows = [(i, good * (6 + i % 5) + (bad * 12 if i % 4 == 0 else "") + good * (i % 7), int(i % 4 != 0)) for i in range(200)]
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t, _ in rows] + [(500, None, "x", 0.0), (501, "", "x", 0.0)], "doc_id long, text string, good string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 120] + [(3, None), (4, 7), (None, 1), (900, 0)], "doc_id long, quality int")
    model = passages.fit(docs, labels)
    found = {r.doc_id: r.s for r in docs.select("doc_id", passages.score(F.col("text"), model).alias("s")).collect()}
    assert all((found[i] >= 0.5) == (q == 1) for i, _, q in rows)
    assert 0 <= found[500] == found[501] <= 1
    one_kind = passages.fit(docs, labels.where("quality = 1"))
    assert docs.select(passages.score(F.col("text"), one_kind).alias("s")).where("s < 0.999").count() == 0
    assert docs.limit(0).select(passages.score(F.col("text"), model)).count() == 0
    assert passages.fit(docs, labels.limit(0)).scores(*passages.encode_pieces([b"x"])[:1], np.array([1])) > 0.999


def test_held_out_labels_are_predicted(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality IS NOT NULL")
    held_out = jobs.score_quality(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
    right = held_out["predicted"] == held_out["quality"]
    assert len(held_out) > 50 and right.mean() > 0.95
