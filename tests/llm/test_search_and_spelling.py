"""Ranked search and spelling variants on small rows made for the tests, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

from pyspark.sql import functions as F

from corpusmill.llm import search, spelling

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def ranked_by_brute_force(docs, items, best=10):
    split = lambda text: TERMS.findall((text or "").translate(LOWER))
    held = [(i, Counter(split(text))) for i, text in docs]
    held = [(i, terms, terms.total()) for i, terms in held if terms]
    total, having = sum(n for _, _, n in held), Counter(t for _, terms, _ in held for t in terms)
    rows = []
    for item, text in items:
        scores = []
        for i, terms, n in held:
            m = 25 + (75 * n * len(held)) // total
            score = sum(
                floor(1000 * log((2 * len(held) + 2) / (2 * having[t] + 1))) * ((10**9 * terms[t]) // (1000 * terms[t] + 8 * m))
                for t in split(text) if t in terms
            )
            if score:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows)


def test_search_equals_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["Ärger", "ÄRGER", "the", "THE", "a-b", "3.5"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: " ".join(draw.choices(words, weights, k=n))
    docs = [(i, text(draw.choice([1, 5, 40, 200]))) for i in range(900)] + [(900, None), (901, ""), (902, "-"), (903, "rare " * 9000)]
    docs += [(i, "same words here") for i in range(1000, 1030)]
    items = [(i, text(12)) for i in range(25)] + [(30, "same words"), (31, "rare the the"), (32, None), (33, "unknown"), (34, "")]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, id string, score int").repartition(5)
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int")
    expected = ranked_by_brute_force(docs, items)
    assert sorted(tuple(r) for r in search.search(rows, asked).collect()) == expected
    monkeypatch.setattr(search, "BLOCK_CHARS", 300)
    assert sorted(tuple(r) for r in search.search(rows, asked).collect()) == expected
    assert search.search(rows.limit(0), asked).count() == 0
    assert search.search(rows, asked.limit(0)).count() == 0


def test_reading_stops_once_the_best_are_certain():
    import numpy as np

    draw = np.random.default_rng(5)
    lists = []
    for _ in range(6):
        docs = draw.choice(5000, 3000, replace=False)
        impact = -np.sort(-draw.integers(0, 40, 3000) ** 3)
        lists.append((docs, impact))
    total = np.zeros(5000, dtype=np.int64)
    for docs, impact in lists:
        total[docs] += impact
    order = np.lexsort((np.arange(5000), -total))[:10]
    found, score = search.best_documents(lists, 5000, 10, first_read=2)
    assert found.tolist() == order.tolist() and score.tolist() == total[order].tolist()


def one_error_away(word, letters):
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cut if b} | {a + c + b[1:] for a, b in cut if b for c in letters} | {a + c + b for a, b in cut for c in letters}
    return found - {word}


def grouped_by_brute_force(counts):
    letters, out, forms = set("".join(counts)), {}, {}
    for word, n in counts.items():
        near = [v for v in one_error_away(word, letters) if v in counts]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best is not None and counts[best] >= 2 * n else None
        out[word] = (n, len(near))
    def root(word):
        return word if forms[word] is None else root(forms[word])
    return {w: (n, near, forms[w], counts.get(forms[w]), root(w)) for w, (n, near) in out.items()}


def test_spellings_equal_brute_force(spark, monkeypatch):
    draw = random.Random(9)
    counts = {"".join(draw.choices("abé", k=draw.randint(5, 9))): draw.choice([3, 3, 4, 7, 20, 90]) for _ in range(900)}
    counts |= {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 24, "zzzzz": 5, "ünique": 8, "z" * 3000: 3, "z" * 3001: 9, "日本語日本": 3, "日本語本": 9}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    expected = grouped_by_brute_force(counts)
    columns = ("n", "n_near", "form", "form_n", "root")
    assert {r.word: tuple(r[c] for c in columns) for r in spelling.group_spellings(words).collect()} == expected
    # Halves that many words share are searched slice by slice.
    monkeypatch.setattr(spelling, "SLICE_WORDS", 40)
    monkeypatch.setattr(spelling, "TASK_WORDS", 300)
    assert {r.word: tuple(r[c] for c in columns) for r in spelling.group_spellings(words).collect()} == expected
    assert spelling.group_spellings(words.limit(0)).count() == 0


def test_counts_long_frequent_words_only(spark):
    texts = ["Hello hello-HELLO Élan élan élanx", "four four four", None, "", "hello ÀÉÎÕÜ3ÀÉÎÕÜ ÀÉÎÕÜ"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    runs = docs.selectExpr("text").select(F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    assert {tuple(r) for r in spelling.count_words(runs).collect()} == {("hello", 4), ("ÀÉÎÕÜ", 3)}
