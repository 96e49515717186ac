"""Quality rules: text statistics judged by an isolation forest.

``measure`` counts what the rules look at in each whole text. ``fit`` turns the
counts into statistics and grows an isolation forest on them: random splits
isolate an unusual document after few steps, so a short mean path marks an
anomaly, also where no single statistic is unusual. Every labelled document then
helps to set the score above which a text is rejected. ``judge`` applies the
fixed rules and the forest.

The forest grows on about ``SAMPLE_ROWS`` labelled good documents at most, those
with the smallest hashes, and a few bad ones: as rare as they are there, they
are isolated early, and splits also fall where only they lie. Measuring,
calibrating and judging cover all rows.

Odd input: a null or empty text has no words and fails the fixed rules. Labels
that are null are ignored, and so are labels without a document. Repeated rows
are judged alike. Without labelled good documents only the fixed rules apply.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE_ROWS = 20_000
#: Bad documents in the sample for each good one, and how many there are at least.
BAD_SHARE = 0.0075
LEAST_BAD = 2
TREES = 300
ROWS_PER_TREE = 1024
SCORE_STEPS = 1000
MIN_WORDS = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
COUNTS_TYPE = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!?;:\"'()[]{}/\\_=+~^@`"


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one text; words are separated by ASCII white space."""
    raw = (text or "").encode("utf-8")
    words = raw.split()
    if not words:
        return (0, 0, len(raw) - len(raw.translate(None, SYMBOLS)), 0, 0, 0, 0, 0)
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words), len(text) - without(SPACES), without(SYMBOLS), len(lines) - len(set(lines)),
        repeated_words(words), len(lines), without(CAPITALS), without(MARKS),
    )


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a 3-word window found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered = end = 0
    for at, window in enumerate(windows):
        if found[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


@F.pandas_udf(COUNTS_TYPE)
def _counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in texts], columns=list(COUNTS), dtype="int64")


def measure(text: Column) -> Column:
    """A struct of the counts in ``COUNTS`` for each text."""
    return _counts(text)


def statistics(counts: pd.DataFrame) -> np.ndarray:
    """What the forest splits on: logarithms of shares and means, which don't depend on the length of a text."""
    c = {k: counts[k].to_numpy(dtype=float) for k in COUNTS}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.log(0.001 + np.column_stack([
        c["word_chars"] / words, c["n_symbols"] / words, c["n_dup_lines"] / lines,
        c["n_repeat_words"] / words, c["n_capitals"] / chars, c["n_marks"] / words,
    ]))


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in arrays: node ``i`` splits to ``2i + 1`` and ``2i + 2``; a leaf has split -1."""

    split: np.ndarray
    at: np.ndarray
    path: np.ndarray
    usual: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Anomaly scores from 0 to 1; usual rows have about 0.5 or less."""
        rows, total = np.arange(len(x)), np.zeros(len(x))
        for split, at, path in zip(self.split, self.at, self.path):
            node = np.zeros(len(x), dtype=np.int64)
            while (inner := split[node] >= 0).any():
                low = x[rows, np.maximum(split[node], 0)] < at[node]
                node = np.where(inner, 2 * node + np.where(low, 1, 2), node)
            total += path[node]
        return 2.0 ** (-total / len(self.split) / self.usual)


def _mean_path(n: int) -> float:
    """Mean depth at which a random binary search tree of ``n`` rows ends."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def grow_forest(x: np.ndarray, trees: int = TREES, rows: int = ROWS_PER_TREE, seed: int = 7) -> Forest:
    rng = np.random.default_rng(seed)
    rows = min(rows, len(x))
    depth = max(1, int(np.ceil(np.log2(max(rows, 2)))))
    size = 2 ** (depth + 1) - 1
    split, at, path = np.full((trees, size), -1, dtype=np.int8), np.zeros((trees, size)), np.zeros((trees, size), dtype=np.float32)
    for t in range(trees):
        todo = [(0, 0, x[rng.choice(len(x), rows, replace=False)])]
        while todo:
            node, level, part = todo.pop()
            low, high = part.min(axis=0), part.max(axis=0)
            varied = np.flatnonzero(high > low)
            if level == depth or len(part) < 2 or not len(varied):
                path[t, node] = level + _mean_path(len(part))
                continue
            f = rng.choice(varied)
            cut = rng.uniform(low[f], high[f])
            cut = cut if cut > low[f] else high[f]
            split[t, node], at[t, node] = f, cut
            todo += [(2 * node + 1, level + 1, part[part[:, f] < cut]), (2 * node + 2, level + 1, part[part[:, f] >= cut])]
    return Forest(split, at, path, max(_mean_path(rows), 1.0))


@dataclass(frozen=True)
class Rules:
    """A forest and the highest score that is kept; no forest: only the fixed rules."""

    forest: Forest | None = None
    limit: float = 1.0


def _score(forest: Forest):
    @F.pandas_udf("double")
    def score(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.scores(statistics(counts)))

    return score


def fit(measured: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Rules:
    """Rules fitted to ``measured`` (doc_id, counts) and ``labels`` (doc_id, quality 0 or 1)."""
    marks = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    known = measured.select("doc_id", "counts").join(marks, "doc_id").where(~failed(F.col("counts")))
    good, bad = known.agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)).first()
    if not good:
        return Rules()
    share = min(1.0, sample_rows / good)
    few = max(round(share * good * BAD_SHARE), LEAST_BAD)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    # More bad documents than needed, so that there are enough whatever their hashes.
    limit = F.when(F.col("quality") == 1, share).otherwise(min(1.0, (20 + 2 * few) / max(bad, 1)))
    sample = known.where(draw < limit).select("quality", draw.alias("draw"), "counts.*").toPandas()
    sample = sample.sort_values(list(sample.columns))
    sample = pd.concat([sample[sample["quality"] == 1], sample[sample["quality"] == 0][:few]])
    forest = grow_forest(statistics(sample))
    steps = (
        known.select("quality", F.ceil(_score(forest)(F.col("counts")) * SCORE_STEPS).alias("step"))
        .groupBy("step").agg(F.sum(F.col("quality")).alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
        .orderBy("step").toPandas()
    )
    return Rules(forest, choose_limit(steps))


def choose_limit(steps: pd.DataFrame, good_weight: float = 20.0) -> float:
    """The score limit with the least weighted error over all labelled documents.

    Losing a good share of documents counts ``good_weight`` times as much as
    keeping the same share of bad ones. Between equal limits, the middle one is
    taken, which leaves most room on both sides.
    """
    good, bad = np.zeros(SCORE_STEPS + 1), np.zeros(SCORE_STEPS + 1)
    at = steps["step"].to_numpy(dtype=int)
    good[at], bad[at] = steps["good"], steps["bad"]
    if not bad.sum():
        return float(at.max()) / SCORE_STEPS
    lost = 1 - np.cumsum(good) / max(good.sum(), 1)
    missed = np.cumsum(bad) / bad.sum()
    cost = good_weight * lost + missed
    best = np.flatnonzero(cost <= cost.min() + 1e-12)
    return float(best[len(best) // 2]) / SCORE_STEPS


def failed(counts: Column) -> Column:
    """The fixed rules: under 50 words, or over half of the words in repeated 3-word windows."""
    words = counts.getField("n_words")
    return (words < MIN_WORDS) | (100 * counts.getField("n_repeat_words") > 50 * words)


def judge(counts: Column, rules: Rules) -> Column:
    """Whether a text with these counts is kept."""
    if rules.forest is None:
        return ~failed(counts)
    return ~failed(counts) & (_score(rules.forest)(counts) <= rules.limit)
