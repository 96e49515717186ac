"""Spelling variants of words, found with search schemes over an FM-index.

Two words are near if one inserted, deleted or replaced character turns one
into the other. That error leaves either half of a word untouched, so each word
is looked up twice: its right half must match exactly and its left half with
one error, then the other way round. A lookup reads a word from its exact end
in an index of the words, delimited and sorted; the second time all words are
written backwards. The state of a lookup is an interval of suffix ranks, and the
last delimiter turns it into an interval of words.

An index holds only words that share exact halves. Words go to a task by their
halves, each half to be searched with the words that ask for it. A half that
very many words share is cut into slices, and tasks then search one slice of
the words for another one. What leaves a task are sums and the best match for
each word, not pairs.

Odd input: null and empty texts have no words. Repeated rows count as often as
they are there; a null id counts as an empty one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.tables import written

LEAST_LETTERS = 5
LEAST_COUNT = 3
#: How many times as frequent as a word its form must be.
FACTOR = 2
SLICE_WORDS = 20_000
#: Words to be indexed in a task, about.
TASK_WORDS = 20_000
#: States that a lookup extends at a time.
STATES = 1 << 17


class WordIndex:
    """An FM-index of sorted words between delimiters.

    Rows are the suffixes in order, delimiters first and in the order of the
    words that follow them; so the rows of a delimited word are its places.
    """

    def __init__(self, words: list[str], letters: np.ndarray):
        #: ``letters``: the code points that are known; letter ``i`` has number ``i + 1``, delimiters have 0.
        self.words = len(words)
        text = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), dtype=np.uint32)
        text = np.where(text == 0, 0, np.searchsorted(letters, text) + 1)
        # Delimiters all differ, so no comparison of suffixes goes beyond a word's end.
        rank = np.where(text == 0, np.cumsum(text == 0) - 1, text + len(words))
        width, longest = 1, max(map(len, words), default=0) + 1
        while width < longest:
            after = np.zeros(len(rank), dtype=np.int64)
            after[:-width] = rank[width:] + 1
            rank = np.unique(rank * (len(rank) + len(letters) + 2) + after, return_inverse=True)[1]
            width *= 2
        order = np.argsort(rank, kind="stable")
        before = text[order - 1]
        before[0] = -1  # Nothing stands before the first delimiter.
        self.less = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(letters) + 1))[:-1]]).astype(np.int32)
        #: How often each letter stands before the first ``row`` suffixes.
        self.count = np.zeros((len(text) + 1, len(letters) + 1), dtype=np.int32)
        self.count[1:] = before[:, None] == np.arange(len(letters) + 1)
        np.cumsum(self.count, axis=0, out=self.count)

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after putting a letter before each match."""
        return self.less[letter] + self.count[low, letter], self.less[letter] + self.count[high, letter]

    def extend_by_all(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All (state, letter) that match something, with their intervals; delimiters aside."""
        first, last = self.count[low], self.count[high]
        state, letter = np.nonzero(last[:, 1:] > first[:, 1:])
        letter += 1
        return state, letter, self.less[letter] + first[state, letter], self.less[letter] + last[state, letter]


def near_words(index: WordIndex, queries: np.ndarray, sizes: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, indexed word) with one error before the last ``exact`` letters; pairs can repeat.

    ``queries`` has a row of letter numbers for each query, filled up with 0.
    """
    at = sizes.copy()
    low, high, query = np.zeros(len(sizes), np.int64), np.full(len(sizes), index.words + 1), np.arange(len(sizes))
    for _ in range(int(exact.max(initial=0))):
        busy = (at > sizes - exact) & (low < high)
        at[busy] -= 1
        low[busy], high[busy] = index.extend(low[busy], high[busy], queries[query[busy], at[busy]])
    keep = low < high
    right = query[keep], at[keep], low[keep], high[keep]  # States without an error so far.
    wrong, found = tuple(x[:0] for x in right), []  # States with one, as far along in their queries.
    while len(right[0]) or len(wrong[0]):
        query, at, low, high = right
        state, letter, new_low, new_high = index.extend_by_all(low, high)
        added = query[state], at[state], new_low, new_high
        other = (at[state] > 0) & (letter != queries[query, at - 1][state])
        replaced = query[state][other], at[state][other] - 1, new_low[other], new_high[other]
        dropped = query[at > 0], at[at > 0] - 1, low[at > 0], high[at > 0]
        wrong = _joined(wrong, added)
        ended = wrong[1] == 0
        found.append(_delimited(index, *(x[ended] for x in wrong)))
        wrong = _different(index, _joined(_next(index, queries, wrong), replaced, dropped))
        right = _next(index, queries, right)
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return _joined(*found)


def _joined(*parts: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    return tuple(map(np.concatenate, zip(*parts)))


def _next(index: WordIndex, queries: np.ndarray, states: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """The states with letters left to match, after matching the next one."""
    query, at, low, high = (x[states[1] > 0] for x in states)
    at = at - 1
    low, high = index.extend(low, high, queries[query, at])
    return tuple(x[low < high] for x in (query, at, low, high))


def _different(index: WordIndex, states: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """One of each group of equal states, which errors at several places in a run of one letter lead to."""
    query, _, low, high = states
    rows = len(index.count)
    first = np.unique((query * rows + low) * rows + high, return_index=True)[1]
    return tuple(x[first] for x in states)


def _delimited(index: WordIndex, query: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, indexed word) for the matches that begin at a delimiter."""
    low, high = index.extend(low, high, at)
    width = high - low
    place = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
    return np.repeat(query, width), np.repeat(low, width) + place


def _matches(part: pd.DataFrame) -> pd.DataFrame:
    """For each asking word of a task: how many near words it has here, and the best of them."""
    entries = part[part["entry"]].sort_values("spelled", ignore_index=True)
    asks = part[~part["entry"]].reset_index(drop=True)
    nothing = pd.DataFrame({"word": [], "near": [], "best_n": [], "best": []})
    if entries.empty or asks.empty:
        return nothing
    words, asked = entries["spelled"].tolist(), asks["spelled"].tolist()
    letters = np.unique(np.frombuffer("".join(set("".join(words) + "".join(asked))).encode("utf-32-le"), dtype=np.uint32))
    index = WordIndex(words, letters)
    halves = {h: i for i, h in enumerate(sorted(set(part["bucket"])))}
    bucket, wanted = (f["bucket"].map(halves).to_numpy() for f in (entries, asks))
    sizes, exact = np.array([len(w) for w in asked]), asks["exact"].to_numpy()
    backwards = part["backwards"].iloc[0]
    real = [w[::-1] for w in words] if backwards else words
    place = np.empty(len(real), dtype=np.int64)
    place[sorted(range(len(real)), key=real.__getitem__)] = np.arange(len(real))
    often, found = entries["n"].to_numpy(), []
    order = np.argsort(sizes, kind="stable")
    start = 0
    while start < len(order):
        # Blocks of queries of similar length, about STATES letters each.
        end = start + 1
        while end < len(order) and (end - start + 1) * sizes[order[end]] <= STATES:
            end += 1
        some = order[start:end]
        width = int(sizes[some].max())
        codes = np.frombuffer("".join(asked[i].ljust(width, "\0") for i in some).encode("utf-32-le"), dtype=np.uint32).reshape(-1, width)
        codes = np.where(codes == 0, 0, np.searchsorted(letters, codes) + 1)
        query, entry = near_words(index, codes, sizes[some], exact[some])
        query = some[query]
        same = bucket[entry] == wanted[query]
        pairs = np.unique(query[same] * len(words) + entry[same])
        found.append(pairs)
        start = end
    query, entry = np.divmod(np.concatenate(found), len(words))
    if backwards:
        # Words that agree in the other half, too, were found when that one was matched exactly.
        new = [not words[e].startswith(asked[q][:sizes[q] - exact[q]]) for q, e in zip(query.tolist(), entry.tolist())]
        query, entry = query[new], entry[new]
    if not len(query):
        return nothing
    order = np.lexsort((place[entry], -often[entry], query))
    query, entry = query[order], entry[order]
    who, first, near = np.unique(query, return_index=True, return_counts=True)
    spelled = asks["spelled"].to_numpy()[who]
    return pd.DataFrame({
        "word": [w[::-1] for w in spelled] if backwards else spelled, "near": near,
        "best_n": often[entry[first]], "best": [real[e] for e in entry[first]],
    })


def near_counts(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the best near word (``form_n``, ``form``) for different words with counts (``word``, ``n``) that have any."""
    size = F.length("word")
    directions = F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards")
    spelled = words.select("n", size.alias("size"), "word", directions).select(
        "n", "size", "backwards", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("spelled")
    )
    half = lambda length: F.when(F.col("backwards"), F.floor(length / 2)).otherwise(F.ceil(length / 2)).cast("int")
    # A word can be near to words that are a letter shorter or longer, whose halves differ from its own.
    lengths = F.array_distinct(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: half(F.col("size") + d)))
    entries = spelled.select("*", F.lit(True).alias("entry"), F.explode(lengths).alias("exact"))
    asks = spelled.select("*", F.lit(False).alias("entry"), half(F.col("size")).alias("exact"))
    rows = entries.unionByName(asks)
    rows = rows.withColumn("bucket", F.concat(F.when(F.col("backwards"), "<").otherwise(">"), F.expr("right(spelled, exact)"))).drop("size")
    large = rows.where("entry").groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > SLICE_WORDS)
    large = large.select("bucket", F.ceil(F.col("members") / SLICE_WORDS).cast("int").alias("slices"))
    dealt = rows.join(large, "bucket", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = F.pmod(F.xxhash64(F.lit("slice"), "spelled"), F.col("slices")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    tasks = 1 + 4 * words.count() // TASK_WORDS
    # The slice of the entries, then that of the asking words.
    part = F.when(F.col("entry"), F.concat_ws("/", "own", "other")).otherwise(F.concat_ws("/", "other", "own"))
    dealt = dealt.withColumn("bucket", F.concat_ws("/", "bucket", part))
    task = F.pmod(F.xxhash64(F.lit("task"), "bucket"), F.lit(tasks))
    found = dealt.select("backwards", task.alias("task"), "bucket", "entry", "exact", "spelled", "n").groupBy("backwards", "task").applyInPandas(
        _matches, "word string, near long, best_n long, best string"
    )
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", (-F.col("b.less")).alias("form_n"), F.col("b.best").alias("form")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at each word (``word``, ``form``).

    Each pass doubles how far a word sees along its chain. A form is at least
    ``FACTOR`` times as frequent as its word, so chains are short.
    """
    now = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not now.where("moved").isEmpty():
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        now = written(
            now.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "forms",
        )
    return now.select("word", "root")


def group_spellings(words: DataFrame, factor: int = FACTOR) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for different words with their counts (``word``, ``n``).

    The form of a word is its most frequent near word (of equal ones the first
    in code point order), if that is at least ``factor`` (over 1) times as frequent.
    """
    words = written(words.select("word", "n"), "counted-words")
    near = words.join(near_counts(words), "word", "left")
    enough = F.col("form_n") >= factor * F.col("n")
    judged = written(
        near.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("form")).alias("form"),
            F.when(enough, F.col("form_n")).alias("form_n"),
        ),
        "spellings",
    )
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def count_words(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of the words in a column ``word`` that are long and frequent enough."""
    long_enough = words.where(F.length("word") >= least_letters)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters up to U+00FF in a text, with A-Z as a-z."""
    upper = "".join(map(chr, range(65, 91)))
    return F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
