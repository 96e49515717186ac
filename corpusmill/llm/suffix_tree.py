"""Scoring texts with a probabilistic suffix tree.

The model writes a text byte by byte: its words in UTF-8 with one space between
them, then an end mark. The next byte depends on the longest known context, up
to ``DEPTH`` bytes back, across spaces into the words before. A context gets a
state of its own only if its next bytes differ enough from those of the shorter
context (a likelihood-ratio test). A state's distribution is smoothed with that
of the next shorter state, down to equal chances for all bytes.

A context with its next byte (a run) fits into one number. Texts are stored in
packed blocks of about ``BLOCK_BYTES``, and each block asks once for its
different words and runs. Runs with the same nearest bytes of context go to the
same task, so it sees all that the test and the smoothing of longer contexts
need. The answers then meet the block's texts again. Questions and answers are
one compressed row per block and task. Only the shortest contexts are known
everywhere: there can't be more than 256 ** 3 runs of them.

Odd input: null and empty texts consist of the end mark. A null id counts as
training text if ``held_out`` is null for it. Without training texts all bytes
are equally likely. A text longer than a block is read as a whole by one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.tables import written

DEPTH = 6
#: Contexts up to this length are judged once for all tasks.
SHORT = 2
LEAST_GAIN = 10.0
SMOOTHING = 2.0
BLOCK_BYTES = 8_000_000
#: Text whose runs one task judges, about.
TASK_BYTES = 8_000_000
#: Stands before and after each text; no word has it.
EDGE = b"\n"


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space in UTF-8, with A-Z as a-z."""
    return (text or "").encode("utf-8").lower().split()


def byte_runs(texts: list[list[bytes]], depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """A number for each byte of the texts and their end marks, and how many each text has.

    From its highest byte down, a number holds the ``depth`` bytes before the
    place, nearest first, then the byte at the place.
    """
    bodies = [b" ".join(words) for words in texts]
    sizes = np.array([len(body) + 1 for body in bodies], dtype=np.int64)
    held = np.frombuffer(EDGE * depth + b"".join(body + EDGE * depth for body in bodies), dtype=np.uint8)
    number = np.zeros(len(held) - depth, dtype=np.int64)
    for start in [*range(depth - 1, -1, -1), depth]:
        number <<= 8
        number |= held[start:start + len(number)]
    # Of the marks after a text, only the first is a place.
    place, ends = np.ones(len(number), dtype=bool), np.cumsum(sizes + depth - 1)
    for back in range(1, depth):
        place[ends - back] = False
    return number[place], sizes


def shortened(runs: np.ndarray, length: int, depth: int = DEPTH) -> np.ndarray:
    """Runs of ``depth`` bytes of context cut down to the nearest ``length``."""
    return (runs >> 8 * (depth + 1 - length) << 8) | (runs & 255)


def counted(numbers: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different runs in order, and how often each stands at a ``trained`` place."""
    # Sorting plain numbers is many times faster than finding the order of their places.
    both = np.sort((numbers << 1) | trained)
    runs = both >> 1
    starts = np.flatnonzero(np.concatenate(([True], runs[1:] != runs[:-1])))
    return runs[starts], np.add.reduceat(both & 1, starts)


def next_chances(runs: np.ndarray, n: np.ndarray, before: np.ndarray, shortest: int, depth: int = DEPTH) -> np.ndarray:
    """Chance of each run's last byte after the others, which are its context.

    ``n`` tells how often training texts have each run, ``before`` the chance
    after the nearest ``shortest - 1`` bytes. ``runs`` are different, and all
    those with the same nearest ``shortest`` bytes are there.
    """
    chance = before
    for length in range(shortest, depth + 1):
        run, short = pd.factorize(shortened(runs, length, depth))
        owner, _ = pd.factorize(short >> 8)
        count, shorter = np.bincount(run, n, len(short)), np.empty(len(short))
        shorter[run] = chance
        total = np.bincount(owner, count)[owner]
        share = np.where(count > 0, count / np.maximum(total, 1), shorter)
        state = (np.bincount(owner, count * np.log(share / shorter)) >= LEAST_GAIN) | (length == 0)
        chance = np.where(state[owner], (count + SMOOTHING * shorter) / (total + SMOOTHING), shorter)[run]
    return chance


def different_words(texts: list[list[bytes]]) -> tuple[np.ndarray, pa.Array]:
    """The different words in order, and which of them stands at each place."""
    coded = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary)
    place = np.empty(len(order), dtype=np.int64)
    place[order.to_numpy()] = np.arange(len(order))
    return place[coded.indices.to_numpy()], coded.dictionary.take(order)


def dealt(items: np.ndarray, tasks: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of items by task, and where each task's items start and those of the last one end in it."""
    task = (pd.util.hash_array(items, categorize=False) % tasks).astype(np.min_scalar_type(tasks))
    order = np.argsort(task, kind="stable")
    return order, np.searchsorted(task[order], np.arange(tasks + 1))


def _dealt_runs(runs: np.ndarray, tasks: int) -> tuple[np.ndarray, np.ndarray]:
    return dealt(runs >> 8 * (DEPTH - SHORT), tasks)


def _dealt_words(words: pa.Array, tasks: int) -> tuple[np.ndarray, np.ndarray]:
    return dealt(words.to_numpy(zero_copy_only=False), tasks)


def shrunk(values: np.ndarray) -> bytes:
    """Compressed values, after their number; first bytes of all values stand together, then second ones, and so on."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def restored(data: bytes, kind: type) -> np.ndarray:
    """The values of ``kind`` that ``shrunk`` compressed."""
    size, width = int.from_bytes(data[:4], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[4:], size * width, "zstd", asbytes=True), np.uint8)
    return planes.reshape(width, size).T.copy().view(kind).ravel()


def shrunk_runs(runs: np.ndarray) -> bytes:
    """Compressed runs in ascending order, each as its last byte and the step from the context before."""
    return shrunk(np.diff(runs >> 8, prepend=0) << 8 | runs & 255)


def restored_runs(data: bytes) -> np.ndarray:
    steps = restored(data, np.int64)
    return np.cumsum(steps >> 8) << 8 | steps & 255


def _packed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents; their words have one space between them and texts one end mark."""
    docs, size, kind = [], 0, pa.null()

    def block() -> pa.RecordBatch:
        ids, held_out, bodies = zip(*docs)
        text = EDGE.join(bodies)
        return pa.RecordBatch.from_pydict({
            "ids": pa.array([ids], pa.list_(kind)), "held_out": pa.array([held_out], pa.list_(pa.bool_())),
            "size": [len(text)], "texts": [pa.compress(text, "zstd", asbytes=True)],
        })

    for part in parts:
        kind = part["id"].type
        for doc_id, text, held_out in zip(part["id"].to_pylist(), part["text"], part["held_out"].to_pylist()):
            docs.append((doc_id, held_out, b" ".join(split_words(text.as_py()))))
            size += len(docs[-1][2]) + 1
            if size >= BLOCK_BYTES:
                yield block()
                docs, size = [], 0
    if docs:
        yield block()


def _texts(texts: pa.Scalar, size: pa.Scalar) -> list[list[bytes]]:
    return [body.split() for body in pa.decompress(texts.as_py(), size.as_py(), "zstd", asbytes=True).split(EDGE)]


def _short_runs(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in blocks:
        for held_out, size, texts in zip(part["held_out"], part["size"], part["texts"]):
            numbers, sizes = byte_runs(_texts(texts, size), SHORT)
            runs, n = counted(numbers, np.repeat(~np.array(held_out.as_py()), sizes))
            yield pa.RecordBatch.from_pydict({"run": runs, "n": n})


def _asked(tasks: int):
    """Different runs and words of each block for each task, with how often the block's training texts have them."""

    def ask(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks:
            for block, held_out, size, packed in zip(part["block"], part["held_out"], part["size"], part["texts"]):
                texts, trained = _texts(packed, size), ~np.array(held_out.as_py())
                numbers, sizes = byte_runs(texts)
                runs, n = counted(numbers, np.repeat(trained, sizes))
                order, ends = _dealt_runs(runs, tasks)
                cuts = [order[a:b] for a, b in zip(ends[:-1], ends[1:])]
                rows = {
                    "block": np.full(tasks, block.as_py()), "task": np.arange(tasks, dtype=np.int32),
                    "runs": [shrunk_runs(runs[cut]) for cut in cuts], "n": [shrunk(n[cut]) for cut in cuts],
                }
                at, words = different_words(texts)
                n = np.bincount(at, np.repeat(trained, [len(t) for t in texts]), len(words)).astype(np.int64)
                order, word_ends = _dealt_words(words, tasks)
                words, cuts = words.take(pa.array(order)).to_pylist(), list(zip(word_ends[:-1], word_ends[1:]))
                rows["words"] = [shrunk(np.frombuffer(EDGE.join(words[a:b]), np.uint8)) for a, b in cuts]
                rows["word_n"] = [shrunk(n[order[a:b]]) for a, b in cuts]
                yield pa.RecordBatch.from_pydict(rows).filter(pa.array(np.diff(ends) + np.diff(word_ends) > 0))

    return ask


def _judged(short: np.ndarray, short_chances: np.ndarray):
    """Log10 chances of runs and counts of words, as each block asked for them.

    A row of block -1 tells how many different words of training texts there are.
    """

    def judge(asked: pa.Table) -> pa.Table:
        asked = {column: asked[column].to_pylist() for column in asked.column_names}
        parts = [restored_runs(row) for row in asked["runs"]]
        at, runs = pd.factorize(np.concatenate(parts), sort=True)
        n = np.bincount(at, np.concatenate([restored(row, np.int64) for row in asked["n"]]), len(runs))
        before = short_chances[np.searchsorted(short, shortened(runs, SHORT))]
        chances = np.log10(next_chances(runs, n, before, SHORT + 1)).astype(np.float32)[at]
        chances = np.split(chances, np.cumsum([len(part) for part in parts])[:-1])

        parts = [restored(row, np.uint8).tobytes().split() for row in asked["words"]]
        words = pa.array([word for part in parts for word in part], pa.binary()).dictionary_encode()
        at, n = words.indices.to_numpy(), np.concatenate([restored(row, np.int64) for row in asked["word_n"]])
        count = np.bincount(at, n, len(words.dictionary)).astype(np.int64)
        counts = np.split(count[at], np.cumsum([len(part) for part in parts])[:-1])
        return pa.table({
            "block": pa.array([*asked["block"], -1], pa.int64()), "task": pa.array([*asked["task"], 0], pa.int32()),
            "chances": [*map(shrunk, chances), None], "counts": [*map(shrunk, counts), shrunk(np.array([np.count_nonzero(count)]))],
        })

    return judge


def _text_scores(blocks: pa.Table, answers: pa.Table, tasks: int) -> pa.Table:
    """Sums over each text's words and bytes."""
    answers = answers.sort_by("task")
    counts = np.concatenate([restored(row, np.int64) for row in answers["counts"].to_pylist()])
    kind = blocks["ids"].type.value_type
    if not blocks.num_rows:
        row = {"id": None, "held_out": None, "words": None, "known": int(counts.sum()), "base": None, "score": None}
        return pa.table({c: pa.array([v], t) for (c, v), t in zip(row.items(), [kind, pa.bool_(), *[pa.int64()] * 2, *[pa.float64()] * 2])})
    texts = _texts(blocks["texts"][0], blocks["size"][0])
    numbers, sizes = byte_runs(texts)
    at, runs = pd.factorize(numbers, sort=True)
    chances = np.empty(len(runs))
    chances[_dealt_runs(runs, tasks)[0]] = np.concatenate([restored(row, np.float32) for row in answers["chances"].to_pylist()])
    scores = np.add.reduceat(chances[at], np.cumsum(sizes) - sizes)

    at, words = different_words(texts)
    found, n_words = np.empty(len(words)), np.array([len(t) for t in texts], dtype=np.int64)
    found[_dealt_words(words, tasks)[0]] = counts
    found, owner = found[at], np.repeat(np.arange(len(texts)), n_words)
    return pa.table({
        "id": pa.array(blocks["ids"][0].as_py(), kind), "held_out": pa.array(blocks["held_out"][0].as_py(), pa.bool_()), "words": n_words,
        "known": np.bincount(owner, found > 0, len(texts)).astype(np.int64),
        "base": np.bincount(owner, np.log10(found + 1.0), len(texts)).astype(np.float64), "score": scores,
    })


def score_texts(docs: DataFrame, held_out: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Scores of all texts by a tree learned from those that aren't ``held_out``.

    Returns ``id``, ``held_out``, ``n_tokens`` (words and the end mark),
    ``n_known`` (those that training texts have), ``train_tokens``,
    ``base_score`` (log10 chance by add-one word frequencies, with one chance
    for all unknown words) and ``score`` (log10 chance of all bytes by the
    tree, those of unknown words too).
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    kind = dict(docs.dtypes)[doc_id]
    blocks = rows.mapInArrow(_packed, f"ids array<{kind}>, held_out array<boolean>, size long, texts binary")
    blocks = written(blocks.withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    size = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # At most 256 ** 3 rows.
    short = blocks.mapInArrow(_short_runs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas().sort_values("run")
    runs = short["run"].to_numpy(dtype=np.int64)
    chances = next_chances(runs, short["n"].to_numpy(dtype=np.int64), np.full(len(runs), 1 / 256), 0, SHORT)

    tasks = 1 + size // TASK_BYTES
    asked = blocks.mapInArrow(_asked(tasks), "block long, task int, runs binary, n binary, words binary, word_n binary")
    answers = asked.groupBy("task").applyInArrow(_judged(runs, chances), "block long, task int, chances binary, counts binary")
    summed = written(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda texts, found: _text_scores(texts, found, tasks), f"id {kind}, held_out boolean, words long, known long, base double, score double"
    ), "text-scores")
    trained = ~F.col("held_out")
    texts, tokens, different = summed.agg(
        F.count(F.when(trained, 1)), F.coalesce(F.sum(F.when(trained, F.col("words") + 1)), F.lit(0)),
        F.coalesce(F.sum(F.when(F.col("held_out").isNull(), F.col("known"))), F.lit(0)),
    ).first()
    different += texts > 0
    n_tokens = F.col("words") + 1
    return summed.where("held_out IS NOT NULL").select(
        "id", "held_out", n_tokens.alias("n_tokens"), (F.col("known") + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(texts + 1)) - n_tokens * float(np.log10(tokens + different + 1))).alias("base_score"), "score",
    )
