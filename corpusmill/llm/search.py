"""Ranked lexical search by NRA, top-k search that reads impact-sorted lists and nothing else.

A document's score is the sum of the impacts of a query's terms in it. Each task
indexes a shard of the documents: for each term of the queries, the documents
that have it, those with the highest impact first. It then reads the lists of a
query from the top. What was read of a document is a lower bound of its score;
adding the next impact of each list that it hasn't shown up in gives an upper
bound. Documents whose upper bound is below the k-th best lower bound drop out,
and reading goes on until the scores of all others are exact. So a shard's best
documents come with whole scores and in their final order, and the best of all
shards are the best of all documents.

Queries are searched in blocks of about ``BLOCK_CHARS`` characters, each in one
pass over all documents, so the driver never holds more terms than that.

Odd input: null or empty texts have no terms; as documents they are in no
result and no statistic, as queries they have no rows. Repeated rows are
documents of their own. A null document id comes after all others among equal
scores; a null item id is an id like any other.
Items with one id and different texts are ranked each by itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from corpusmill.llm.tables import written

BEST = 10
BLOCK_CHARS = 4_000_000
#: (document, term) entries that a task indexes at a time.
SHARD_ENTRIES = 4_000_000
#: Entries read from each list before the bounds are first compared.
FIRST_READ = 512

#: A-Z become a-z; other ASCII characters that are neither letters nor digits become spaces.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def split_terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and all characters beyond ASCII, with A-Z as a-z."""
    return (text or "").encode("utf-8").translate(_LETTERS).split()


def _forward(vocabulary: dict[bytes, int]):
    """Documents as their number of terms and the queries' terms that they have."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                words = split_terms(text.as_py())
                found = np.fromiter(map(vocabulary.get, words, repeat(-1)), dtype=np.int32, count=len(words))
                term, count = np.unique(found[found >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(term)
                counts.append(count.astype(np.int32))
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(terms, ints), pa.array(counts, ints)],
                names=["id", "n", "terms", "counts"],
            )

    return index


def impacts(weight: np.ndarray, tf: np.ndarray, size: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What a term that occurs ``tf`` times adds to the score of a document of ``size`` terms, in whole numbers."""
    length = 25 + (75 * size * documents) // terms
    return weight * ((1_000_000_000 * tf) // (1000 * tf + 8 * length))


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, best: int, first_read: int = FIRST_READ) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` documents with the highest sums of impacts, and these sums.

    A list holds different document numbers below ``documents`` and their
    impacts, highest first. Of equal sums the smaller number comes first; sums
    of 0 don't count.
    """
    lower, seen = np.zeros(documents, dtype=np.int64), np.zeros((len(lists), documents), dtype=bool)
    alive, at, step = None, 0, first_read
    while True:
        ahead = np.zeros(len(lists), dtype=np.int64)
        for i, (docs, impact) in enumerate(lists):
            new, gain = docs[at:at + step], impact[at:at + step]
            if alive is not None:
                new, gain = new[alive[new]], gain[alive[new]]
            lower[new] += gain
            seen[i, new] = True
            ahead[i] = impact[at + step] if at + step < len(impact) else 0
        at, step = at + step, step * 4
        bound = max(1, np.partition(lower, -best)[-best] if documents >= best else 0)
        if alive is None and ahead.sum() >= bound:
            continue
        # From here on, no document that hasn't been seen can reach the result.
        left = np.flatnonzero((lower > 0) if alive is None else alive)
        missing = ahead @ ~seen[:, left]
        kept = lower[left] + missing >= bound
        left, missing = left[kept], missing[kept]
        if not missing.any():
            order = np.lexsort((left, -lower[left]))[:best]
            return left[order], lower[left[order]]
        alive = np.zeros(documents, dtype=bool)
        alive[left] = True


def _search_shard(shard: pa.Table, queries: list[tuple[int, dict[int, int]]], weights: np.ndarray, totals: tuple[int, int], best: int) -> pa.Table:
    """The best documents of one shard for each query."""
    shard = shard.sort_by("id").combine_chunks()
    sizes = shard["n"].to_numpy()
    lists = shard["terms"].combine_chunks()
    doc = np.repeat(np.arange(len(shard)), np.diff(lists.offsets.to_numpy()))
    term, tf = lists.flatten().to_numpy(), shard["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
    impact = impacts(weights[term], tf, sizes[doc], *totals)
    order = np.lexsort((doc, -impact, term))
    doc, impact = doc[order], impact[order]
    starts = np.searchsorted(term[order], np.arange(len(weights) + 1))
    rows = []
    for query, terms in queries:
        read = [(doc[starts[t]:starts[t + 1]], impact[starts[t]:starts[t + 1]] * times) for t, times in terms.items()]
        found, score = best_documents([r for r in read if len(r[0])], len(shard), best)
        rows.append(pd.DataFrame({"query": query, "place": found, "score": score}))
    out = pd.concat(rows)
    return pa.table([
        pa.array(out["query"], pa.int32()), shard["id"].take(pa.array(out["place"], pa.int64())), pa.array(out["score"], pa.int64()),
    ], names=["query", "id", "score"])


def _search(queries: list[tuple[int, dict[int, int]]], weights: np.ndarray, totals: tuple[int, int], best: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(batch.column("terms").flatten())
            if entries >= SHARD_ENTRIES:
                yield from _search_shard(pa.Table.from_batches(held), queries, weights, totals, best).to_batches()
                held, entries = [], 0
        if entries:
            yield from _search_shard(pa.Table.from_batches(held), queries, weights, totals, best).to_batches()

    return search


def _search_block(docs: DataFrame, items: list[Row], best: int) -> DataFrame:
    """``query`` (the place in ``items``), ``id`` and ``score`` of the best documents of each shard."""
    split = [Counter(split_terms(item.text)) for item in items]
    vocabulary = {term: i for i, term in enumerate(sorted({t for terms in split for t in terms}))}
    queries = [(number, {vocabulary[t]: times for t, times in terms.items()}) for number, terms in enumerate(split) if terms]
    id_type = dict(docs.dtypes)["id"]
    forward = docs.mapInArrow(_forward(vocabulary), f"id {id_type}, n long, terms array<int>, counts array<int>")
    forward = written(forward.where("n > 0"), "search-terms")
    documents, terms = forward.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = forward.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).toPandas()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    weights[having["term"]] = [floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in having["n"].tolist()]
    return forward.mapInArrow(_search(queries, weights, (documents, terms), best), f"query int, id {id_type}, score long")


def search(docs: DataFrame, items: DataFrame, best: int = BEST, text: str = "text", doc_id: str = "doc_id", item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``best`` documents for each different item."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    asked = written(items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct(), "search-items")
    blocks = 1 + asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // BLOCK_CHARS
    found = []
    for block in range(blocks):
        chosen = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = items.sparkSession.createDataFrame(
            [(number, item.item_id) for number, item in enumerate(chosen)], f"query int, item_id {dict(asked.dtypes)['item_id']}"
        )
        ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        top = _search_block(rows, chosen, best).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= best)
        found.append(top.join(names, "query").select("item_id", "rank", "id", "score"))
    return reduce(DataFrame.unionByName, found)
