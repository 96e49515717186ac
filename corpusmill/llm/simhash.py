"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set where it is set in over half of the
hashes of the text's word shingles. Documents whose fingerprints differ in at
most ``max_bits`` bits are linked, and linked documents form groups.

Links come from a self-join of a binary trie over the different fingerprints.
Two nodes are walked down together, the bits in which they differ are added
up, and a pair of nodes is left as soon as they exceed the budget. To spread
the join, the 64 bits are read in three orders, each with another third in
front: two fingerprints within the budget differ in few bits of at least one
third, so each order only follows pairs with few differences there. Every task
gets one subtree with the nearby fingerprints of its neighbour subtrees.

A task returns a spanning forest of its links, so a group of thousands of near
copies sends one link per fingerprint instead of all pairs.

Odd input: null and empty texts have fingerprint zero and are linked like any
other. Ids may be null or repeated; a group's id is its smallest id that isn't
null.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.components import components
from corpusmill.llm.tables import met_in_parts, packed, unpacked, written

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
ORDERS = 3
LEADING = BITS // ORDERS
SUBTREE_ROWS = 8_192
TASK_ROWS = 200_000
FRONTIER = 1_000_000
HASH_BLOCK = 1 << 16


def text_fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint as an unsigned number; A-Z count as a-z, words are separated by ASCII white space."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - width + 1)
    first, last = starts[:n], ends[-n:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, HASH_BLOCK):
        spans = zip(first[at:at + HASH_BLOCK].tolist(), last[at:at + HASH_BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def text_key(text: str | None) -> int:
    """What Spark's ``xxhash64`` gives for a text, unsigned."""
    return HASH_SEED if text is None else xxhash.xxh64_intdigest(text.encode("utf-8"), HASH_SEED)


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """``print``, the fingerprint, and ``text_key``, a hash of the whole text, as signed longs."""

    @F.pandas_udf("print long, text_key long")
    def prints(texts: pd.Series) -> pd.DataFrame:
        both = {"print": [text_fingerprint(t, width) for t in texts], "text_key": [text_key(t) for t in texts]}
        return pd.DataFrame({k: np.array(v, dtype=np.uint64).view(np.int64) for k, v in both.items()})

    return prints(text)


def _flips(bits: int, most: int) -> list[int]:
    """Numbers of ``bits`` bits of which 1 to ``most`` are set."""
    return [sum(1 << i for i in c) for k in range(1, min(most, bits) + 1) for c in combinations(range(bits), k)]


class TriePairs:
    """The binary trie over sorted fingerprints: a node is a range of them that share their first bits."""

    def __init__(self, prints: np.ndarray, budget: int, leading_budget: int, leading: int):
        self.prints, self.budget, self.leading_budget, self.leading = prints, budget, leading_budget, leading
        n = len(prints)
        self.ones = np.zeros((BITS, n + 1), dtype=np.int32)
        for d in range(BITS):
            np.cumsum((prints >> np.uint64(BITS - 1 - d)) & np.uint64(1), out=self.ones[d, 1:])
        self.group = np.arange(n)
        near = np.flatnonzero(np.bitwise_count(prints[1:] ^ prints[:-1]) <= budget)
        self.join(near, near + 1)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Unite the groups of linked fingerprints; a group is named by its first member."""
        while len(a):
            low, high = np.minimum(self.group[a], self.group[b]), np.maximum(self.group[a], self.group[b])
            apart = low < high
            if not apart.any():
                break
            np.minimum.at(self.group, high[apart], low[apart])
            while (further := self.group[self.group]).tobytes() != self.group.tobytes():
                self.group = further
            a, b = a[apart], b[apart]
        edges = np.flatnonzero(np.diff(self.group)) + 1
        ends = np.append(edges, len(self.group))
        self.run_end = np.repeat(ends, np.diff(np.concatenate(([0], ends))))

    def open(self, pairs: np.ndarray) -> np.ndarray:
        """Pairs of nodes that aren't all in one group already."""
        a, a_end, b, b_end = pairs[:4]
        done = (self.group[a] == self.group[b]) & (self.run_end[a] >= a_end) & (self.run_end[b] >= b_end)
        return pairs[:, ~done]

    def walk(self, depth: int, pairs: np.ndarray) -> None:
        """Follow pairs (start and end of both nodes, differing bits) from ``depth`` down to single fingerprints."""
        todo = [(depth, pairs)]
        while todo:
            depth, pairs = todo.pop()
            pairs = self.open(pairs)
            single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
            if depth >= self.leading and single.any():
                a, b = pairs[0, single], pairs[2, single]
                linked = np.bitwise_count(self.prints[a] ^ self.prints[b]) <= self.budget
                if linked.any():
                    self.join(a[linked], b[linked])
                pairs = pairs[:, ~single]
            if not pairs.shape[1] or depth == BITS:
                continue
            if pairs.shape[1] > FRONTIER:
                half = pairs.shape[1] // 2
                todo += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
                continue
            todo.append((depth + 1, self.children(depth, pairs)))

    def children(self, depth: int, pairs: np.ndarray) -> np.ndarray:
        a, a_end, b, b_end, differing = pairs
        ones = self.ones[depth]
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same = a == b
        most = self.leading_budget if depth < self.leading else self.budget
        further = differing + 1
        made = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differing]),
            np.stack([a_mid, a_end, b_mid, b_end, differing]),
            np.stack([a, a_mid, b_mid, b_end, further]),
            np.stack([a_mid, a_end, b, b_mid, further])[:, ~same],
        ], axis=1)
        return made[:, (made[0] < made[1]) & (made[2] < made[3]) & (made[4] <= most)]


def _forest_of_subtree(depth: int, max_bits: int):
    """For one task: links between the fingerprints that it got, one fewer than a group has members."""

    def links(part: pd.DataFrame) -> pd.DataFrame:
        prints = part["turned"].to_numpy().view(np.uint64)
        order = np.argsort(prints, kind="stable")
        prints, home = prints[order], part["home"].to_numpy()[order]
        trie = TriePairs(prints, max_bits, max_bits // ORDERS, LEADING)
        heads = prints >> np.uint64(BITS - depth) if depth else np.zeros(len(prints), np.uint64)
        starts = np.concatenate(([0], np.flatnonzero(np.diff(heads)) + 1))
        ends = np.append(starts[1:], len(prints))
        own = np.flatnonzero(home[starts])
        if len(own):
            a, a_end = np.full(len(starts), starts[own[0]]), np.full(len(starts), ends[own[0]])
            apart = np.bitwise_count(heads[starts] ^ heads[starts[own[0]]]).astype(np.int64)
            trie.walk(depth, np.stack([a, a_end, starts, ends, apart]))
        linked = np.flatnonzero(trie.group != np.arange(len(prints)))
        raw = part["print"].to_numpy()[order]
        return pd.DataFrame({"a": raw[linked], "b": raw[trie.group[linked]]})

    return links


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` bits; ``prints`` has each ``print`` once."""
    leading_budget = max_bits // ORDERS
    depth = min(LEADING, max(0, ceil(log2(max(1, prints.count()) / SUBTREE_ROWS))))
    turned = F.explode(F.array(*[
        F.struct(F.lit(k).alias("order"), (F.shiftleft("print", k * LEADING).bitwiseOR(F.shiftrightunsigned("print", BITS - k * LEADING)) if k else F.col("print")).alias("turned"))
        for k in range(ORDERS)
    ]))
    items = prints.select("print", turned.alias("t")).select("print", "t.*")
    head = F.shiftrightunsigned("turned", BITS - depth) if depth else F.lit(0).cast("long")
    items = items.withColumn("head", head)
    near = [F.col("head").bitwiseXOR(F.lit(m).cast("long")) for m in _flips(depth, leading_budget)]
    places = F.filter(F.array(F.col("head"), *near), lambda h: h <= F.col("head"))
    items = items.withColumn("subtree", F.explode(places)).withColumn("home", F.col("head") == F.col("subtree")).drop("head")
    dealt = met_in_parts(items, ["order", "subtree"], "print", TASK_ROWS)
    return dealt.groupBy("order", "subtree", "first", "second").applyInPandas(_forest_of_subtree(depth, max_bits), "a long, b long")


def group_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``print`` and ``group`` for the fingerprints (column ``print``) that are linked with another one."""
    found = components(linked_prints(prints.select("print").distinct(), max_bits))
    return found.select(F.col("node").alias("print"), F.col("component").alias("group"))


def group_documents(docs: DataFrame, max_bits: int = MAX_BITS, width: int = SHINGLE_WORDS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``id``, ``text_key``, ``print``, ``group`` and ``component_id`` (the group's smallest id) of each document."""
    marked = written(docs.select(F.col(doc_id).alias("id"), fingerprint(F.col(text), width).alias("made")), "fingerprints")
    marked = marked.select("id", "made.*")
    each = marked.groupBy("print").agg(F.min("id").alias("least"))
    each = each.join(group_prints(each, max_bits), "print", "left").withColumn("group", F.coalesce("group", "print"))
    least = each.groupBy("group").agg(F.min("least").alias("component_id"))
    return marked.join(each.drop("least").join(least, "group"), "print")


def keep_one_of_each_group(docs: DataFrame, max_bits: int = MAX_BITS, width: int = SHINGLE_WORDS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The document with the smallest id of each group; of rows that share this id, one."""
    kept = (
        group_documents(docs, max_bits, width, text, doc_id)
        .where(F.col("id").eqNullSafe(F.col("component_id")))
        .groupBy("group").agg(F.first("id").alias("kept_id"), F.min("text_key").alias("kept_key"))
    )
    marked = packed(docs, id=F.col(doc_id), text_key=F.xxhash64(text))
    stay = marked.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key")))
    return unpacked(stay.dropDuplicates(["group"]), docs.columns)
