"""Token counts that follow edits without encoding a whole document again.

A document's text is cut into segments where a token can't cross: between a
character and the white space after it. A segment tree over them holds the
number of tokens and characters of each segment and their sums. An edit encodes
again only the segments that it touches, with a neighbour where it reaches a
segment's border, and then updates the sums above them.

Odd input: a null or empty text has one empty segment and no tokens. Edits are
clipped to the text; a null edit changes nothing; a null replacement deletes.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

SEGMENT = 512
REMEMBERED = 500_000
#: The split pattern that belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = re.compile(r"\s*\S+|\s+")
BORDER = re.compile(r"(?<=\S)(?=\s)")
TREE = "tokens array<int>, chars array<int>"


class TokenCounter:
    """Tokens of texts under a byte-level BPE vocabulary; pieces between white space are counted once."""

    def __init__(self, ranks: str):
        pairs = (line.split() for line in ranks.splitlines())
        self.coding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs}, special_tokens={})
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        known, total = self.known, 0
        for piece in PIECE.findall(text):
            n = known.get(piece)
            if n is None:
                if len(known) > REMEMBERED:
                    known.clear()
                n = known[piece] = len(self.coding.encode_ordinary(piece))
            total += n
        return total


@lru_cache(maxsize=2)
def _counter(ranks: str) -> TokenCounter:
    return TokenCounter(ranks)


def cut(text: str) -> list[str]:
    """Segments of at least ``SEGMENT`` characters, but for the last."""
    parts, at = [], 0
    while (border := BORDER.search(text, at + SEGMENT)) is not None:
        parts.append(text[at:border.start()])
        at = border.start()
    return [*parts, text[at:]]


def build(leaves: list[int]) -> list[int]:
    """Sums of a binary tree: node ``i`` has the children ``2i`` and ``2i + 1``; leaves fill the second half."""
    size = 1 << (len(leaves) - 1).bit_length()
    tree = [0] * size + leaves + [0] * (size - len(leaves))
    for i in range(size - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def leaf_at(chars: list[int], place: int) -> tuple[int, int]:
    """The segment that holds the character at ``place``, and where it starts."""
    node, start = 1, 0
    while node < len(chars) // 2:
        node *= 2
        if place >= start + chars[node] and chars[node + 1]:
            start += chars[node]
            node += 1
    return node - len(chars) // 2, start


def change(tree: list[int], leaf: int, value: int) -> None:
    node = leaf + len(tree) // 2
    by = value - tree[node]
    while node:
        tree[node] += by
        node //= 2


def edit(text: str, tokens: list[int], chars: list[int], start: int, end: int, new: str, count) -> tuple[str, list[int], list[int], int]:
    """The edited text, its trees, and how many characters were encoded again."""
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    # One character more on each side: what stands at a border decides whether tokens can cross it.
    first, left = leaf_at(chars, max(start - 1, 0))
    last, right = leaf_at(chars, min(end + 1, max(len(text) - 1, 0)))
    right += chars[last + len(chars) // 2]
    part = text[left:start] + new + text[end:right]
    parts, whole = cut(part), text[:start] + new + text[end:]
    if len(parts) == last - first + 1:
        for i, piece in enumerate(parts, first):
            change(tokens, i, count(piece))
            change(chars, i, len(piece))
    else:
        half = len(chars) // 2
        used = max(i for i in range(half) if chars[half + i] or i == 0) + 1
        tokens = build(tokens[half:half + first] + [count(p) for p in parts] + tokens[half + last + 1:half + used])
        chars = build(chars[half:half + first] + [len(p) for p in parts] + chars[half + last + 1:half + used])
    return whole, tokens, chars, len(part)


def count_tokens(text: Column, ranks: str) -> Column:
    """The trees of each text (``tokens`` and ``chars``); a tree's second entry is its total. ``ranks`` is a rank file's content."""

    @F.pandas_udf(TREE)
    def trees(texts: pd.Series) -> pd.DataFrame:
        count, rows = _counter(ranks).count, []
        for text in texts:
            parts = cut(text or "")
            rows.append((build([count(p) for p in parts]), build([len(p) for p in parts])))
        return pd.DataFrame(rows, columns=["tokens", "chars"])

    return trees(text)


def recount(text: Column, tree: Column, edits: Column, ranks: str) -> Column:
    """Apply ``edits`` (an array of start, end and text, each in the text left by the one before).

    Returns the new ``text``, its trees and ``encoded``, the characters that were encoded again.
    """

    @F.pandas_udf(f"text string, {TREE}, encoded long")
    def edited(texts: pd.Series, trees: pd.DataFrame, changes: pd.Series) -> pd.DataFrame:
        count, rows = _counter(ranks).count, []
        for text, tokens, chars, todo in zip(texts, trees["tokens"], trees["chars"], changes):
            now, tokens, chars, encoded = text, list(map(int, tokens)), list(map(int, chars)), 0
            for one in todo if todo is not None else ():
                if one is not None and one["start"] is not None and one["end"] is not None:
                    now, tokens, chars, n = edit(now or "", tokens, chars, one["start"], one["end"], one["text"] or "", count)
                    encoded += n
            rows.append((now, tokens, chars, encoded))
        return pd.DataFrame(rows, columns=["text", "tokens", "chars", "encoded"])

    return edited(text, tree, edits)
