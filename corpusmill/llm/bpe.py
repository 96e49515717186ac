"""BPE encoding over a trie of distinct words, and decoding.

The tokens of a word follow from its beginnings: whatever the last token of a
beginning is, the tokens before it are those of the shorter beginning that it
leaves. So one token is worked out for each node of the trie of all words in a
batch, and words with a common beginning share that work. The trie is walked
depth first by taking the words in sorted order: going on to the next word
keeps the states of the letters that both share, so only one path is in
memory.

The vocabulary is a ``tokenizers`` JSON file for BPE with a word-end suffix.
That library supplies the text rules of the file (normalizer and splitter),
which run once for each different piece of text between white space; merging
is done here. The file is read on the driver and sent to the tasks, so
executors need no copy.

Python encodes; Spark expressions decode. So a job that does both has one
Python process for each running task, not two that hold the vocabulary.

Odd input: null and empty texts have no tokens and decode to the empty text.
Texts of any length are encoded whole. Special tokens in a text become their
own ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: Different pieces, and words, that a worker remembers before it starts anew.
REMEMBERED = 300_000
#: Characters that are split at as white space although the text rules don't take them for it.
NOT_SPACE = "[\x1c-\x1f]"
SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Pieces that go through the text rules at a time.
RULES_BLOCK = 2_000
#: Bytes of text in hand at a time.
GROUP_SIZE = 8 << 20


def packed_ids(*ids: int) -> bytes:
    """Token ids as 32-bit numbers in a row, which take less memory than a tuple."""
    return np.array(ids, np.int32).tobytes()


class WordTrie:
    """BPE merges applied to many words at once."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.vocab, self.word_end = {token: packed_ids(i) for token, i in vocab.items()}, word_end
        self.own = {token: token for token in vocab}
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        # How many letters of a word the tokens with the same last three letters take, the most first.
        lengths: dict[str, set[int]] = {}
        for token in vocab:
            for suffix in {"", word_end}:
                if token.endswith(suffix) and (letters := len(token) - len(suffix)) >= 3:
                    lengths.setdefault(token[letters - 3:], {1, 2}).add(letters)
        self.lengths = {ending: tuple(sorted(found, reverse=True)) for ending, found in lengths.items()}
        self.fits: dict[tuple[str, str], bool] = {}

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The tokens that stood at one edge of ``token`` while it was merged, and the rank that ended each."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found
            pair = self.parts[token]
            token, until = pair[side], self.rank[pair]

    def stays(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay apart: no merge across their border came before they were complete."""
        known = self.fits.get((left, right))
        if known is None:
            starts = self.edge(right, 0)
            known = not any(
                (rank := self.rank.get((a, b))) is not None and rank < a_until and rank <= b_until
                for a, a_until in self.edge(left, 1) for b, b_until in starts
            )
            if len(self.fits) > 2 * REMEMBERED:
                self.fits.clear()
            # The vocabulary's own strings, so that the pairs don't hold copies.
            self.fits[self.own[left], self.own[right]] = known
        return known

    def last_token(self, word: str, end: int, last: list[str], suffix: str = "") -> str:
        """The last token of ``word[:end]``, given those of all shorter beginnings."""
        vocab, fits = self.vocab, self.fits
        for letters in self.lengths.get(word[max(0, end - 3):end] + suffix, (2, 1)):
            start = end - letters
            if start < 0:
                continue
            token = word[start:end] + suffix
            if token in vocab:
                if not start:
                    return token
                known = fits.get((last[start], token))
                if known or (known is None and self.stays(last[start], token)):
                    return token
        raise ValueError(f"the vocabulary has no token for {word[end - 1]!r}")

    def encode(self, words: list[str]) -> dict[str, bytes]:
        """Packed token ids of each word."""
        found, last, before, ending = {}, [""], "", len(self.word_end)
        vocab, last_token = self.vocab, self.last_token
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(len(last), len(word)):
                last.append(last_token(word, end, last))
            token = last_token(word, len(word), last, self.word_end)
            ids, at = [vocab[token]], len(word) - len(token) + ending
            while at:
                ids.append(vocab[last[at]])
                at -= len(last[at])
            ids.reverse()
            found[word], before = b"".join(ids), word
        return found


class TextCoder:
    """A vocabulary file's text rules around a ``WordTrie``."""

    def __init__(self, file: str):
        spec = json.loads(file)
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.trie = WordTrie(model["vocab"], merges, model["end_of_word_suffix"] or "")
        # The text rules need no tokens; without them the library takes far less memory.
        rules = Tokenizer.from_str(json.dumps(spec | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}))
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: packed_ids(t["id"]) for t in spec["added_tokens"]}
        self.find_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {"": b""}

    def split_pieces(self, pieces: list[str]) -> tuple[list[str], list[int]]:
        """Words of the pieces, as the vocabulary spells them, and the piece of each word.

        The rules never join what white space parts, so they take many pieces at once.
        """
        text = self.normalize(" ".join(pieces))
        ends = np.cumsum([len(p) + 1 for p in text.split(" ")])
        found = self.split(text)
        return [w for w, _ in found], np.searchsorted(ends, [at for _, (at, _) in found], side="right").tolist()

    def make_room(self, pieces: list[str]) -> None:
        """Forget other pieces, and all words, before ``pieces`` would make them too many."""
        if len(self.pieces) + len(pieces) > REMEMBERED:
            # What this batch has again is likely to be frequent.
            self.pieces = {p: self.pieces[p] for p in pieces if p in self.pieces} | {"": b""}
        if len(self.words) + len(pieces) > REMEMBERED:
            self.words = {}

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces of text without white space."""
        new = [p for p in pieces if p not in self.pieces]
        marked = [p for p in new if "<" in p and self.find_special.search(p)] if self.special else []
        if marked:
            parts = {p: [part for part in self.find_special.split(p) if part] for p in marked}
            self.learn(list({part for found in parts.values() for part in found if part not in self.special}))
            for piece, found in parts.items():
                self.pieces[piece] = b"".join(self.special.get(part) or self.pieces[part] for part in found)
            new = [p for p in new if p not in parts]
        split = [(block, *self.split_pieces(block)) for at in range(0, len(new), RULES_BLOCK) if (block := new[at:at + RULES_BLOCK])]
        known = self.words
        known |= self.trie.encode(list({w for _, words, _ in split for w in words} - known.keys()))
        for block, words, places in split:
            ids = [b""] * len(block)
            for word, place in zip(words, places):
                ids[place] += known[word]
            self.pieces.update(zip(block, ids))

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """The pieces between white space of each text, some of them empty."""
        if pc.any(pc.match_substring_regex(texts, NOT_SPACE)).as_py():
            return pa.array([SPACE.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        return pc.utf8_split_whitespace(texts)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text."""
        cut = self.cut(pc.fill_null(texts.cast(pa.string()), ""))
        pieces = cut.flatten().dictionary_encode()
        different, places = pieces.dictionary.to_pylist(), pieces.indices.to_numpy()
        self.make_room(different)
        self.learn(different)
        ids = [self.pieces[p] for p in different]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // len(packed_ids(0))
        each = pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32))
        )
        ends = np.concatenate(([0], np.cumsum(sizes[places])))
        borders = cut.offsets.to_numpy()
        return pa.ListArray.from_arrays(pa.array(ends[borders - borders[0]], pa.int32()), each.take(pieces.indices).flatten())


@lru_cache(maxsize=2)
def _coder(file: str) -> TextCoder:
    """One coder per worker, kept from task to task."""
    return TextCoder(file)


def _groups(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of limited total length, so that long texts don't meet in memory."""
    ends, at = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64), 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + GROUP_SIZE, side="right")))
        yield texts.slice(at, end - at)
        at = end


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with ``ids``, the token ids of ``text``; ``vocabulary`` is the path of the JSON file."""
    file = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    kept = [f for f in df.schema.fields if f.name != ids]
    schema = T.StructType(kept + [T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            at, texts = 0, part.column(text)
            rest = part.select([f.name for f in kept])
            for group in _groups(texts):
                made = _coder(file.value).encode(group)
                yield pa.RecordBatch.from_arrays(
                    [*rest.slice(at, len(group)).columns, made], names=[*rest.schema.names, ids]
                )
                at += len(group)

    return df.mapInArrow(batches, schema)


def decode(df: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``df`` with ``text``, the strings of the tokens ``ids`` joined by single spaces."""
    spec = json.loads(read_vocabulary(vocabulary))
    strings = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    # Spark reads this constant once, when it plans the query.
    tokens = F.from_json(F.lit(json.dumps([strings.get(i) for i in range(max(strings) + 1)])), "array<string>")
    found = F.transform(F.coalesce(F.col(f"`{ids}`"), F.array().cast("array<int>")), lambda i: F.get(tokens, i))
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c != text], F.array_join(found, " ").alias(text))
