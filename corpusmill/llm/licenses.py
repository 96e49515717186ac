"""Finding licence texts in documents with a suffix automaton of licence templates.

The automaton holds every run of words of all templates. A text is read once,
word by word, and the automaton keeps the longest run that ends there: that
gives the matching statistics, in time proportional to the text. Long matches
that follow each other in a text and in one template are chained to a span, and
a span that covers enough of its template labels the text. Short phrases and
names of licences are found by the same reading, at each place where the run
ends with them. Where spans overlap, the one that covers most words stays.

Odd input: null and empty texts have no words and no label. Texts are read
whole, however long; a chain stays open only for as long as a gap may be.
"""

from __future__ import annotations

from bisect import bisect
from dataclasses import dataclass, field
from itertools import product

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases whose every place counts, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Labels and wordings of common licence notices.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation the "
            "rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
               "with the license you may obtain a copy of the license at"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]


def _creative_commons() -> list[tuple[str, str]]:
    """Labels and names of the Creative Commons licences: short, long, and in links."""
    spelled = {
        "by": ["attribution"], "nc": ["noncommercial", "non commercial"], "sa": ["sharealike", "share alike"],
        "nd": ["noderivatives", "no derivatives", "noderivs", "no derivs", "no derivative works"],
    }
    names = [("cc0", "cc0"), ("cc0", "creative commons zero"), ("cc0", "creativecommons org publicdomain zero")]
    for kind in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"):
        label = "cc-" + kind.replace(" ", "-")
        # Plain "cc by" also stands in letters ("cc by mail"), so it needs a version or the word licence.
        ends = [" 1 0", " 2 0", " 2 5", " 3 0", " 4 0", " license", " licence"] if kind == "by" else [""]
        names += [(label, f"cc {kind}{end}") for end in ends]
        names += [(label, f"creativecommons org licenses {kind}"), (label, f"creative commons {kind}{ends[-1]}")]
        for parts in product(*[spelled[part] for part in kind.split()]):
            long = " ".join(parts)
            names += [(label, f"creative commons {long}"), (label, f"{long} 4 0 international"), (label, f"{long} 3 0 unported")]
    return names


#: Labels and names that count only where they stand whole, since each word of them matters.
NAMES = _creative_commons()

#: Words of a template that a match needs, at most; the gap between chained matches; and the share of a template to cover.
MATCH_WORDS, GAP_WORDS, COVERED = 4, 8, 0.8

#: A-Z to a-z; other ASCII characters that aren't letters or digits to spaces.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)
RESULT = (
    "n_words long, phrases array<struct<label:string,places:long,first_word:long,last_word:long>>, "
    "spans array<struct<label:string,first_word:long,last_word:long,covered:double>>"
)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(WORD_BYTES).split()


@dataclass
class State:
    length: int
    link: int = -1
    next: dict[bytes, int] = field(default_factory=dict)
    #: (template, end) of each place where the state's words stand in a template.
    ends: list[tuple[int, int]] = field(default_factory=list)


class SuffixAutomaton:
    """All runs of words of several templates."""

    def __init__(self, templates: list[list[bytes]]):
        self.templates, self.states = templates, [State(0)]
        for t, words in enumerate(templates):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._append(last, word)
                self.states[last].ends.append((t, end))
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            self.states[state.link].ends += state.ends
        self.states[0].ends = []
        self.known = frozenset(self.states[0].next)

    def _split(self, at: int, word: bytes, to: int) -> int:
        """A state for the shorter runs of ``to``, those that ``at`` and its links continue with ``word``."""
        old = self.states[to]
        self.states.append(State(self.states[at].length + 1, old.link, dict(old.next)))
        new = old.link = len(self.states) - 1
        while at >= 0 and self.states[at].next.get(word) == to:
            self.states[at].next[word] = new
            at = self.states[at].link
        return new

    def _append(self, last: int, word: bytes) -> int:
        to = self.states[last].next.get(word)
        if to is not None:
            fits = self.states[to].length == self.states[last].length + 1
            return to if fits else self._split(last, word, to)
        self.states.append(State(self.states[last].length + 1))
        new, at = len(self.states) - 1, last
        while at >= 0 and word not in self.states[at].next:
            self.states[at].next[word] = new
            at = self.states[at].link
        if at < 0:
            self.states[new].link = 0
        else:
            to = self.states[at].next[word]
            fits = self.states[to].length == self.states[at].length + 1
            self.states[new].link = to if fits else self._split(at, word, to)
        return new

    def matches(self, words: list[bytes]):
        """(place, length, state) of the longest run that ends at each word that any template has."""
        states, state, length, before = self.states, 0, 0, -2
        for at in [i for i, word in enumerate(words) if word in self.known]:
            if at != before + 1:
                state = length = 0
            before, word = at, words[at]
            while word not in states[state].next:
                state = states[state].link
                length = states[state].length
            state, length = states[state].next[word], length + 1
            yield at, length, state


class LicenceFinder:
    def __init__(self, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES, names: list[tuple[str, str]] = NAMES):
        self.labels = [*phrases.values(), *[label for label, _ in [*names, *templates]]]
        wordings = [split_words(text) for text in [*phrases, *[text for _, text in [*names, *templates]]]]
        self.sizes = [len(words) for words in wordings]
        self.phrases, exact = len(phrases), len(phrases) + len(names)
        self.automaton = SuffixAutomaton(wordings)
        # Phrases and names that end a state's runs (its link has the shorter ones), and places in templates that a chain can use.
        states = self.automaton.states
        self.whole = [[t for t, end in s.ends if t < exact and end == self.sizes[t] <= s.length] for s in states]
        for i in sorted(range(1, len(states)), key=lambda i: states[i].length):
            self.whole[i] = sorted({*self.whole[i], *self.whole[states[i].link]})
        self.places = [[(t, end) for t, end in s.ends if t >= exact] for s in self.automaton.states]

    def scan(self, text: str | None) -> tuple[int, list[tuple], list[tuple]]:
        """Number of words, phrases with their places, and all covered spans in order."""
        words = split_words(text)
        found: dict[int, list[int]] = {}
        chains: dict[int, dict[int, list[int]]] = {}
        #: Words covered and last word, by template and first word.
        spans: dict[tuple[int, int], tuple[int, int]] = {}
        for at, length, state in self.automaton.matches(words):
            for t in self.whole[state]:
                if length >= self.sizes[t]:
                    start = at - self.sizes[t] + 1
                    if t >= self.phrases:
                        spans[t, start] = (self.sizes[t], at)
                        continue
                    seen = found.setdefault(t, [0, start, start])
                    seen[0], seen[2] = seen[0] + 1, start
            if length < 2:
                continue
            for t, end in self.places[state]:
                if length >= min(MATCH_WORDS, self.sizes[t]):
                    first, _, _, covered = self._chain(chains.setdefault(t, {}), at, end, length)
                    if covered >= COVERED * self.sizes[t] and covered > spans.get((t, first), (0,))[0]:
                        spans[t, first] = (covered, at)
        return (
            len(words),
            [(self.labels[t], n, first, last) for t, (n, first, last) in sorted(found.items())],
            self._apart(spans),
        )

    def _chain(self, chains: dict[int, list[int]], at: int, end: int, length: int) -> list[int]:
        """The chain (first and last word, template end, words covered) that the match at ``at`` goes on with or starts.

        ``chains`` has a template's open chains by how far its words are shifted against the text's.
        """
        chain = chains.get(end - at)
        if chain and chain[1] == at - 1:
            chain[1:] = at, end, chain[3] + 1
            return chain
        best = [at - length + 1, at, end, length]
        for shift, (first, last, template_end, covered) in list(chains.items()):
            if at - length - last > GAP_WORDS:
                del chains[shift]
            elif template_end < end and last < at:
                covered += min(length, at - last, end - template_end)
                if covered > best[3]:
                    best = [first, at, end, covered]
        chains[end - at] = best
        return best

    def _apart(self, spans: dict[tuple[int, int], tuple[int, int]]) -> list[tuple]:
        """Label, first and last word and share covered of the spans that no span with more covered words overlaps."""
        kept: list[tuple] = []
        for (t, first), (covered, last) in sorted(spans.items(), key=lambda s: (-s[1][0], s[1][1] - s[0][1], s[0])):
            place = bisect(kept, first, key=lambda k: k[1])
            if (not place or kept[place - 1][2] < first) and (place == len(kept) or kept[place][1] > last):
                kept.insert(place, (self.labels[t], first, last, covered / self.sizes[t]))
        return kept


def find_licences(text: Column, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES, names: list[tuple[str, str]] = NAMES) -> Column:
    """A struct with ``n_words``, ``phrases`` (label, places, first and last start) and ``spans`` (label, words, share covered)."""
    finder = LicenceFinder(phrases, templates, names)

    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = [finder.scan(t) for t in texts]
        names = (("label", "places", "first_word", "last_word"), ("label", "first_word", "last_word", "covered"))
        return pd.DataFrame({
            "n_words": [r[0] for r in rows],
            "phrases": [[dict(zip(names[0], p)) for p in r[1]] for r in rows],
            "spans": [[dict(zip(names[1], p)) for p in r[2]] for r in rows],
        })

    return scan(text)
