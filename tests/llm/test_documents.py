"""Operators on small documents made for the tests, against brute force or an exact round trip."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from corpusmill.llm import boilerplate, bpe, licenses, mixing, quality, simhash, suffix_tree, token_counts

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, copies string, row string"


def documents(spark, texts, sources=None, ids=None):
    """Rows with columns whose names clash with those that the operators add."""
    sources, ids = sources or ["a"] * len(texts), ids or list(range(len(texts)))
    return spark.createDataFrame([(i, t, None, s, 0, "x", "y", "z") for i, t, s in zip(ids, texts, sources)], DOCS)


ODD_TEXTS = [None, "", " \n\t", "one", "The MIT License, the mit  license!", "é" * 3000, "word " * 5000, "a\x1cb  c", "<|endoftext|>x"]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_bpe_equals_the_library_and_decodes(spark, vocabularies):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS + ["aaa aaaa thethe don't STOP 12,345 ßtraße ΑΣ İ"]
    coded = bpe.decode(bpe.encode(documents(spark, texts), path), path)
    rows = {r.doc_id: r for r in coded.collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].token_ids == ids
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(documents(spark, []), path).count() == 0


def test_bpe_decodes_without_a_python_process(spark, vocabularies, capsys):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    ids = spark.range(1).selectExpr("id", "cast(null as array<int>) AS token_ids")
    decoded = bpe.decode(ids, path)
    decoded.explain()
    assert "InArrow" not in capsys.readouterr().out
    assert decoded.collect()[0].decoded == ""


def test_bpe_forgets_words_without_losing_those_in_hand(vocabularies, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 4)
    coder = bpe.TextCoder(bpe.read_vocabulary(os.path.join(vocabularies, "word_bpe_49k.json")))
    first = coder.encode(pa.array(["one two three four five six"])).to_pylist()[0]
    again = coder.encode(pa.array(["one two three four five six <|endoftext|>one"])).to_pylist()[0]
    assert again[:len(first)] == first and again[-1] == first[0]
    coder.encode(pa.array(["seven"]))
    assert set(coder.pieces) == {"", "seven"}


def test_shared_lines_stay_once(spark):
    shared = "Subscribe to our letter"
    texts = [f"own {i}\n{shared}\n" for i in range(6)] + ["on few\nsites", "on few\nother", None, ""]
    docs = documents(spark, texts, [f"s{i}" for i in range(6)] + ["s1", "s2", None, "s3"])
    rows = {r.doc_id: r for r in boilerplate.drop_shared_lines(docs).collect()}
    assert rows[0].text == texts[0] and rows[0].removed_lines == 0
    assert all(rows[i].text == f"own {i}\n" and rows[i].removed_lines == 1 for i in range(1, 6))
    assert [rows[i].text for i in range(6, 10)] == texts[6:]
    assert rows[3].row == "z"
    assert boilerplate.drop_shared_lines(documents(spark, [])).count() == 0


def test_a_line_just_below_the_threshold_stays(spark):
    docs = documents(spark, ["same line"] * 4, ["a", "b", "c", None])
    assert {r.text for r in boilerplate.drop_shared_lines(docs, min_sites=5).collect()} == {"same line"}
    assert sorted(r.text for r in boilerplate.drop_shared_lines(docs, min_sites=4).collect()) == ["", "", "", "same line"]


def plain_fingerprint(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = [None, "", "one", "One two THREE four", "one two three four five six one two three four"]
    docs = documents(spark, texts).select("doc_id", "text", simhash.fingerprint(F.col("text")).alias("p"), F.xxhash64("text").alias("key"))
    for r in docs.collect():
        assert r.p["print"] % 2**64 == plain_fingerprint(r.text)
        assert r.p["text_key"] == r.key


@pytest.mark.parametrize("dense", [False, True])
def test_fingerprint_groups_equal_brute_force(spark, monkeypatch, dense):
    draw = random.Random(5)
    prints = [draw.getrandbits(64) for _ in range(150)]
    for p in list(prints[:60]) + [prints[0]] * (200 if dense else 0):
        for b in draw.sample(range(64), draw.choice([1, 3, 4, 5])):
            p ^= 1 << b
        prints.append(p)
    prints = sorted(set(prints))
    group = {p: p for p in prints}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 4:
                group[top(a)] = top(b)
    # Small limits, so that subtrees and large groups are split.
    monkeypatch.setattr(simhash, "SUBTREE_ROWS", 16)
    monkeypatch.setattr(simhash, "TASK_ROWS", 100)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    rows = simhash.group_prints(spark.createDataFrame([(signed(p),) for p in prints], "print long")).collect()
    found, want = {}, {}
    for r in rows:
        found.setdefault(r["group"], set()).add(r["print"] % 2**64)
    for p in prints:
        want.setdefault(top(p), set()).add(p)
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_one_document_of_each_group_stays(spark):
    texts = ["a b c d e f g"] * 3 + ["quite another text than that one", None, ""]
    kept = simhash.keep_one_of_each_group(documents(spark, texts, ids=[5, 2, 2, 7, None, None])).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in kept) == [(-1, ""), (2, texts[0]), (7, texts[3])]


def test_quality_counts():
    text = "a b c x a b c\n# b\n\n# b\na b c"
    counts = dict(zip(quality.COUNTS, quality.text_counts(text)))
    assert (counts["n_words"], counts["word_chars"], counts["n_symbols"], counts["n_dup_lines"]) == (14, 14, 2, 1)
    assert counts["n_repeat_words"] == covered_by_windows(text.split())
    assert quality.text_counts(None) == (0,) * 8


def covered_by_windows(words):
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    return len({i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)})


def test_quality_rules_part_held_out_documents(spark):
    draw = random.Random(4)
    good = [" ".join(f"word{draw.randrange(900)}" for _ in range(60 + i)) for i in range(80)]
    bad = [" ".join(f"word{draw.randrange(900)}$$$" for _ in range(60 + i)) for i in range(40)]
    docs = documents(spark, good + bad + [None, "short"]).select("doc_id", quality.measure(F.col("text")).alias("counts"))
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(0, 120, 2)] + [(1, None), (None, 1)], "doc_id long, quality int")
    rules = quality.fit(docs, labels)
    kept = {r.doc_id for r in docs.where(quality.judge(F.col("counts"), rules)).collect()}
    assert kept == set(range(80))
    alone = quality.fit(docs, labels.limit(0))
    assert docs.where(quality.judge(F.col("counts"), alone)).count() == 120


def test_rare_mix_of_usual_values_has_a_short_path():
    draw = np.random.default_rng(2)
    low = draw.uniform(0, 1, 3000)
    usual = np.column_stack([low, low + draw.normal(0, 0.02, 3000)])
    forest = quality.grow_forest(usual)
    # Each value lies well inside its usual range, only the two don't go together.
    assert forest.scores(np.array([[0.25, 0.75], [0.8, 0.3]])).min() > np.quantile(forest.scores(usual), 0.99)


def test_mix_meets_targets(spark):
    texts = ["w " * (1 + i % 40) for i in range(600)] + [None, ""]
    docs = documents(spark, texts, ["a", "b", None][:1] * 300 + ["b"] * 200 + [None] * 102)
    rows = mixing.mix(docs).collect()
    again = {(r.doc_id, r.copies) for r in mixing.mix(docs).collect()}
    assert again == {(r.doc_id, r.copies) for r in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len((r.text or "").split()) and 0 <= r.copies <= 2
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= 40 and target[s] <= 2 * sizes[s] for s in sizes)
    assert mixing.mix(documents(spark, [])).count() == 0
    assert mixing.mix(documents(spark, [None, ""])).count() == 2


def targets_by_rounds(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Share out by weight; whoever gets too much stops at its bound, and the rest is shared out again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, total = {}, set(sizes), share * sum(sizes.values())
    while left:
        level = (total - sum(target.values())) / sum(weight[s] for s in left)
        full = {s for s in left if weight[s] * level > most * sizes[s]}
        target |= {s: most * sizes[s] for s in full} if full else {s: weight[s] * level for s in left}
        left -= full or left
    return target


@pytest.mark.parametrize("lengths", [[10], [8, 16], [5, 5, 5, 7], range(1, 41)])
def test_mix_meets_targets_with_equal_sizes(spark, lengths):
    lengths = list(lengths)
    texts = ["w " * lengths[i % len(lengths)] for i in range(1000)]
    docs = documents(spark, texts + texts[:300], ["a"] * 1000 + ["b"] * 200 + [None] * 100)
    rows = mixing.mix(docs).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
    expected = targets_by_rounds(sizes)
    assert {r.source: r.target for r in rows} == pytest.approx(expected)
    assert all(abs(taken[s] - expected[s]) <= max(lengths) for s in sizes)


def test_licence_phrases_and_texts():
    finder = licenses.LicenceFinder()
    n, phrases, spans = finder.scan("The MIT License. mit\nlicense! GNU General Public License v3; mit licenses")
    assert n == 12 and phrases == [("mit", 2, 1, 3), ("gpl", 1, 6, 6)] and not spans
    notice = licenses.TEMPLATES[1][1]
    words = notice.split()
    _, _, spans = finder.scan("x " * 20 + " ".join(words[:20] + ["changed"] + words[21:]))
    assert [s[0] for s in spans] == ["mit"] and spans[0][1] == 20
    assert finder.scan(None) == (0, [], [])


def test_creative_commons_names():
    finder = licenses.LicenceFinder()
    for text, label in {
        "Licensed under CC BY 4.0": "cc-by", "CC BY-NC-SA 4.0": "cc-by-nc-sa", "available under the CC BY-NC 4.0 license": "cc-by-nc",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "Creative Commons Attribution-Non-Commercial-No Derivatives": "cc-by-nc-nd",
        "https://creativecommons.org/licenses/by-sa/3.0/": "cc-by-sa",
    }.items():
        assert [(s[0], s[3]) for s in finder.scan(text)[2]] == [(label, 1.0)], text
    assert not finder.scan("sent to you and cc by mail")[2]


def test_all_licence_texts_of_a_document():
    words = licenses.TEMPLATES[1][1].split()
    changed = words[:20] + ["changed"] + words[21:]
    text = words[:29] + ["x"] * 50 + changed + ["x"] * 50 + words + words
    spans = licenses.LicenceFinder().scan(" ".join(text))[2]
    size = len(words)
    starts = [79, 129 + size, 129 + 2 * size]
    assert [s[:3] for s in spans] == [("mit", start, start + size - 1) for start in starts]
    assert spans[0][3] == (size - 1) / size


def test_licence_automaton_equals_brute_force():
    draw = random.Random(3)
    words = lambda n: [draw.choice([b"a", b"b", b"c"]) for _ in range(n)]
    templates = [words(9) for _ in range(4)]
    runs = {tuple(t[i:j]) for t in templates for i in range(9) for j in range(i + 1, 10)}
    text = words(300)
    for at, length, _ in licenses.SuffixAutomaton(templates).matches(text):
        assert length == max(n for n in range(1, min(9, at + 1) + 1) if tuple(text[at - n + 1:at + 1]) in runs)


def test_byte_runs_equal_brute_force():
    rng = random.Random(3)
    # Made-up texts with letters of one to four bytes.
    texts = [["".join(rng.choices("abé文😀\0", k=rng.randint(1, 12))).encode() for _ in range(i % 40)] for i in range(200)]
    for depth in (1, 2, 6):
        expected = []
        for words in texts:
            whole = suffix_tree.EDGE * depth + b" ".join(words) + suffix_tree.EDGE
            expected += [int.from_bytes(whole[end - depth:end][::-1] + whole[end:end + 1]) for end in range(depth, len(whole))]
        runs, sizes = suffix_tree.byte_runs(texts, depth)
        assert runs.tolist() == expected and sizes.tolist() == [len(b" ".join(words)) + 1 for words in texts]


def test_compressed_runs_come_back_and_are_small():
    text = [str(i * i % 9973).encode() for i in range(40_000)]
    runs, n = suffix_tree.counted(suffix_tree.byte_runs([text])[0], np.ones(sum(map(len, text)) + len(text), dtype=bool))
    data = suffix_tree.shrunk_runs(runs), suffix_tree.shrunk(n)
    assert (suffix_tree.restored_runs(data[0]) == runs).all()
    assert (suffix_tree.restored(data[1], np.int64) == n).all()
    assert sum(map(len, data)) < 3 * len(runs)
    assert len(suffix_tree.restored_runs(suffix_tree.shrunk_runs(runs[:0]))) == 0


def tree_score(trained, text):
    """Log10 chance of the bytes of ``text``, context by context."""
    from math import log, log10
    whole = lambda t: suffix_tree.EDGE * 6 + " ".join((t or "").lower().split()).encode() + suffix_tree.EDGE
    after = {}
    for t in map(whole, trained):
        for end in range(6, len(t)):
            for length in range(7):
                after.setdefault(t[end - length:end], Counter())[t[end]] += 1

    def chance(context, letter):
        shorter = chance(context[1:], letter) if context else 1 / 256
        counts = after.get(context, Counter())
        total = sum(counts.values())
        gain = sum(n * log(n / total / chance(context[1:], s)) for s, n in counts.items()) if context else suffix_tree.LEAST_GAIN
        return (counts[letter] + 2 * shorter) / (total + 2) if gain >= suffix_tree.LEAST_GAIN else shorter

    text = whole(text)
    return sum(log10(chance(text[end - 6:end], text[end])) for end in range(6, len(text)))


def test_tree_reads_across_words(spark):
    trained = ["red fox ran home", "red fox sat", "blue owl sat", None, "a red fox"] * 4
    asked = ["red fox sat", "fox sat red", "new red owl", "жук 文"]
    rows = suffix_tree.score_texts(documents(spark, trained + asked), F.col("doc_id") >= len(trained)).orderBy("id").collect()
    scores = [r.score for r in rows[len(trained):]]
    assert scores == pytest.approx([tree_score(trained, t) for t in asked])
    assert scores[0] > scores[1] + 1


def test_tree_keeps_rare_contexts_of_large_corpora(spark):
    # A made-up word in a script that has less than a millionth of the letters.
    texts = ["word " * 1_000_000, "щукажук", "щукажук", "щукажук", "щукаж", "жакущ"]
    rows = suffix_tree.score_texts(documents(spark, texts), F.col("doc_id") >= 4).orderBy("id").collect()
    assert rows[4].score > rows[5].score + 5


def test_text_scores(spark):
    texts = ["The cat sat", "the dog sat", "the cat ran", None, "the bird"]
    rows = suffix_tree.score_texts(documents(spark, texts), F.col("doc_id") == 4).orderBy("id").collect()
    train = Counter(w for t in texts[:4] for w in (t or "").lower().split() + ["<end>"])
    total, different = sum(train.values()), len(train)
    from math import log10
    for r, text in zip(rows, texts):
        tokens = (text or "").lower().split() + ["<end>"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in train for t in tokens), total)
        assert r.base_score == pytest.approx(sum(log10((train[t] + 1) / (total + different + 1)) for t in tokens))
        assert r.score < 0
    assert suffix_tree.score_texts(documents(spark, []), F.lit(False)).count() == 0


def test_token_counts_follow_edits(vocabularies):
    with open(os.path.join(vocabularies, "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        counter = token_counts.TokenCounter(file.read())
    draw = random.Random(1)
    for text in ["", "plain words " * 300, "  spaces \n\n  and it's\tmore  " * 100, "é" * 2000]:
        parts = token_counts.cut(text)
        tokens, chars = token_counts.build([counter.count(p) for p in parts]), token_counts.build([len(p) for p in parts])
        for _ in range(60):
            start = draw.randrange(len(text) + 1)
            new = draw.choice(["", " ", "x", "\n\n", " inserted words here", "'s", "long text " * 150])
            text, tokens, chars, _ = token_counts.edit(text, tokens, chars, start, start + draw.randrange(30), new, counter.count)
            assert chars[1] == len(text)
            assert tokens[1] == len(counter.coding.encode_ordinary(text))
