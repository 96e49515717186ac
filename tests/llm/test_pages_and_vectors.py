"""Archives read back whole and damaged; linked vectors against brute force."""

from __future__ import annotations

import gzip
import hashlib
import io
import os

import numpy as np
from pyspark.sql import functions as F

from corpusmill.llm import embeddings, warc


def archive(spark, folder, rows):
    path = os.path.join(folder, "archive")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), path)
    return path


def test_archives_read_back(spark, scratch_dir):
    same = "é" * 600
    rows = [(1, "http://a/ b", same, "x"), (3, None, same, "x"), (2, "u", same, "x"), (4, "u", "short", None), (5, "u", "short", None), (6, "u", None, None), (None, "u", "WARC/1.1\r\n\r\n", None)]
    found = {r.record_id: r for r in warc.read_archives(spark, archive(spark, scratch_dir, rows)).collect()}
    assert len(found) == 7 and not any(r.problem for r in found.values())
    kinds = {k: (r.record_type, r.payload_bytes, r.refers_to) for k, r in found.items()}
    assert kinds["<urn:page:3>"] == ("response", 1200, None)
    assert kinds["<urn:page:1>"] == kinds["<urn:page:2>"] == ("revisit", 1200, "<urn:page:3>")
    assert kinds["<urn:page:5>"] == ("response", 5, None) and kinds["<urn:page:6>"] == ("response", 0, None)
    assert bytes(found["<urn:page:none>"].payload) == b"WARC/1.1\r\n\r\n"


def test_damaged_archives_lose_only_what_is_damaged(spark, scratch_dir):
    path = archive(spark, scratch_dir, [(i, "u", f"page {i} " * 50, None) for i in range(6)])
    plain = b"".join(gzip.open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    records = [b"WARC/1.1\r\n" + r for r in plain.split(b"WARC/1.1\r\n")[1:]]
    # Deliberately corrupted for the test: a changed byte, a lost end, bytes between records.
    broken = records[:]
    broken[1] = broken[1].replace(b"page 1", b"pagE 1", 1)
    broken[3] = broken[3][:-40]
    broken[4] = b"noise" + broken[4]
    damaged = os.path.join(scratch_dir, "damaged")
    os.mkdir(damaged)
    members = [gzip.compress(r) for r in records]
    members[2] = members[2][:30] + b"\0\0\0\0" + members[2][34:]
    for name, data in (("a.warc", b"".join(broken)), ("b.warc.gz", b"".join(members))):
        with open(os.path.join(damaged, name), "wb") as file:
            file.write(data)
    rows = warc.read_archives(spark, damaged).orderBy("archive", "offset").collect()
    for name, lost, size in (("a.warc", {1, 3}, len(b"".join(broken))), ("b.warc.gz", {2}, len(b"".join(members)))):
        mine = [r for r in rows if r.archive.endswith(name)]
        assert len([r for r in mine if r.problem is None]) == 6 - len(lost)
        assert [r for r in mine if r.problem] and sum(r.length for r in mine) == size


def test_written_archives_survive_damage(spark, scratch_dir):
    # Random pages, so that all records have about the same size when compressed.
    draw = np.random.default_rng(5)
    rows = [(i, "u", draw.bytes(3000).hex(), None) for i in range(8)]
    path = os.path.join(scratch_dir, "one")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string").coalesce(1), path)
    data = b"".join(open(os.path.join(path, f), "rb").read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    plain = gzip.decompress(data)
    assert plain.count(b"WARC/1.1\r\n") == 8
    # Deliberately corrupted for the test: a byte in the middle, a lost end, and both for an archive in one member.
    middle, single = len(data) * 5 // 16, gzip.compress(plain)
    half = len(single) // 2
    damaged = {
        "a.warc.gz": data[:middle] + bytes([data[middle] ^ 255]) + data[middle + 1:], "b.warc.gz": data[:-60],
        "c.warc.gz": single[:half] + b"\xff" * 40 + single[half + 40:], "d.warc.gz": single[:-60],
    }
    folder = os.path.join(scratch_dir, "damaged")
    os.mkdir(folder)
    for name, content in damaged.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(content)
    found = warc.read_archives(spark, folder).collect()
    for name, least in (("a.warc.gz", 7), ("b.warc.gz", 7), ("c.warc.gz", 3), ("d.warc.gz", 7)):
        mine = [r for r in found if r.archive.endswith(name)]
        assert len({r.record_id for r in mine if r.problem is None}) >= least, name
        assert [r for r in mine if r.problem] and sum(r.length or 0 for r in mine) == len(damaged[name])


def test_large_records_are_checked_in_pieces(monkeypatch):
    monkeypatch.setattr(warc, "MOST_RECORD", 5_000_000)
    payload, http = b"0123456789" * 600_000, b"HTTP/1.1 200 OK\r\n\r\n"
    sha1 = lambda data: b"sha1:" + hashlib.sha1(data).hexdigest().encode()

    def record(body, note=b""):
        head = [b"WARC/1.1", b"WARC-Type: response", b"Content-Type: application/http", b"Note: " + note, b"Content-Length: %d" % len(http + body),
                b"WARC-Payload-Digest: " + sha1(body), b"WARC-Block-Digest: " + sha1(http + body)]
        return b"\r\n".join(head) + b"\r\n\r\n" + http + body + b"\r\n\r\n"

    # The last record is deliberately corrupted for the test.
    data = record(payload) + record(b"small", b"x" * 300_000) + record(payload).replace(b"90123", b"90124", 1)
    rows = list(warc.salvage(warc.Window(io.BytesIO(data), len(data))))
    assert [(r.get("problem"), r.get("payload_bytes"), r.get("payload")) for r in rows] == [
        (None, len(payload), None), (None, 5, b"small"), ("block digest differs", None, None),
    ]


def test_vector_links_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    vectors = [(centres[i % 12] + draw.normal(size=16) * 0.12 * (i % 3)).tolist() for i in range(240)]
    labels = [i % 2 for i in range(240)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, vectors[0], None), (904, [1.0, 2.0], 0), (904, [2.0, 4.0], 0), (905, [], 0)]
    rows = [(i, v, k) for i, (v, k) in enumerate(zip(vectors, labels))] + odd
    # A small limit, so that buckets are split between tasks.
    monkeypatch.setattr(embeddings, "BUCKET_ROWS", 10)
    found = {r.id: r for r in embeddings.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).where("id < 900").collect()}
    unit = np.array(vectors, dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels)[None])
    want = near.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(240)])
    assert (got <= want).all() and got.sum() >= 0.9 * want.sum()
    alone = embeddings.link_vectors(spark.createDataFrame(odd, "vec_id long, embedding array<float>, label int"))
    assert sorted((r.id, r.n_links, r.component_id) for r in alone.collect()) == [(i, 0, i) for i in (900, 901, 902, 903)] + [(904, 1, 904)] * 2 + [(905, 0, 905)]
    assert embeddings.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).agg(F.count("id")).first()[0] == 0
