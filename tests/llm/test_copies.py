"""Exact and near copies and repeated passages against brute force, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import xxhash
from pyspark.sql import functions as F

from nilometer.llm import exact_copies, passages, simhash
from nilometer.llm.components import components

SCHEMA = "doc_id bigint, text string, print string, rank int, row string"


def _texts(n: int = 160) -> list[str | None]:
    rnd = random.Random(3)
    words = ["ab", "Cd", "é", "x1", "foo", "bar,", "THE", "of", "und", "zu"] + [
        f"w{i}" for i in range(400)]
    passage = " ".join(rnd.choices(words, k=60))
    out: list[str | None] = [None, "", "  \n", "one", "One", "a b"]
    while len(out) < n:
        kind, text = rnd.random(), " ".join(rnd.choices(words, k=rnd.randint(1, 150)))
        if kind < 0.2:
            text = rnd.choice(out) or ""
        elif kind < 0.4:
            base = (rnd.choice(out) or "").split()
            text = " ".join(base + [rnd.choice(words)])
        elif kind < 0.6:
            text += "\n" + passage + "\t" + text[:40]
        out.append(text)
    return out


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", i, "y") for i, t in enumerate(texts)], SCHEMA)


def test_exact_copies(spark):
    texts = _texts()
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(i)
    want = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    docs = _documents(spark, texts)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept)
           for r in exact_copies.find_copies(docs).collect()}
    assert got == want
    kept = exact_copies.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, w in want.items() if w[2])


def test_shared_fingerprints_are_told_apart(spark, monkeypatch):
    def by_length(texts):
        out = original(texts)
        return out.assign(print=0)
    original = exact_copies._print_batch
    monkeypatch.setattr(exact_copies, "text_print", lambda text: F.pandas_udf(
        by_length, "print bigint, n_bytes bigint, sha256 string")(text))
    docs = _documents(spark, ["abc", "xyz", "ABC", "q"])
    got = {r.doc_id: r.keep_id for r in exact_copies.find_copies(docs).collect()}
    assert got == {0: 2, 1: 1, 2: 2, 3: 3}


def test_fingerprints_of_parts_combine():
    data = random.Random(1).randbytes(3 * exact_copies.CHUNK + 77)
    for prime, base in exact_copies.MODULI:
        plain = 0
        for byte in data:
            plain = (plain * base + byte) % prime
        halves = [exact_copies.combine((0, 0), (0, 0), prime, base)]
        for part in (data[:1000], data[1000:]):
            value = 0
            for byte in part:
                value = (value * base + byte) % prime
            halves.append((value, len(part)))
        assert exact_copies.combine(halves[1], halves[2], prime, base) == (plain, len(data))
        assert plain in ((exact_copies.fingerprint(data) >> 31), exact_copies.fingerprint(data)
                         & (1 << 31) - 1)


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)] + [(300, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long"))
           .collect()}
    assert got == _components({n for link in links for n in link}, links)


def test_near_duplicates(spark):
    texts = _texts()

    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = [plain(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a)
             if (prints[a] ^ prints[b]).bit_count() <= 3]
    groups = _components(range(len(texts)), links)
    docs = _documents(spark, texts)
    got = {r.doc_id: (r.fingerprint, r.component_id)
           for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in enumerate(prints)}
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_crowded_blocks_lose_no_link(spark):
    rnd = random.Random(5)
    values = {0}
    while len(values) < 300:  # close to each other, so that they share most blocks
        values.add(rnd.choice(list(values)) ^ 1 << rnd.randrange(63))
    want = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    rows = spark.createDataFrame([(v,) for v in values], "fp long")
    got = simhash.close_pairs(rows, full=10)
    assert {(r.a, r.b) for r in got.collect()} == want


def _without_repeats(texts):
    """(words, removed words, remaining text) of each text, in the order given."""
    seen, want = set(), []
    for text in texts:
        words, gone = (text or "").encode().split(), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        want.append((len(words), len(gone),
                     b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return want


def test_repeated_passages(spark):
    texts = _texts()
    want = dict(enumerate(_without_repeats(texts)))
    got = passages.remove_repeated(_documents(spark, texts))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got.collect()} == want
    assert any(n for _, n, _ in want.values())


def test_repeated_passages_without_unique_ids(spark):
    texts = _texts()
    texts += texts[-20:]  # equal rows too
    ids = [None if i % 3 == 0 else i % 7 for i in range(len(texts))]
    order = sorted(range(len(texts)), key=lambda i: (ids[i] is not None, ids[i] or 0, i))
    want = [(ids[i], *row) for i, row in
            zip(order, _without_repeats([texts[i] for i in order]), strict=True)]
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id bigint, text string")
    assert Counter(map(tuple, passages.remove_repeated(docs).collect())) == Counter(want)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for job in (exact_copies.find_copies, exact_copies.drop_copies, simhash.near_duplicates,
                simhash.drop_near_duplicates, passages.remove_repeated):
        assert job(docs).count() == 0
