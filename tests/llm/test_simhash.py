import random

import numpy as np

from marketlens.llm import simhash
from marketlens.llm.components import components


def groups_of(pairs, nodes):
    """Smallest reachable node of each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def slow_simhash(text, width):
    import re

    import xxhash

    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 8)
    rng = random.Random(5)
    words = [f"Wörd{i}" for i in range(40)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "a b c\x1cd e"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([4, 60, 300]))
        for _ in range(12):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(i * 3 % 1009, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: slow_simhash(t, 3) for i, t, _ in rows}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = groups_of(pairs, prints)
    assert got == {i: (prints[i], expected[i]) for i in prints}
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(expected.values())


def test_bit_planes_match_bit_counts():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**62, 200)
    prints[50:150] = prints[50] ^ (1 << rng.integers(0, 62, 100)) ^ (1 << rng.integers(0, 62, 100))
    ends = np.repeat([120, 200], [120, 80])
    for distance in (1, 2, 3, 5):
        got = {(int(a), int(b)) for i, j in simhash.near_pairs(prints, ends, distance) for a, b in zip(i, j)}
        assert got == {(a, b) for a in range(200) for b in range(a + 1, ends[a])
                       if int(prints[a] ^ prints[b]).bit_count() <= distance}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(139, 200), (7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = groups_of(edges, {n for e in edges for n in e})
    assert len({(got[n], expected[n]) for n in expected}) == len(set(expected.values())) == len(set(got.values()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []
