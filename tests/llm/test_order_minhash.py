import hashlib
import random

from marketlens.llm import order_minhash as om


def test_likeness_follows_edits(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(5000)]
    base = rng.choices(words, k=600)
    swapped = base[300:] + base[:300]
    shuffled = rng.sample(base, len(base))
    edits = {"same": base, "one": base[:-1] + ["new"], "third": base[:400] + rng.choices(words, k=200), "swapped": swapped,
             "shuffled": shuffled, "twice": base * 2}
    rows = [(name, " ".join(base), " \n".join(text)) for name, text in edits.items()]
    rows += [("blank", None, " \t"), ("empty", "", "a b"), ("short", "a b c", "a  b c"), ("repeats", "x " * 9, "x " * 20)]
    got = {r.name: r.near for r in spark.createDataFrame(rows, "name string, a string, b string").select(
        "name", om.likeness(om.order_minhash("a"), om.order_minhash("b")).alias("near")).collect()}
    assert got["same"] == got["blank"] == got["short"] == 1 and got["empty"] == 0
    assert got["one"] > 0.9 and 0.1 < got["third"] < 0.5 and got["shuffled"] < 0.1
    assert 0.3 < got["swapped"] < 0.7  # the same k-mers in another order
    assert got["twice"] < 0.6 and got["repeats"] < 1  # repeats count by their number


def test_smallest_numbered_kmers_in_text_order(spark):
    """Bins filled by hand from the k-mer hashes agree with the column expression."""
    text = " ".join(random.Random(2).choices("abc", k=80))
    df = spark.createDataFrame([(text,)], "t string")
    hashes = df.select(om.kmers(df.t)).first()[0]
    seen, ranks = {}, []
    for place, h in enumerate(hashes):
        kmer = h >> om.PLACE_BITS
        seen[kmer] = seen.get(kmer, -1) + 1
        ranks.append((kmer, seen[kmer], place))
    rank_hash = {(r.k, r.n): r.h for r in spark.createDataFrame([r[:2] for r in ranks], "k long, n int").selectExpr("k", "n", "xxhash64(k, n) h").collect()}
    bins = {}
    for kmer, n, place in ranks:
        h = rank_hash[kmer, n] & ~om.PLACES
        bins.setdefault(h % 2**64 >> 58, []).append((h, place))
    chosen = {b: sorted(p for _, p in sorted(v)[:2]) for b, v in bins.items()}
    tuples = spark.createDataFrame([(b, [hashes[p] for p in ps]) for b, ps in chosen.items()], "b int, k array<long>")
    expected = {r.b << 16 | r.h & 0xFFFF for r in tuples.selectExpr("b", "xxhash64(k) h").collect()}
    assert set(df.select(om.order_minhash("t")).first()[0]) == expected and len(expected) > 20


def test_next_document_gives_the_new_ending(spark):
    texts = {3: "abcdefghé", 5: "xy", 9: None, 12: "one two three four"}
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()] + [(5, "x", "y")], "doc_id long, text string, number string")
    got = {r.doc_id: r for r in om.edited_fingerprints(docs).collect()}
    edited = {3: "abcdefgxy", 5: "xy", 9: "", 12: "one two three abcd"}
    assert {k: r.edited_sha256 for k, r in got.items()} == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in edited.items()}
    assert [got[k].n_chars for k in texts] == [9, 2, 0, 18]
    assert got[5].near_edited == got[9].near_edited == 1 and got[9].near_next == 0
    assert om.edited_fingerprints(docs.where("doc_id is null")).collect() == []
