import random

import pyarrow as pa

from marketlens.llm import line_dedup as ld


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, times):
    line = list(line)
    for _ in range(times):
        at = rng.randrange(len(line))
        line[at:at + rng.choice([0, 1])] = rng.choice(["", "x", "é"])
    return "".join(line)


def test_distance_and_keys_match_the_full_table():
    rng = random.Random(4)
    for _ in range(3000):
        edits = rng.choice([1, 2, 3])
        a = "".join(rng.choices("abé", k=rng.randrange(4, 30)))
        b = edited(rng, a, rng.randrange(5))
        near = distance(a, b) <= edits
        assert ld.within(a, b, edits) == near
        if near and min(len(a), len(b)) >= 4:
            short, long = sorted([a, b], key=len)
            assert ld.index_keys(short, edits) & ld.probe_keys(long, edits, 4)


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ld, "BLOCK_LINES", 4)
    rng = random.Random(6)
    bases = ["".join(rng.choices("abcdefgh ", k=rng.randrange(25, 60))) for _ in range(8)]
    pool = [edited(rng, b, rng.randrange(4)) for b in bases for _ in range(12)] + ["", "  ", "short", "shorx", "short"]
    docs = [(i, "\n".join(rng.choices(pool, k=6)), i) for i in range(40)] + [(50, None, 0), (51, "", 0), (None, "short\nnew line of a row without key", 1)]
    got = {r.doc_id: r for r in ld.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string, row int")).collect()}
    lines = sorted({line for _, text, _ in docs for line in (text or "").split("\n")})
    root = {line: line for line in lines}

    def find(line):
        while root[line] != line:
            line = root[line]
        return line

    for i, a in enumerate(lines):
        for b in lines[i + 1:]:
            if min(len(a), len(b)) >= ld.SHORTEST and distance(a, b) <= ld.EDITS:
                root[find(a)] = find(b)
    seen = set()
    for key, text, _ in docs:
        expected = []
        for n, line in enumerate(text.split("\n") if text is not None else []):
            if line.strip(" "):
                expected += [n] if find(line) in seen else []
                seen.add(find(line))
        assert (got[key].dropped, got[key].n_lines) == (expected, len(text.split("\n")) if text is not None else 0)


def test_long_lines_with_replaced_words_are_repeats(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(3, 12))) for _ in range(500)]
    lines = []
    for n in (12, 25, 60, 95, 300):
        line = rng.choices(words, k=n)
        one, many = line.copy(), line.copy()
        one[rng.randrange(n)] = "replacement"
        for at in rng.sample(range(n), n // 5 + 1):
            many[at] = "different"
        lines += [line, one, many]
    chinese = "".join(map(chr, rng.sample(range(0x4e00, 0x9000), 40)))
    texts = [" ".join(line) for line in lines] + [chinese, chinese[:10] + "xyz" + chinese[12:], chinese[::-1]]
    got = ld.repeated_lines(spark.createDataFrame([(1, "\n".join(texts))], "doc_id long, text string")).first()
    assert got.dropped == list(range(1, len(texts), 3))


def test_word_keys_meet_for_all_lines_with_few_changed_words():
    rng = random.Random(9)
    for _ in range(3000):
        a = rng.choices("abcdefghijklmnop", k=rng.randrange(10, 140))
        b = a.copy()
        for _ in range(rng.randrange(len(a) // 10 + 1)):
            at = rng.randrange(len(b))
            b[at:at + rng.choice([0, 1, 1])] = rng.choice([[], ["x"], ["y"]])
        short, long = sorted([a, b], key=len)
        near = distance(a, b) <= len(short) // 10
        assert ld.same_but_few_words(a, b) == (near and len(short) >= 10)
        if near and len(short) >= 10:
            assert ld.word_keys(short)[0] & ld.word_keys(long)[1]


def test_text_without_dropped_lines(spark):
    rows = spark.createDataFrame([("a\n\nb\nc", [2]), (None, []), ("a", [0])], "t string, d array<int>")
    assert [r[0] for r in rows.select(ld.without_lines("t", "d")).collect()] == ["a\n\nc", None, ""]
    assert ld.repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_lines_have_far_fewer_keys_than_words():
    rng = random.Random(10)
    lines = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for n in range(60, 300)]
    batch = pa.RecordBatch.from_pydict({"text": ["\n".join(lines)]})
    packed = list(ld.emit_keys(iter([batch]), ld.EDITS, ld.SHORTEST))
    size = sum(len(keys) + len(ids) for rows in packed for keys, ids in zip(rows["keys"].to_pylist(), rows["lines"].to_pylist()))
    assert size < 7 * sum(line.count(" ") + 1 for line in lines)  # a key and its line take 13 bytes


def test_keys_meet_for_all_lines_with_few_changed_characters():
    rng = random.Random(11)
    for _ in range(300):
        line = " ".join("".join(rng.choices("abc漢", k=rng.randrange(1, 5))) for _ in range(rng.randrange(8, 40)))
        other = edited(rng, line, 2)
        if min(len(line), len(other)) >= ld.SHORTEST and line != other:
            rows = ld.emit_keys(iter([pa.RecordBatch.from_pydict({"text": [line + "\n" + other]})]), 2, ld.SHORTEST)
            assert sum(shared.num_rows for shared in ld.shared_keys(rows)) >= 2


def test_lines_that_quote_a_sentence_elsewhere_do_not_meet():
    rng = random.Random(12)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    quote = words(20)
    lines = [quote + words(40), words(40) + quote, words(20) + quote + words(20), quote + words(150)]
    met = lambda lines: sum(shared.num_rows for shared in ld.shared_keys(ld.emit_keys(
        iter([pa.RecordBatch.from_pydict({"text": ["\n".join(map(" ".join, lines))]})]), ld.EDITS, ld.SHORTEST)))
    assert met(lines) == 0
    assert met([lines[0], lines[0][:10] + ["new"] + lines[0][10:]]) >= 2


def test_word_distance_matches_the_full_table():
    rng = random.Random(13)
    for _ in range(2000):
        a, b = (rng.choices("abcd", k=rng.randrange(1, 30)) for _ in range(2))
        edits = rng.randrange(1, 20)
        assert ld.words_within(a, b, edits) == (distance(a, b) <= edits)


def test_each_pair_of_lines_is_compared_word_by_word_once(monkeypatch):
    full, calls = ld.words_within, []
    monkeypatch.setattr(ld, "words_within", lambda a, b, edits: calls.append((a, b)) or full(a, b, edits))
    words = [f"w{i}" for i in range(40)]
    moved = words[20:] + words[:20]
    # Half of the last line's words are new, although each of them stands in a line of the set.
    lines = [" ".join(line) for line in (words, moved, words[:20] * 2)]
    names = ["first", "one", "other", "members", "line", "block", "text"]
    sets = [(1, 0, 0, members, i, 0, lines[i]) for members, own in enumerate([(0, 1, 2), (0, 1), (1, 2), (0, 2)]) for i in own]
    rows = pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in sets])
    assert list(ld.link_lines(iter([rows]), ld.EDITS)) == []
    assert len(calls) == 1
