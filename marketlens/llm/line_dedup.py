"""Near-duplicate lines by a segment-partition edit join.

Two lines are alike when at most ``edits`` characters must be inserted, deleted or replaced, or
at most one word for every ten words of the shorter line.  Words are divided by white space; in
scripts written without spaces every character is a word.

For the limit in characters, a line is cut into ``edits + 1`` segments, of which one must survive so few edits whole.  Every
short line is indexed under its segments, and probes the segments of lines up to ``edits`` characters
shorter at the few places where they can lie in it.  For the limit in words, two alike lines have a run of
words in common that is nearly as long as the words per edit.  Of all sequences of four words in such a
run the one of smallest hash becomes a key, so both lines choose it wherever the run stands, and a line
has far fewer keys than words.  Longer lines that differ in few characters share such a run too.

Keys travel packed by the thousand, each with its place in the line and the line's number of words.  Few
edits move a run by few words only, so lines that merely quote the same sentence somewhere part before any
text is fetched.  Lines that meet under a key are first compared by the words that only one of
them has, and what is left is verified with a bit-parallel edit distance.  Lines that are linked
already, or were found different under the same first line, are not compared again, and a key with many lines
is split into blocks that meet pairwise, so no task holds more than two of them.

Of every group of linked lines the first by document and line number stays.  Lines end at line
feeds.  Lines shorter than ``shortest`` characters are only alike when equal; blank lines always
stay.  A null text has no lines; of rows that share a key, each line counts as its own.
"""

from __future__ import annotations

import functools
import itertools
import os.path
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from operator import itemgetter, ne

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from marketlens.llm.components import components
from marketlens.llm.tables import stored

EDITS, SHORTEST = 2, 20
WORDS_PER_EDIT = 10
# An edited character changes at most so many words: "a漢b" has three, "axb" has one.
WORDS_PER_CHARACTER = 3
# Thai, Lao, Burmese and Khmer letters, kana and Chinese characters.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
# Words of a sequence that can be a key of a line.
SEQUENCE = 4
BLOCK_LINES = 1000
# Characters that are hashed at once, and keys that are packed at once.
PIECE, PACKED_KEYS = 2**18, 2**21
# Keys have 44 bits: 12 name the bucket that they are sent to, 32 are sent along.
BUCKET_SHIFT, KEY_BYTES = np.uint64(52), 4
# Greatest place and number of words that are sent along; longer lines meet wherever their runs stand.
MOST_WORDS = 2**16 - 1
# Any odd number and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)
# Groups of words that are compared before the words themselves, where more than a few lines meet.
WORD_GROUPS, FEW_LINES = 512, 6
# Pairs of different lines, and sets of compared lines, that are remembered at once.
MOST_PAIRS, MOST_SETS = 2**18, 100


def line_id(line: str) -> int:
    """Signed 64-bit hash that stands for a line."""
    return xxhash.xxh64_intdigest(line, 42) - 2**63  # Spark has the same hash, of which the first bit is turned


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and size of each segment of a line of this length."""
    sizes = [(length + i) // (edits + 1) for i in range(edits + 1)]
    return [(sum(sizes[:i]), size) for i, size in enumerate(sizes)]


@functools.lru_cache(maxsize=4096)
def probed_places(length: int, edits: int, shortest: int) -> np.ndarray:
    """Start, end and number of every place in a line where a segment of an equally long or shorter line can lie.

    With i segments before it, at most i edits lie on its left, and the others on its right.
    """
    places = []
    for shorter in range(max(shortest, length - edits), length + 1):
        longer = length - shorter
        for i, (start, size) in enumerate(segments(shorter, edits)):
            first = max(0, start - i, start + longer - (edits - i))
            last = min(length - size, start + i, start + longer + (edits - i))
            places += [(at, at + size, shorter * 64 + i) for at in range(first, last + 1)]
    return np.array(places, dtype=np.int64).reshape(-1, 3)


def place_keys(lines: list[str], places: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the text at the given places of some lines, and the line of each."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), dtype=np.uint32)
    line = np.repeat(np.arange(len(lines)), [len(own) for own in places])
    starts, ends, numbers = np.concatenate(places).T
    begin = np.cumsum([0, *map(len, lines)])[line]
    return mixed(span_hashes(codes, begin + starts, begin + ends) + numbers.astype(np.uint64)), line


def index_keys(line: str, edits: int) -> set[int]:
    places = [(start, start + size, len(line) * 64 + i) for i, (start, size) in enumerate(segments(len(line), edits))]
    return set(place_keys([line], [np.array(places)])[0].tolist())


def probe_keys(line: str, edits: int, shortest: int) -> set[int]:
    """Keys of a line's own segments and of those that shorter lines may share with it."""
    return set(place_keys([line], [probed_places(len(line), edits, shortest)])[0].tolist())


def words_of(line: str) -> list[str]:
    return (line if line.isascii() else UNSPACED.sub(r" \g<0> ", line)).split()


def word_segment(edits: int) -> int:
    """Words that stay whole somewhere in a line in which so many words may change."""
    return WORDS_PER_EDIT * edits // (edits + 1)


def run_length(n: np.ndarray) -> np.ndarray:
    """Words in a row that a line of n words shares with every line alike in words; 0 where no word may change."""
    fewest_edits = np.maximum(1, -(-(n - WORDS_PER_EDIT + 1) // (WORDS_PER_EDIT + 1)))  # of a shorter line that it may be alike
    return np.where(n < WORDS_PER_EDIT, 0, word_segment(fewest_edits))


@functools.lru_cache
def few_words(edits: int) -> int:
    """Lines of so many words share a run of words with every line within ``edits`` characters; shorter ones may not."""
    n = np.arange(WORDS_PER_EDIT * (edits + 2) + WORDS_PER_CHARACTER * edits)
    whole = -(-(n - WORDS_PER_CHARACTER * edits) // (edits + 1))
    return int(n[(n < WORDS_PER_EDIT) | (whole < run_length(n))].max()) + 1 + (WORDS_PER_CHARACTER - 1) * edits


@functools.lru_cache(maxsize=4)
def powers(factor: int, count: int) -> np.ndarray:
    values = np.full(count, factor, dtype=np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


@functools.lru_cache
def character_kinds() -> np.ndarray:
    """1 for white space, 2 for characters that are words of their own, 0 for others; the last entry is for all later ones."""
    kinds = np.zeros(0x40001, dtype=np.uint8)
    kinds[[c for c in range(0x3100) if chr(c).isspace()]] = 1
    kinds[[m.start() for m in UNSPACED.finditer("".join(map(chr, range(0x40000))))]] = 2
    return kinds


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans of characters, each a polynomial of its characters."""
    size = max(PIECE, 1 << len(codes).bit_length())
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes + np.uint64(1)) * powers(FACTOR, size)[:len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, size)[starts])


def run_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the word runs of some lines, the line of each, the words before it, and the number of words of every line."""
    codes = np.frombuffer(("\n".join(lines) + "\n").encode("utf-32-le"), dtype=np.uint32)
    kinds = character_kinds()[np.minimum(codes, 0x40000)]
    solid, alone = kinds != 1, kinds == 2
    ends_here = ~solid | alone
    first, last = solid.copy(), solid.copy()
    first[1:] &= ends_here[:-1] | alone[1:]
    last[:-1] &= ends_here[1:] | alone[:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    words = span_hashes(codes, starts, ends)
    until = np.searchsorted(starts, np.cumsum([len(line) + 1 for line in lines]))
    n_words = np.diff(until, prepend=0)

    # A sequence is hashed as a polynomial of its words.
    sequences = np.zeros(max(0, len(words) - SEQUENCE + 1), dtype=np.uint64)
    for i in range(SEQUENCE):
        sequences = sequences * np.uint64(FACTOR) + words[i:i + len(sequences)]
    smallest = sequences = mixed(sequences)
    line, run = np.repeat(np.arange(len(lines)), n_words), np.repeat(run_length(n_words), n_words)
    inside = (run > 0) & (np.arange(len(words)) + run <= until[line])
    chosen, place = np.zeros(len(words), dtype=np.int64), np.arange(len(sequences))  # of equal hashes the first
    for length in range(SEQUENCE, WORDS_PER_EDIT):
        here = np.flatnonzero(inside & (run == length))
        chosen[here] = place[here]
        later = sequences[length - SEQUENCE + 1:]
        place = np.where(later < smallest[:-1], np.arange(len(later)) + length - SEQUENCE + 1, place[:-1])
        smallest = np.minimum(smallest[:-1], later)
    chosen = chosen[inside]
    chosen = chosen[np.diff(chosen, prepend=-1) != 0]
    line = line[chosen]
    return sequences[chosen], line, chosen - (until - n_words)[line], n_words


def word_keys(words: list[str]) -> tuple[set[int], set[int]]:
    """Keys of the word runs under which one line is indexed, and of those it probes, which are the same."""
    keys = set(run_keys([" ".join(words)])[0].tolist())
    return keys, keys


def within(a: str | list[str], b: str | list[str], edits: int) -> bool:
    """Whether the edit distance of two lines, or of two lists of words, is at most ``edits``.

    ``reached[e]`` has one bit per diagonal that can be reached with e edits; all diagonals are moved at once.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    same = len(os.path.commonprefix([a, b]))
    a, b = a[same:], b[same:]
    same = len(os.path.commonprefix([a[::-1], b[::-1]]))
    a, b = a[:len(a) - same], b[:len(b) - same]
    places = defaultdict(int)
    for j, c in enumerate(b):
        places[c] |= 1 << j + edits
    band = (1 << 2 * edits + 1) - 1
    reached = [1 << edits]
    for e in range(edits):
        reached.append((reached[e] << 1) & band)
    for i, c in enumerate(a):
        equal = places[c] >> i & band if c in places else 0
        after = [reached[0] & equal]
        for e in range(1, edits + 1):
            after.append((reached[e] & equal | reached[e - 1] | reached[e - 1] >> 1 | after[e - 1] << 1) & band)
        if not any(after):
            return False
        reached = after
    return any(r >> len(b) - len(a) + edits & 1 for r in reached)


def words_within(a: list[str], b: list[str], edits: int) -> bool:
    """Like ``within``, for many edits: a column of the distance table is two numbers with one bit per word of ``a``.

    The bits say where the distance rises and where it falls by one from word to word.
    """
    places = defaultdict(int)
    for i, word in enumerate(a):
        places[word] |= 1 << i
    every, last = (1 << len(a)) - 1, 1 << len(a) >> 1
    rises, falls, distance, left = every, 0, len(a), len(b)
    for word in b:
        equal = places.get(word, 0)
        level = ((equal & rises) + rises ^ rises) | equal
        up, down = falls | every & ~(level | rises), rises & level
        left -= 1
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
        if distance - left > edits:
            return False
        up, equal = up << 1 | 1, equal | falls
        rises, falls = (down << 1 | ~(equal | up)) & every, up & equal
    return distance <= edits


def same_but_few_words(a: list[str], b: list[str]) -> bool:
    """Whether at most one word for every ten of the shorter line changes."""
    edits = min(len(a), len(b)) // WORDS_PER_EDIT
    if not edits or max(len(a), len(b)) - min(len(a), len(b)) > edits:
        return False
    if len(a) == len(b) and sum(map(ne, a, b)) <= edits:  # words were only replaced
        return True
    start = len(os.path.commonprefix([a, b]))
    a, b = a[start:], b[start:]
    end = len(os.path.commonprefix([a[::-1], b[::-1]]))
    a, b = a[:len(a) - end], b[:len(b) - end]
    if min(len(a), len(b)) == 0:
        return True
    return max(len(a), len(b)) - (Counter(a) & Counter(b)).total() <= edits and words_within(a, b, edits)


def pieces(lines: Iterator[str]) -> Iterator[list[str]]:
    """Lines in lists of about ``PIECE`` characters."""
    piece, size = [], 0
    for line in lines:
        if piece and size + len(line) >= PIECE:
            yield piece
            piece, size = [], 0
        piece.append(line)
        size += len(line) + 1
    if piece:
        yield piece


def packed(keys: np.ndarray, lines: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with all its keys, the lines that they belong to, and their places there."""
    buckets = (keys >> BUCKET_SHIFT).astype(np.uint16)
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order].astype(np.int32)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    ends = np.append(starts, len(keys)).astype(np.int32)
    short_keys = np.ascontiguousarray(keys[order].view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES])
    column = lambda values, width: pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends * width), pa.py_buffer(values)])
    return pa.RecordBatch.from_arrays([pa.array(buckets[starts]), column(short_keys, KEY_BYTES), column(lines[order], 8), column(places[order], 4)],
                                      ["bucket", "keys", "lines", "places"])


def emit_keys(batches: Iterator[pa.RecordBatch], edits: int, shortest: int) -> Iterator[pa.RecordBatch]:
    keys, ids, places, count = [], [], [], 0
    for batch in batches:
        lines = {line for text in batch.column("text").to_pylist() for line in (text or "").split("\n") if len(line) >= shortest}
        for piece in pieces(lines):
            numbers = np.fromiter(map(line_id, piece), dtype=np.int64, count=len(piece))
            found, line, before, n_words = run_keys(piece)
            keys.append(found)
            ids.append(numbers[line])
            places.append(np.minimum(np.stack([before, n_words[line]], axis=1), MOST_WORDS).astype(np.uint16))
            count += len(found)
            short = np.flatnonzero(n_words < few_words(edits))
            if len(short):
                few = [piece[i] for i in short.tolist()]
                found, line = place_keys(few, [probed_places(len(text), edits, shortest) for text in few])
                keys.append(found)
                ids.append(numbers[short[line]])
                places.append(np.zeros((len(found), 2), dtype=np.uint16))  # these keys say where they stand already
                count += len(found)
            if count >= PACKED_KEYS:
                yield packed(*map(np.concatenate, (keys, ids, places)))
                keys, ids, places, count = [], [], [], 0
    if count:
        yield packed(*map(np.concatenate, (keys, ids, places)))


def parted(group: np.ndarray, value: np.ndarray, most: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows, and new groups in that order: no value of a group is further than ``most`` from the next."""
    order = np.lexsort((value, group))
    new = (np.diff(group[order]) != 0) | (np.diff(value[order]) > (most[order][1:] if isinstance(most, np.ndarray) else most))
    return order, np.cumsum(np.append(False, new))


def meeting(key: np.ndarray, places: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows, sorted by key, that share it with another one at a place where alike lines can have it, and the group of each.

    The words before a shared run, and those after it, differ in number by no more than the words that may change.
    """
    least = max(1, WORDS_PER_CHARACTER * edits)
    rows, group = np.arange(len(key)), np.cumsum(np.diff(key, prepend=key[:1]) != 0)

    def split(value: np.ndarray, most: np.ndarray | float) -> None:
        nonlocal rows, group
        order, groups = parted(group, value, most)
        several = np.bincount(groups)[groups] > 1
        rows, group = rows[order][several], groups[several]

    words = places[:, 1].astype(np.int64)
    # Numbers of words between which so many may change are about 1 apart on this scale.
    scale = np.where(words < WORDS_PER_EDIT * least, words / least, WORDS_PER_EDIT + np.log(
        np.maximum(words, 1) / (WORDS_PER_EDIT * least)) / np.log1p(1 / WORDS_PER_EDIT))
    split(scale, 1.05)
    before = places[:, 0].astype(np.int64)
    for value in (before, words - before):
        if len(rows):
            most = np.zeros(group.max() + 1, dtype=np.int64)
            own = words[rows]
            np.maximum.at(most, group, np.where(own == MOST_WORDS, MOST_WORDS, np.maximum(own // WORDS_PER_EDIT, least)))
            split(value[rows], most[group])
    return rows, group


def shared_keys(batches: Iterator[pa.RecordBatch], edits: int = EDITS) -> Iterator[pa.RecordBatch]:
    """Rows ``(first, members, line, lines)`` of every set of several lines that share a key at like places.

    ``members`` names the set and ``first`` is its smallest line. The packed rows come sorted by bucket.  Alike lines share many keys, and a set that has several of them is given once.
    """
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for _, bucket in itertools.groupby(rows, key=itemgetter(0)):
        _, keys, lines, places = zip(*bucket)
        short_keys = np.frombuffer(b"".join(keys), dtype=np.uint8).reshape(-1, KEY_BYTES)
        key = np.zeros((len(short_keys), 8), dtype=np.uint8)
        key[:, :KEY_BYTES] = short_keys
        key, line = key.view(np.uint64).ravel(), np.frombuffer(b"".join(lines), dtype=np.int64)
        order = np.argsort(key)
        same = np.diff(key[order]) == 0
        order = order[np.append(same, False) | np.insert(same, 0, False)]
        if not len(order):
            continue
        rows_of, key = meeting(key[order], np.frombuffer(b"".join(places), dtype=np.uint16).reshape(-1, 2)[order], edits)
        line = line[order[rows_of]]
        order = np.lexsort((line, key))
        key, line = key[order], line[order]
        new = np.ones(len(key), dtype=bool)  # copies of a line in other places bring the same keys
        new[1:] = (key[1:] != key[:-1]) | (line[1:] != line[:-1])
        key, line = key[new], line[new]
        if not len(key):
            continue
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(starts, len(key)))
        members = mixed(np.add.reduceat(mixed(line.view(np.uint64)), starts) + sizes.astype(np.uint64))
        chosen = np.zeros(len(starts), dtype=bool)
        chosen[np.unique(members, return_index=True)[1]] = True
        chosen &= sizes > 1
        rows_of = np.repeat(chosen, sizes)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(line[starts][chosen], sizes[chosen])),
            pa.array(np.repeat(members[chosen], sizes[chosen]).view(np.int64)), pa.array(line[rows_of]),
            pa.array(np.repeat(sizes[chosen], sizes[chosen]).astype(np.int64))], ["first", "members", "line", "lines"])


@functools.lru_cache(maxsize=4 * BLOCK_LINES)
def split_line(text: str) -> tuple[list[str], frozenset[str]]:
    """The words of a line, and the different ones among them."""
    words = words_of(text)
    return words, frozenset(words)


@functools.lru_cache(maxsize=4 * BLOCK_LINES)
def word_groups(text: str) -> np.ndarray:
    different = split_line(text)[1]
    return np.fromiter(map(hash, different), dtype=np.int64, count=len(different)) % WORD_GROUPS


def new_words(lines: list[str]) -> np.ndarray:
    """For each two lines, how many words at least one of them has that the other lacks."""
    groups = [word_groups(line) for line in lines]
    marks = np.zeros((len(lines), WORD_GROUPS), dtype=np.float32)
    marks[np.repeat(np.arange(len(lines)), list(map(len, groups))), np.concatenate(groups)] = 1
    marked = marks.sum(axis=1)
    return np.maximum(marked[:, None], marked) - marks @ marks.T


def link_group(rows: list[tuple[int, int, str]], across: bool, edits: int, linked: dict[int, int],
               different: set[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Edges that connect the alike lines ``(line, block, text)`` of one set; ``across`` leaves out pairs of one block.

    ``linked`` leads from lines to others that they are known to be connected with, ``different`` has pairs that are not alike.
    """
    def find(line: int) -> int:
        while line in linked:
            line = linked[line]
        return line

    if len({find(line) for line, _, _ in rows}) == 1:
        return
    rows = sorted(((*split_line(text), line, block, text) for line, block, text in rows), key=lambda row: (len(row[0]), row[4]))
    root = np.array([find(row[2]) for row in rows])
    most = WORDS_PER_CHARACTER * edits
    pairs = np.tri(len(rows), k=-1, dtype=bool).T
    if len(rows) > FEW_LINES:
        n_words, lengths, blocks = (np.array(column) for column in zip(*((len(row[0]), len(row[4]), row[3]) for row in rows)))
        # The earlier line has as many words or fewer, of which only so many may change.
        few = (n_words // WORDS_PER_EDIT)[:, None]
        pairs &= new_words([row[4] for row in rows]) <= np.where(np.abs(lengths[:, None] - lengths) <= edits, np.maximum(few, most), few)
        if across:
            pairs &= blocks[:, None] != blocks
    for i in np.flatnonzero(pairs.any(axis=1)).tolist():
        words_a, own_a, a, block, text_a = rows[i]
        few = len(words_a) // WORDS_PER_EDIT
        for j in np.flatnonzero(pairs[i] & (root != root[i])).tolist():
            words_b, own_b, b, other, text_b = rows[j]
            if root[i] == root[j] or across and block == other or (a, b) in different:
                continue
            new = max(len(own_a - own_b), len(own_b - own_a))
            if new <= few and same_but_few_words(words_a, words_b) or new <= most and within(text_a, text_b, edits):
                linked[int(root[j])] = int(root[i])
                root[root == root[j]] = root[i]
                yield a, b
            elif len(different) < MOST_PAIRS:
                different.add((a, b))


def link_lines(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """Edges of all sets of rows sorted by first line, blocks and set, large sets first; one set, or two blocks of it, is held at a time.

    Sets with the same first line have most of their lines in common, so pairs compared in one are left out in the next.
    """
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))

    def edges() -> Iterator[tuple[int, int]]:
        for (_, one, other), sets in itertools.groupby(rows, key=itemgetter(0, 1, 2)):
            linked, different, compared = {}, set(), []
            for _, group in itertools.groupby(sets, key=itemgetter(3)):
                group = {row[4:] for row in group}
                if one == other:
                    lines = {row[0] for row in group}
                    if any(lines <= larger for larger in compared):
                        continue
                    if len(compared) < MOST_SETS:
                        compared.append(lines)
                yield from link_group(list(group), one != other, edits, linked, different)

    found = edges()
    while some := list(itertools.islice(found, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*some)], ["a", "b"])


def alike_lines(rows: DataFrame, firsts: DataFrame, edits: int, shortest: int) -> DataFrame:
    """``(id, component)`` of every line that is alike another one.

    ``rows`` are texts with the number ``row``; ``firsts`` has the row and the place of one copy of each line.
    """
    keys = rows.select("text").mapInArrow(lambda b: emit_keys(b, edits, shortest), "bucket int, keys binary, lines binary, places binary")
    shared = stored(keys.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        lambda b: shared_keys(b, edits), "first long, members long, line long, lines long").distinct(), "shared_keys")
    blocks = F.ceil(F.col("lines") / BLOCK_LINES).cast("int")
    placed = shared.select("first", "members", "line", "lines", blocks.alias("blocks"), F.pmod(F.xxhash64("line"), blocks).cast("int").alias("block"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("one"), F.greatest("block", other).alias("other")))
    placed = placed.select("first", "members", "line", "lines", "block", F.explode(pairs).alias("pair")).select(
        "first", "pair.*", "members", "line", "lines", "block")
    # One copy of each line is fetched, as one line can make up much of the corpus.
    wanted = firsts.join(shared.select("line").distinct(), "line", "left_semi")
    texts = rows.select("row", F.posexplode(F.split("text", "\n")).alias("number", "text")).where(
        F.char_length("text") >= shortest).join(wanted, ["row", "number"]).select("line", "text")
    met = placed.join(texts, "line").select("first", "one", "other", "members", "line", "block", "text", "lines")
    edges = met.repartition("first", "one", "other").sortWithinPartitions(
        "first", "one", "other", F.desc("lines"), "members").drop("lines").mapInArrow(
        lambda b: link_lines(b, edits), "a long, b long")
    return components(edges)


def repeated_lines(docs: DataFrame, edits: int = EDITS, shortest: int = SHORTEST) -> DataFrame:
    """``(doc_id, n_lines, dropped)`` for every row: the numbers (from 0) of its lines that repeat an earlier one."""
    rows = docs.select("doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))
    lines = stored(rows.select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("number", "text")).select(
        "doc_id", "row", "number", F.when(F.trim("text") != "", F.xxhash64("text").bitwiseXOR(F.lit(-2**63))).alias("line")), "lines")
    occurrence = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "number")
    per_line = stored(lines.where("line is not null").groupBy("line").agg(
        F.min(occurrence).alias("first"), F.count("*").alias("times")), "distinct_lines")
    alike = stored(alike_lines(rows, per_line.select("line", "first.row", "first.number"), edits, shortest), "alike_lines")
    named = per_line.join(alike.toDF("line", "component"), "line", "left").withColumn("component", F.coalesce("component", "line"))
    first = named.groupBy("component").agg(F.min("first").alias("kept"), F.sum("times").alias("all"))
    repeated = stored(named.join(first.where("all > 1"), "component").select("line", "kept"), "repeated_lines")
    dropped = (lines.join(repeated, "line").where(occurrence != F.col("kept"))
               .groupBy("row").agg(F.array_sort(F.collect_set("number")).alias("dropped")))
    return rows.select("doc_id", "row", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines")).join(
        dropped, "row", "left").select("doc_id", "n_lines", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))


def without_lines(text: Column | str, dropped: Column | str) -> Column:
    """A text without the lines of these numbers."""
    dropped = F.col(dropped) if isinstance(dropped, str) else dropped
    return F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(dropped, i)), "\n")
