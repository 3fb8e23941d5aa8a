"""Long passages that earlier documents already hold, found with run-length compressed indexes.

Every string of ``WINDOW`` bytes is named by the smallest hash among its ``GRAM``-byte
pieces.  Equal strings have equal names, and a stretch of neighbouring strings mostly
shares one, so a document is a short list of names.  Only stretches whose name occurs
in a second document can hold a repeat, and copies of a whole earlier text need no
search.  The other stretches are dealt to tasks by name.  A task merges equal ones and
indexes the rest: a Burrows-Wheeler transform held as runs, with the first document of
every group of rows that share ``WINDOW`` bytes.  Each stretch is then streamed backwards
through the index, which gives its matching statistics, that is whether an earlier
document holds the string at each place.

Documents are ordered by ``doc_id``, a null one last.  Rows of one ``doc_id`` never
count as repeats of each other, so identical rows get identical results.  Null and
empty texts have no bytes, texts under ``WINDOW`` bytes no repeats, long texts are
searched whole, an empty table gives an empty one, and further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from marketlens.session import ship_package

WINDOW, GRAM = 50, 20
#: Names keep 48 bits, which compress better; a document's list of shared names keeps 31 of them.
NAME_BITS = np.uint64(2**48 - 1)
#: Strings in one stretch at most, so that a stretch has a bounded length.
STRINGS = WINDOW - GRAM + 1
#: Bytes of text hashed at a time.
SLICE = 1 << 19
#: Stretches in one index, unless a single name has more, and the most that a name can have there.
PORTION, INDEXED = 2_000, 50_000
LAST_DOCUMENT = 2**63 - 1

MULTIPLIER, MIX = 0x9E3779B97F4A7C15, np.uint64(0xFF51AFD7ED558CCD)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts, one after another, and the places where each begins and the last ends."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A well mixed hash of the ``width`` bytes that start at each place, from hashes of half the width."""
    total, done, power = None, 0, 1
    part = data.astype(np.uint64) + np.uint64(1)
    while True:
        if width & power:
            shifted = part[done:]
            total = shifted if total is None else (
                total[:len(shifted)] * np.uint64(pow(MULTIPLIER, power, 2**64)) + shifted[:len(total)])
            done += power
        if 2 * power > width:
            break
        part = part[:-power] * np.uint64(pow(MULTIPLIER, power, 2**64)) + part[power:]
        power *= 2
    total = total[:len(data) - width + 1] * MIX
    return (total ^ (total >> np.uint64(32))) * MIX


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def stretches(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Of texts laid end to end: text number, start (counted over all texts), number of strings and name of each stretch."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, side="right")) - 1)
        bounds = offsets[first:last + 1] - offsets[first]
        if bounds[-1] >= WINDOW:
            names = sliding_minimum(gram_hashes(data[offsets[first]:offsets[last]], GRAM), STRINGS)
            new = np.r_[True, names[1:] != names[:-1], True]
            after = np.maximum(bounds[1:] - WINDOW + 1, bounds[:-1])  # past the last string of each text
            new[bounds[bounds < len(names)]] = new[after[after < len(names)]] = True
            heads = np.flatnonzero(new)
            strings = np.diff(heads)
            parts = -(-strings // STRINGS)
            if parts.max() > 1:
                part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                heads = np.repeat(heads[:-1], parts) + part * STRINGS
                strings = np.minimum(np.repeat(strings, parts) - part * STRINGS, STRINGS)
            else:
                heads = heads[:-1]
            text = np.searchsorted(bounds, heads, side="right") - 1
            whole = heads < after[text]
            text, heads, strings = text[whole], heads[whole], strings[whole]
            if len(text):
                yield text + first, heads + offsets[first], strings, (names[heads] & NAME_BITS).view(np.int64)
        first = last


def name_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch["doc"].to_numpy()
        for text, _, _, names in stretches(*flat(batch["text"])):
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(docs[text])], ["name", "doc"])


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The bytes ``[start, start + length)`` of each stretch as a binary column."""
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
    offsets = np.r_[0, ends].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[places])])


def stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of those stretches whose name a second document has."""
    for batch in batches:
        docs, digests = batch["doc"].to_numpy(), batch["digest"].to_numpy()
        data, offsets = flat(batch["text"])
        shared = batch["names"]
        wanted = shared.flatten().to_numpy()
        bounds = np.r_[0, np.cumsum(pc.list_value_length(shared).to_numpy())]
        for text, starts, strings, names in stretches(data, offsets):
            among = wanted[bounds[text[0]]:bounds[text[-1] + 1]]
            keep = np.isin((names & 2**31 - 1).astype(np.int32), among)
            text, starts, strings, names = text[keep], starts[keep], strings[keep], names[keep]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), gather(data, starts, strings + WINDOW - 1), pa.array(docs[text]), pa.array(digests[text]),
                 pa.array((starts - offsets[text]).astype(np.int64))], ["name", "bytes", "doc", "digest", "start"])


def ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].reshape(keys.shape).astype(np.uint64)


def moved(table: np.ndarray, by: int) -> np.ndarray:
    """Each row moved left; what comes in from the right is zero."""
    out = np.zeros_like(table)
    if by < table.shape[1]:
        out[:, :-by] = table[:, by:]
    return out


class RunLengthIndex:
    """Burrows-Wheeler transform of short byte strings, kept as runs.

    Every string ends in a zero, which sorts first and in the order of the strings.
    UTF-8 has no byte 255, so the other bytes are raised by one.  ``step`` moves rows
    from a suffix to the one a byte longer; ``first_document`` is the smallest document
    among all rows that start with the same ``WINDOW`` bytes as the given ones.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, docs: np.ndarray):
        number, width = symbols.shape
        keys = np.zeros((number, width), dtype=np.uint64)
        for i in range(8):
            keys = keys << np.uint64(8) | (moved(symbols, i) if i else symbols).astype(np.uint64)
        rank, depth = ranks(keys), 8
        while depth < width:
            if depth == 32:
                half = rank
            rank = ranks(rank * np.uint64(rank.max() + 1) + moved(rank, depth))
            depth *= 2
        string, place = np.nonzero(np.arange(width) <= lengths[:, None])
        order = np.argsort(rank[string, place] * np.uint64(number) + string.astype(np.uint64))
        string, place = string[order], place[order]

        before = np.where(place > 0, symbols[string, place - 1], 0)
        self.run_starts = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
        sizes = np.diff(np.r_[self.run_starts, len(before)])
        by_symbol = np.argsort(before[self.run_starts], kind="stable")
        self.run_targets = np.empty(len(sizes), dtype=np.int64)
        self.run_targets[by_symbol] = np.cumsum(sizes[by_symbol]) - sizes[by_symbol]

        start, end = half[string, place], moved(half, WINDOW - 32)[string, place]
        self.group_starts = np.flatnonzero(np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])])
        self.group_documents = np.minimum.reduceat(docs[string], self.group_starts)

    def step(self, rows: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.run_starts, rows, side="right") - 1
        return self.run_targets[run] + rows - self.run_starts[run]

    def first_document(self, rows: np.ndarray) -> np.ndarray:
        return self.group_documents[np.searchsorted(self.group_starts, rows, side="right") - 1]


def indexed_repeats(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether an earlier document has the ``WINDOW`` bytes at each place (column) of each stretch (row)."""
    lengths = np.diff(offsets)
    number, width = len(docs), WINDOW + STRINGS
    symbols = np.zeros((number, width), dtype=np.uint8)
    symbols[np.arange(width) < lengths[:, None]] = data + np.uint8(1)
    index = RunLengthIndex(symbols, lengths, docs)
    found = np.zeros((number, STRINGS), dtype=bool)
    strings = rows = np.arange(number)
    for length in range(1, lengths.max() + 1):
        left = lengths[strings] >= length
        strings = strings[left]
        rows = index.step(rows[left])
        if length >= WINDOW:
            found[strings, lengths[strings] - length] = index.first_document(rows) < docs[strings]
    return found


def hashed_repeats(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The same for a name with more different stretches than an index holds: strings are compared by a 64-bit hash."""
    hashes = gram_hashes(data, WINDOW)
    stretch = np.repeat(np.arange(len(docs)), np.diff(offsets))[:len(hashes)]
    places = np.flatnonzero(np.arange(len(hashes)) + WINDOW <= offsets[stretch + 1])
    hashes, stretch = hashes[places], stretch[places]
    order = np.lexsort((docs[stretch], hashes))
    heads = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0])
    first = np.repeat(docs[stretch[order[heads]]], np.diff(np.r_[heads, len(order)]))
    found = np.zeros((len(docs), STRINGS), dtype=bool)
    found[stretch[order], places[order] - offsets[stretch[order]]] = first < docs[stretch[order]]
    return found


def spans(rows: pa.RecordBatch, found: np.ndarray) -> pa.RecordBatch:
    """Places that neighbouring repeated strings cover."""
    edges = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, begin = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1] + WINDOW - 1
    start = rows["start"].to_numpy()[row]
    return pa.RecordBatch.from_arrays([rows["doc"].take(pa.array(row)), rows["digest"].take(pa.array(row)),
                                       pa.array(start + begin), pa.array(start + end)], ["doc", "digest", "begin", "end"])


def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Spans of stretches that come with all others of their names, in portions of whole names.

    A name with a single stretch left has no earlier one to match.
    """
    names = rows["name"].to_numpy()
    alone = np.r_[True, names[1:] != names[:-1]] & np.r_[names[1:] != names[:-1], True]
    rows, names = rows.filter(pa.array(~alone)), names[~alone]
    bounds = np.unique(np.r_[0, np.flatnonzero(names[1:] != names[:-1]) + 1, len(names)])
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + PORTION, side="right")) - 1)
        size = bounds[last] - bounds[first]
        portion = rows.slice(bounds[first], size).combine_chunks().to_batches()[0]
        method = indexed_repeats if size <= INDEXED else hashed_repeats
        yield spans(portion, method(*flat(portion["bytes"]), portion["doc"].to_numpy()))
        first = last


def repeat_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of stretches sorted by name, bytes and document.

    Copies of a stretch in later documents are repeats as a whole and go out at once, so
    that memory holds one stretch of each group of copies.
    """
    held, previous = [], None
    for batch in filter(len, batches):
        columns = pa.Table.from_batches([batch] if previous is None else [previous, batch]).combine_chunks()
        names, docs = columns["name"].to_numpy(), columns["doc"].to_numpy()
        texts = columns["bytes"].combine_chunks()
        equal = pc.equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)
        heads = np.r_[True, ~equal | (names[1:] != names[:-1])]
        head = np.maximum.accumulate(np.where(heads, np.arange(len(heads)), 0))
        copies = docs > docs[head]
        fresh = ~copies
        if previous is not None:
            copies[0] = fresh[0] = False
        start = columns["start"].to_numpy()[copies]
        length = pc.binary_length(texts).to_numpy()[copies]
        yield pa.RecordBatch.from_arrays([pa.array(docs[copies]), pa.array(columns["digest"].to_numpy()[copies]),
                                          pa.array(start), pa.array(start + length)], ["doc", "digest", "begin", "end"])
        if fresh.any():
            held.append(columns.filter(pa.array(fresh)))
        previous = columns.slice(int(head[-1]), 1).combine_chunks().to_batches()[0]
        if sum(map(len, held)) >= PORTION and held[0]["name"][0].as_py() != names[-1]:
            rows = pa.concat_tables(held)
            whole = int(np.searchsorted(rows["name"].to_numpy(), names[-1]))
            yield from search(rows.slice(0, whole))
            held = [rows.slice(whole).combine_chunks()] if whole < len(rows) else []
    if held:
        yield from search(pa.concat_tables(held))


def cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes left of each text, and the merged spans that went."""
    for batch in batches:
        data, offsets = flat(batch["text"])
        marks = batch["marks"]
        text = np.repeat(np.arange(len(batch)), pc.fill_null(pc.list_value_length(marks), 0).to_numpy())
        marks = marks.flatten()
        own = marks.field("digest").to_numpy() == batch["digest"].to_numpy()[text]
        depth = np.zeros(len(data) + len(batch) + 1, dtype=np.int32)  # a place after each text keeps spans of neighbours apart
        shift = offsets[text] + text
        np.add.at(depth, (marks.field("begin").to_numpy() + shift)[own], 1)
        np.add.at(depth, (marks.field("end").to_numpy() + shift)[own], -1)
        gone = np.cumsum(depth) > 0
        edges = np.diff(np.r_[False, gone].astype(np.int8))
        begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        first = offsets[:-1] + np.arange(len(batch))
        owner = np.searchsorted(first, begin, side="right") - 1
        pairs = pa.StructArray.from_arrays([pa.array(begin - first[owner]), pa.array(end - first[owner])], ["begin", "end"])
        counts = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
        stay = ~np.delete(gone, np.r_[offsets[1:] + np.arange(len(batch)), len(gone) - 1])
        left = np.r_[0, np.cumsum(stay)][offsets].astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(left), pa.py_buffer(data[stay])])
        yield pa.RecordBatch.from_arrays([batch["doc"], kept, pa.array(np.diff(offsets)),
                                          pa.ListArray.from_arrays(pa.array(counts), pairs)], ["doc", "kept", "n_bytes", "removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes that stay), ``n_bytes`` of the text and the ``removed`` spans ``(begin, end)``.

    A byte goes if a string of ``WINDOW`` bytes that covers it also starts in a document
    with a smaller ``doc_id``, judged on the texts as given.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_DOCUMENT)).alias("doc"),
                        F.coalesce("text", F.lit("")).alias("text"))
    digest = F.hash("text").alias("digest")
    sized = texts.select("doc", digest, F.octet_length("text").cast("long").alias("end"), F.md5("text").alias("content"))
    copies = (sized.join(sized.groupBy("content").agg(F.min("doc").alias("first")), "content")
              .where((F.col("doc") > F.col("first")) & (F.col("end") >= WINDOW)).select("doc", "digest", F.lit(0).cast("long").alias("begin"), "end"))
    copied = copies.groupBy("doc").agg(F.collect_set("digest").alias("copied"))
    fresh = (texts.join(copied, "doc", "left").where(~F.coalesce(F.array_contains("copied", F.hash("text")), F.lit(False)))
             .select("doc", "text"))
    holders = Window.partitionBy("name")
    shared = (fresh.mapInArrow(name_rows, "name long, doc long")
              .select("name", "doc", F.min("doc").over(holders).alias("first"), F.max("doc").over(holders).alias("last"))
              .where("first < last").groupBy("doc").agg(F.collect_set(F.expr("cast(name & 2147483647 as int)")).alias("names")))
    suspects = fresh.join(shared, "doc").select("doc", "text", "names", digest).mapInArrow(
        stretch_rows, "name long, bytes binary, doc long, digest int, start long")
    found = suspects.repartition("name").sortWithinPartitions("name", "bytes", "doc").mapInArrow(
        repeat_rows, "doc long, digest int, begin long, end long").union(copies)
    marks = found.groupBy("doc").agg(F.collect_list(F.struct("digest", "begin", "end")).alias("marks"))
    cut = texts.join(marks, "doc", "left").select("doc", "text", "marks", digest).mapInArrow(
        cut_rows, "doc long, kept binary, n_bytes long, removed array<struct<begin: long, end: long>>")
    return cut.select(F.nullif("doc", F.lit(LAST_DOCUMENT)).alias("doc_id"), "kept", "n_bytes", "removed")
