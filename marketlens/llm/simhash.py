"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Equal fingerprints are merged first.  Two fingerprints within ``distance`` bits agree
in at least one of ``distance + 1`` pieces, so every fingerprint goes to one bucket
per piece; a bucket that grows too large is split again by pieces of the bits that are
still free, which loses no pair.  Within buckets fingerprints are compared bit-sliced:
plane k holds bit k of every fingerprint of a block, and carry-save counters add up the
differences of all pairs at one offset together, until every pair has too many.  Only
the edges of a spanning tree leave a bucket, never all its pairs.

Words are runs of characters other than tab to carriage return and space, with A-Z in
lower case.  A text without words, or a null text, has fingerprint zero, which links
like any other.  A null key counts as the largest number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from marketlens.llm.components import components
from marketlens.llm.tables import stored

SEED = 42
LAST_KEY = 2**63 - 1
# Fingerprints of one bucket that are compared in one task, and those of one block of bit planes.
BUCKET_ROWS, BLOCK_ROWS = 4096, 4096
# Bit planes that are added up before a block is looked at again.
PLANES_AT_ONCE = 8


def simhash(text: str | None, width: int) -> int:
    """Bit k is set when it is set in more than half of the hashes of all shingles of ``width`` words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: Column | str, width: int) -> Column:
    """SimHash of a text as a signed 64-bit integer."""

    @arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), width) for t in texts], pa.int64())

    return hashed(text)


def pieces(rows: DataFrame, free_bits: int, count: int) -> DataFrame:
    """Rows ``(bucket, free, fingerprint, id)`` once per piece of the free bits, in the bucket of that piece."""
    width = free_bits // count
    each = []
    for i in range(count):
        low = F.col("free").bitwiseAND((1 << i * width) - 1)
        value = F.shiftrightunsigned("free", i * width).bitwiseAND((1 << width) - 1)
        high = F.shiftleft(F.shiftrightunsigned("free", (i + 1) * width), i * width) if (i + 1) * width < 64 else F.lit(0)
        each.append(F.struct(F.xxhash64("bucket", F.lit(i), value).alias("bucket"), low.bitwiseOR(high).alias("free")))
    return rows.select(F.explode(F.array(*each)).alias("p"), "fingerprint", "id").select("p.*", "fingerprint", "id")


def near_pairs(fingerprints: np.ndarray, ends: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs within ``distance`` bits, offset by offset; row i is compared up to ``ends[i]``.

    Plane k is one long integer with a bit per row, so that ``plane ^ plane >> d`` compares
    every row with the one d places on.  ``counts`` are carry-save counters, lowest digit first.
    """
    n = len(fingerprints)
    bits = np.unpackbits(fingerprints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = [int.from_bytes(np.packbits(column, bitorder="little").tobytes(), "little") for column in bits.T]
    left = ends - np.arange(n)
    for offset in range(1, int(left.max())):
        open_pairs = int.from_bytes(np.packbits(left > offset, bitorder="little").tobytes(), "little")
        # The counters start so that they overflow with the first difference above the distance.
        digits = distance.bit_length()
        start = (1 << digits) - 1 - distance
        counts = [open_pairs if start >> k & 1 else 0 for k in range(digits)]
        for first in range(0, 64, PLANES_AT_ONCE):
            for plane in planes[first:first + PLANES_AT_ONCE]:
                carry = plane ^ plane >> offset
                for k in range(digits):
                    counts[k], carry = counts[k] ^ carry, counts[k] & carry
                open_pairs &= ~carry
            if not open_pairs:
                break
        if open_pairs:
            mask = np.frombuffer(open_pairs.to_bytes((n + 7) // 8, "little"), np.uint8)
            i = np.flatnonzero(np.unpackbits(mask, bitorder="little"))
            yield i, i + offset


def spanning_edges(fingerprints: np.ndarray, ends: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Positions ``(row, earlier row)`` that connect what ``near_pairs`` connects."""
    root = np.arange(len(fingerprints))
    for i, j in near_pairs(fingerprints, ends, distance):
        apart = root[i] != root[j]
        for a, b in zip(i[apart].tolist(), j[apart].tolist()):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        if apart.any():
            while (root[root] != root).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return list(zip(linked.tolist(), root[linked].tolist()))


def bucket_edges(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Edges within the buckets of one partition, whose rows come sorted by bucket and id."""
    held = np.empty((3, 0), dtype=np.int64)

    def blocks(rows: np.ndarray, last: bool) -> Iterator[np.ndarray]:
        """Whole buckets, about ``BLOCK_ROWS`` rows at a time; then the rows that are left."""
        starts = np.flatnonzero(np.diff(rows[0], prepend=rows[0][:1] - 1))
        begin = 0
        while rows.shape[1] - begin > (0 if last else BLOCK_ROWS):
            later = starts[starts > begin]
            fit = later[later <= begin + BLOCK_ROWS]
            end = int(fit[-1]) if len(fit) else int(later[0]) if len(later) else rows.shape[1]
            if not len(later) and not last:
                break
            if last and rows.shape[1] - begin <= BLOCK_ROWS:
                end = rows.shape[1]
            yield rows[:, begin:end]
            begin = end
        yield rows[:, begin:]

    def edges(rows: np.ndarray) -> pa.RecordBatch:
        buckets, ids, prints = rows
        new = np.diff(buckets, append=buckets[-1:] + 1) != 0
        bucket_ends = np.flatnonzero(new) + 1
        ends = bucket_ends[np.searchsorted(bucket_ends, np.arange(len(buckets)), side="right")]
        found = spanning_edges(np.ascontiguousarray(prints), ends, distance)
        a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    for batch in batches:
        rows = np.stack([batch.column(name).to_numpy() for name in ("bucket", "id", "fingerprint")])
        *whole, held = blocks(np.concatenate([held, rows], axis=1), last=False)
        yield from map(edges, whole)
    if held.shape[1]:
        *whole, _ = blocks(held, last=True)
        yield from map(edges, whole)


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Edges ``(a, b)`` that connect the ids of distinct fingerprints within ``distance`` bits."""
    rows, free, found = prints.select(F.lit(0).cast("long").alias("bucket"), F.col("fingerprint").alias("free"),
                                      "fingerprint", "id"), 64, []
    while rows is not None:
        rows = stored(pieces(rows, free, distance + 1), "buckets")
        free -= free // (distance + 1)
        large = stored(rows.groupBy("bucket").count().where(F.col("count") > BUCKET_ROWS).select("bucket"), "large_buckets")
        split = free > distance and not large.isEmpty()
        ready = rows.join(large, "bucket", "left_anti") if split else rows
        found.append(ready.select("bucket", "id", "fingerprint").repartition("bucket").sortWithinPartitions("bucket", "id")
                     .mapInArrow(lambda batches: bucket_edges(batches, distance), "a long, b long"))
        rows = rows.join(large, "bucket", "left_semi") if split else None
    edges = found[0]
    for more in found[1:]:
        edges = edges.union(more)
    return edges


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document: its group is named by the smallest key in it."""
    rows = stored(docs.select(F.col(key).alias("doc_id"), fingerprint(text, width).alias("fingerprint")), "fingerprints")
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_KEY))
    prints = stored(rows.groupBy("fingerprint").agg(F.min(number).alias("id")), "distinct_fingerprints")
    # Texts of different fingerprints can share a key, so a fingerprint is the node and the key only its name.
    linked = components(near_fingerprints(prints.select("fingerprint", F.col("fingerprint").alias("id")), distance))
    named = prints.join(linked.toDF("fingerprint", "component"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "id")
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = stored(named.join(smallest, "component").select("fingerprint", "component_id"), "groups")
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("component_id") < LAST_KEY, F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """One document of each group, the one of smallest key, with all its columns; rows that share that key stay together."""
    kept = near_duplicates(docs, width, distance).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_KEY))
    ids = kept.select(number.alias("_number")).distinct()
    return docs.withColumn("_number", number).join(ids, "_number", "left_semi").select(*docs.columns)
