"""Document fingerprints by order MinHash, which are sensitive to edit distance.

The k-mers of a text are its runs of five words; a shorter text is one k-mer.  Each is
numbered by its occurrence, so that repeated passages count.  The numbered k-mers are hashed
into bins, and each bin keeps the two smallest.  These are put back into the order in which
they stand in the text and hashed together: two texts agree in a bin only when they share
the same k-mers in the same order.  The likeness of two texts is the share of bins, among those
that either text fills, in which they agree.

Words are runs of characters other than tab to carriage return and space.  Null, empty and
blank texts fill no bin; they are alike (1) among themselves and unlike (0) any other text.
All steps are column expressions, so a fingerprint can be taken anywhere in a plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.llm.tables import stored
from marketlens.operators.relational import global_position

WORDS, SMALLEST, BIN_BITS = 5, 2, 6
# Hash in the upper bits of a number, place in the text in the lower ones.
PLACE_BITS = 26
PLACES = (1 << PLACE_BITS) - 1
COMPONENT_BITS = 16
FIRST_KEY = -2**63


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def with_place(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(~PLACES).bitwiseOR(place.bitwiseAND(PLACES))


def kmers(text: Column) -> Column:
    """Hashes of the k-mers of a text in their order."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return let(hashed, lambda w: F.when(F.size(w) == 0, F.array().cast("array<long>")).when(
        F.size(w) < WORDS, F.array(F.xxhash64(w))).otherwise(
        F.transform(F.slice(w, 1, F.greatest(F.size(w) - (WORDS - 1), F.lit(0))),
                    lambda x, i: F.xxhash64(x, *(F.get(w, i + n) for n in range(1, WORDS))))))


def numbered(hashes: Column) -> Column:
    """Hash of every k-mer with the number of its occurrence, and its place."""
    kmer = lambda x: F.shiftright(x, PLACE_BITS)
    ranked = lambda kmer, number, place: with_place(F.xxhash64(kmer, number), place)

    def count_occurrences(s: Column) -> Column:
        """Equal k-mers stand side by side in ``s``; the numbers 0, 1, ... start anew with each run of them."""
        marks = F.transform(s, lambda x, i: F.when((i > 0) & (kmer(x) == kmer(F.get(s, i - 1))), -1).otherwise(i))
        numbers = let(F.filter(marks, lambda i: i >= 0), lambda starts: F.flatten(F.transform(
            starts, lambda start, j: F.sequence(F.lit(0), F.coalesce(F.get(starts, j + 1), F.size(s)) - start - 1))))
        return F.zip_with(s, numbers, lambda x, number: ranked(kmer(x), number, x))

    repeated = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(repeated, let(F.sort_array(F.transform(hashes, lambda x, i: with_place(x, i.cast("long")))), count_occurrences)
                  ).otherwise(F.transform(hashes, lambda x, i: ranked(kmer(x), F.lit(0), i.cast("long"))))


def order_minhash(text: Column | str) -> Column:
    """Array with one number per filled bin: the bin, then a hash of its smallest k-mers in text order."""
    text = F.col(text) if isinstance(text, str) else text
    bin_of = lambda x: F.shiftrightunsigned(x, 64 - BIN_BITS)

    def components(places: Column, sorted_ranks: Column) -> Column:
        smallest = F.filter(sorted_ranks, lambda x, i: (i < SMALLEST) | (bin_of(F.get(sorted_ranks, i - SMALLEST)) != bin_of(x)))

        def component(chosen: Column, x: Column, i: Column) -> Column:
            same = F.filter(F.slice(chosen, i + 1, SMALLEST), lambda y: bin_of(y) == bin_of(x))
            in_order = F.sort_array(F.transform(same, lambda y: y.bitwiseAND(PLACES)))
            tuple_hash = F.xxhash64(F.transform(in_order, lambda p: F.get(places, p.cast("int"))))
            first = (i == 0) | (bin_of(F.get(chosen, i - 1)) != bin_of(x))
            return F.when(first, F.shiftleft(bin_of(x), COMPONENT_BITS).bitwiseOR(
                tuple_hash.bitwiseAND((1 << COMPONENT_BITS) - 1)).cast("int"))

        return let(smallest, lambda chosen: F.filter(F.transform(chosen, lambda x, i: component(chosen, x, i)),
                                                     lambda c: c.isNotNull()))

    return let(kmers(text), lambda k: let(F.sort_array(numbered(k)), lambda ranks: components(k, ranks)))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of bins in which two fingerprints agree, of the bins that either fills."""
    bins = lambda x: F.transform(x, lambda c: F.shiftright(c, COMPONENT_BITS))
    filled = F.size(F.array_union(bins(a), bins(b)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def as_text(fingerprint: Column | str) -> Column:
    """Fingerprint as hex digits, six per filled bin."""
    return F.array_join(F.transform(fingerprint, lambda c: F.lpad(F.hex(c), 6, "0")), "")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How fingerprints react to an edit: each text against itself with the last quarter exchanged for the
    beginning of the next document, and against the next document.

    Documents follow each other by ``doc_id``, after the last comes the first.  Rows that share a
    ``doc_id`` count as one document with the longest of their texts; null comes before all numbers.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(FIRST_KEY)).alias("number"), F.coalesce("text", F.lit("")).alias("text"))
    sizes = rows.groupBy("number").agg(F.max(F.char_length("text")).cast("long").alias("n_chars"))
    places = stored(global_position(sizes, "number", [], descending=False), "places")
    count = places.count()
    after = places.select((F.pmod(F.col("position") - 2, F.lit(max(count, 1))) + 1).alias("position"), F.col("number").alias("next"))
    links = stored(places.join(after, "position").select("number", "next", "n_chars", F.floor(F.col("n_chars") / 4).cast("int").alias("quarter")), "links")

    longest = F.max(F.struct(F.char_length("text"), "text")).getField("text")
    texts = rows.groupBy("number").agg(longest.alias("text"))
    beginnings = texts.join(links.select(F.col("next").alias("number"), F.col("number").alias("before"), "quarter"), "number").select(
        F.col("before").alias("number"), F.substring("text", F.lit(1), F.col("quarter")).alias("beginning"))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - F.col("quarter")).cast("int")), F.col("beginning"))
    prints = stored(texts.join(beginnings, "number").join(links, "number").select("number", "next", "n_chars", "text", edited.alias("edited")).select(
        "number", "next", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), order_minhash("text").alias("fingerprint"),
        order_minhash("edited").alias("edited_fingerprint")), "fingerprints")
    following = prints.select(F.col("number").alias("next"), F.col("fingerprint").alias("next_fingerprint"))
    return prints.join(following, "next").select(
        F.when(F.col("number") > FIRST_KEY, F.col("number")).alias("doc_id"), "n_chars", "edited_sha256",
        as_text("fingerprint").alias("fingerprint"), as_text("edited_fingerprint").alias("edited_fingerprint"),
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next"))
