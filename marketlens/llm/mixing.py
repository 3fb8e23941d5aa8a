"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0 and 1 and
normalised: 1 keeps the shares, 0 makes all sources equal.  The exponent is found by cutting
its interval again and again: as small as possible, but so that no source is repeated more
than ``most_repeats`` times and, if asked for, the weights' entropy is not above ``entropy``.

The weights are then realised within a token budget.  A source's documents are permuted by
hash, in blocks.  Whole passes over the source come first; the rest of its budget takes whole
blocks in order and then documents of the next block until the budget is used.  Only blocks are
summed up per source, so one source may hold most of the corpus.  Without a budget the smallest
one is taken that keeps every document at least once.

Tokens are words between white space.  Null is a source of its own.  Documents without tokens
are passed on once per whole pass; a source without any tokens once.  Repeated rows are drawn together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlens.llm.tables import stored

MOST_REPEATS = 2.0
BLOCK_BITS = 12
CUTS, PASSES = 16, 6


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_key() -> Column:
    """Name of a source as a join key, so that null is a source like any other."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def place(*key: str) -> Column:
    """Place of a document in the permutation of its source: a number of 63 bits, of which the upper ones are the block."""
    return F.shiftrightunsigned(F.xxhash64(*key), 1)


def block(place: str) -> Column:
    return F.shiftrightunsigned(place, 63 - BLOCK_BITS)


@dataclass
class Temperature:
    """Exponent, sum of the powers of all shares, and tokens to draw."""

    exponent: float
    normaliser: float
    budget: float


def find_temperature(sources: DataFrame, total: int, budget: float | None, most_repeats: float, entropy: float | None) -> Temperature:
    """Smallest exponent that meets the limits, from sources ``(source, tokens)``; one row per pass comes to the driver."""
    share = F.col("tokens") / F.lit(float(total))
    low, high = 0.0, 1.0

    def measure(exponents: list[float]) -> list[tuple[bool, Temperature]]:
        sums = sources.where("tokens > 0").agg(*(
            F.struct(F.sum(F.pow(share, F.lit(a))).alias("normaliser"), F.sum(F.pow(share, F.lit(a)) * F.log(share)).alias("logs"),
                     F.max(F.pow(share, F.lit(a - 1))).alias("most"), F.min(F.pow(share, F.lit(a - 1))).alias("least")).alias(f"a{i}")
            for i, a in enumerate(exponents))).first()
        found = []
        for a, s in zip(exponents, sums):
            drawn = budget or total * s.normaliser / s.least
            repeats = s.most * drawn / s.normaliser / total
            spread = math.log(s.normaliser) - a * s.logs / s.normaliser
            fits = repeats <= most_repeats * (1 + 1e-9) and (entropy is None or spread <= entropy + 1e-9)
            found.append((fits, Temperature(a, s.normaliser, drawn)))
        return found

    (fits, best), (_, last) = measure([low, high])
    if fits:
        return best
    best = last
    for _ in range(PASSES):
        inner = measure([low + (high - low) * i / CUTS for i in range(1, CUTS + 1)])
        first = next((i for i, (fits, _) in enumerate(inner) if fits), CUTS - 1)
        best = inner[first][1]
        low, high = best.exponent - (high - low) / CUTS, best.exponent
    return best


def plan_sources(rows: DataFrame, budget: float | None = None, most_repeats: float = MOST_REPEATS, entropy: float | None = None) -> DataFrame:
    """Per source of rows ``(source, place, n_tokens)``: its weight, the whole passes over it, and the last place of the part pass."""
    blocks = stored(rows.groupBy("source", block("place").alias("block")).agg(F.sum("n_tokens").alias("tokens")), "blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    if not total:
        return sources.select("source", F.lit(0.0).alias("weight"), F.lit(1).alias("passes"), F.lit(-1).cast("long").alias("last_place"))
    t = find_temperature(sources, total, budget, most_repeats, entropy)
    weight = F.pow(F.col("tokens") / F.lit(float(total)), F.lit(t.exponent)) / t.normaliser
    # Rounding must not turn a whole pass into one that lacks a document.
    passes = F.round(weight * t.budget / F.col("tokens"), 9)
    wanted = stored(sources.select(
        "source", F.when(F.col("tokens") > 0, weight).otherwise(0.0).alias("weight"),
        F.when(F.col("tokens") > 0, F.floor(passes)).otherwise(1).cast("int").alias("passes"),
        F.when(F.col("tokens") > 0, (passes - F.floor(passes)) * F.col("tokens")).otherwise(0.0).alias("rest")), "weights")
    # The block in which a source's part pass ends, and the tokens of the blocks before it.
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("block")) - F.col("tokens")
    ending = stored(blocks.withColumn("before", before).join(wanted.select("source", "rest"), "source")
                    .where("before <= rest and rest < before + tokens").select("source", "rest", "block", "before"), "ending_blocks")
    running = F.sum("n_tokens").over(Window.partitionBy("source").orderBy("place"))
    taken = (rows.withColumn("block", block("place")).join(ending, ["source", "block"])
             .withColumn("used", F.col("before") + running).where("used <= rest")
             .groupBy("source").agg(F.max("place").alias("inside")))
    last = ending.join(taken, "source", "left").select("source", F.coalesce(
        "inside", F.shiftleft("block", 63 - BLOCK_BITS) - 1).alias("last_place"))
    return stored(wanted.join(last, "source", "left").select(
        "source", "weight", "passes", F.coalesce("last_place", F.lit(-1)).alias("last_place")), "source_plan")


def mix(docs: DataFrame, budget: float | None = None, most_repeats: float = MOST_REPEATS, entropy: float | None = None,
        key: str = "doc_id") -> DataFrame:
    """``docs`` as often as the mixture draws them, with ``epoch`` (from 1) and the source's ``weight``.

    Columns of these two names are replaced.  Sorting by the hash of key and epoch gives a random order for training.
    """
    rows = stored(docs.select(source_key().alias("source"), place(key, "source").alias("place"), word_count("text").alias("n_tokens")), "places")
    plan = plan_sources(rows, budget, most_repeats, entropy)
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("epoch", "weight")]
    # a struct keeps the documents' columns apart from those of the plan, whatever their names
    placed = docs.select(F.struct(*kept).alias("document"), source_key().alias("source"), place(key, "source").alias("place"))
    copies = F.col("passes") + (F.col("place") <= F.col("last_place")).cast("int")
    drawn = placed.join(plan, "source").withColumn("copies", copies).where("copies > 0")
    return drawn.select("document.*", "weight", F.explode(F.sequence(F.lit(1), "copies")).alias("epoch"))
