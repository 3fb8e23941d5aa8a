"""Scoring texts with a bigram model that is walked as a weighted automaton.

Every word is a state, and so is the start of a text.  From state h an arc reads word w
with log10 of ``(c(hw) + k p(w)) / (c(h) + k)``, where c are counts of the training texts
and ``p(w) = (c(w) + 0.5) / (N + 0.5 (V + 1))``.  Words never seen after h are reached by
the failure arc, which costs log10 of ``k / (c(h) + k)`` and leads to the state without
history, whose arcs read w with log10 p(w).  One walk from left to right carries the state
and adds up the weights; all continuations of a state sum to one.

The model grows with the corpus and is never held in one place.  Documents are dealt into
blocks.  A block sends the hashes of its words and word pairs, with its training counts, to
the shard that owns each range of hashes; the shard adds up the counts and sends the totals
back to the blocks that asked.  So each block walks just the part of the automaton that its
own texts can reach.

Words are runs of characters other than tab to carriage return and space, with A-Z in lower
case; every text ends with one end token.  A null text counts as empty.  Without training
texts all counts are zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.tables import stored

# Weight of the words' own frequencies against what was seen after the same word.
PRIOR = 500.0
BLOCK_DOCUMENTS = 2000
# White space stands for the start and the end of a text, as no word holds any.
START, END = b"\t", b"\n"


def pack(numbers: np.ndarray) -> bytes:
    """Integers as planes of their bytes: planes of small numbers are all zero and compress away."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").ravel()


class Block:
    """The texts of a block as word numbers, and the hashes of their words and word pairs."""

    def __init__(self, texts: list[str | None], train: np.ndarray):
        number = {START: 0, END: 1}
        sequences = []
        for text in texts:
            words = (text or "").encode().lower().split()
            sequences.append([number.setdefault(word, len(number)) for word in words] + [1])
        self.sequences = sequences
        self.lengths = np.array([len(s) for s in sequences], dtype=np.int64)
        words = np.concatenate([np.array(s, dtype=np.int64) for s in sequences])
        first = np.cumsum(self.lengths) - self.lengths
        previous = np.concatenate([[0], words[:-1]])
        previous[first] = 0
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, number), dtype=np.uint64, count=len(number))
        trained = np.repeat(train, self.lengths)
        self.pairs, place = np.unique(previous * len(number) + words, return_inverse=True)
        pair_counts = np.bincount(place[trained], minlength=len(self.pairs))
        word_counts = np.bincount(words[trained], minlength=len(number))
        word_counts[0] = train.sum()
        self.before, self.after = np.divmod(self.pairs, len(number))
        # The last bit tells pairs from words.
        mixed = (hashes[self.before] * np.uint64(0x9E3779B97F4A7C15) + hashes[self.after]) * np.uint64(0xD6E8FEB86659FD93)
        keys = np.concatenate([hashes & ~np.uint64(1), mixed ^ mixed >> np.uint64(32) | np.uint64(1)])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.counts = np.concatenate([word_counts, pair_counts])[self.order]
        self.words = len(number)

    def score(self, totals: np.ndarray, tokens: int, distinct: int, prior: float) -> dict[str, list | np.ndarray]:
        counts = np.empty(len(totals))
        counts[self.order] = totals
        seen, pair_seen = counts[:self.words], counts[self.words:]
        share = (seen + 0.5) / (tokens + 0.5 * (distinct + 1))
        known = pair_seen > 0
        before, after = self.before[known], self.after[known]
        weights = np.log10((pair_seen[known] + prior * share[after]) / (seen[before] + prior))
        arcs = dict(zip(self.pairs[known].tolist(), weights.tolist()))
        read, fail, width = np.log10(share).tolist(), np.log10(prior / (seen + prior)).tolist(), self.words
        scores = []
        for sequence in self.sequences:
            state, total = 0, 0.0
            for word in sequence:
                weight = arcs.get(state * width + word)
                total += fail[state] + read[word] if weight is None else weight
                state = word
            scores.append(total)
        base = np.log10(share)
        return {"n_tokens": self.lengths, "n_known": [int((seen[s] > 0).sum()) for s in self.sequences],
                "base_score": [float(base[s].sum()) for s in self.sequences], "score": scores}


def ask_counts(block: pa.Table, shards: int) -> pa.Table:
    """The keys of a block in ascending order with its training counts, cut by shard."""
    texts = Block(block["text"].to_pylist(), ~block["held_out"].to_numpy())
    shard = ((texts.keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(shard)) + 1
    number = block["block"][0].as_py()
    rows = [{"shard": int(s[0]), "block": number, "keys": pack(np.diff(k, prepend=np.uint64(0))), "counts": pack(c)}
            for s, k, c in zip(*(np.split(x, cuts) for x in (shard, texts.keys, texts.counts)))]
    return pa.Table.from_pylist(rows, ASKED)


def add_counts(shard: pa.Table) -> pa.Table:
    """Total counts in the order in which each block asked, and one row with the shard's own sums."""
    keys = [np.cumsum(unpack(k), dtype=np.uint64) for k in shard["keys"].to_pylist()]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(distinct), dtype=np.int64)
    np.add.at(totals, place, np.concatenate([unpack(c) for c in shard["counts"].to_pylist()]).astype(np.int64))
    start = np.uint64(xxhash.xxh64_intdigest(START)) & ~np.uint64(1)
    words = totals[(distinct & np.uint64(1) == 0) & (distinct != start)]
    number = shard["shard"][0].as_py()
    answers = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
    rows = [{"shard": number, "block": b, "totals": pack(t)} for b, t in zip(shard["block"].to_pylist(), answers)]
    rows.append({"shard": number, "tokens": int(words.sum()), "words": int((words > 0).sum())})
    return pa.Table.from_pylist(rows, ANSWERED)


ASKED = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
ANSWERED = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("totals", pa.binary()), ("tokens", pa.int64()),
                      ("words", pa.int64())])
SCORED = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_texts(docs: DataFrame, held_out: str | None = None, prior: float = PRIOR) -> DataFrame:
    """Log10 probability of every text by the model and by word frequencies alone.

    ``held_out`` is an SQL condition on ``docs``; rows that fulfil it are scored but not learnt from.
    """
    blocks = -(-docs.count() // BLOCK_DOCUMENTS) or 1
    rows = docs.select("doc_id", "text", F.coalesce(F.expr(held_out or "false"), F.lit(False)).alias("held_out"),
                       F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    asked = rows.groupBy("block").applyInArrow(lambda t: ask_counts(t, blocks), "shard long, block long, keys binary, counts binary")
    answered = stored(asked.groupBy("shard").applyInArrow(
        add_counts, "shard long, block long, totals binary, tokens long, words long"), "word_counts")
    tokens, words = answered.agg(F.sum("tokens"), F.sum("words")).first()
    tokens, words = tokens or 0, words or 0

    def walk(texts: pa.Table, totals: pa.Table) -> pa.Table:
        answers = sorted(zip(totals["shard"].to_pylist(), totals["totals"].to_pylist()))
        block = Block(texts["text"].to_pylist(), ~texts["held_out"].to_numpy())
        scores = block.score(np.concatenate([unpack(t) for _, t in answers]).astype(float), tokens, words, prior)
        return pa.table({"doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": scores["n_tokens"],
                         "n_known": scores["n_known"], "train_tokens": np.full(len(texts), tokens, dtype=np.int64),
                         "base_score": scores["base_score"], "score": scores["score"]})

    asked_for = answered.where("block is not null").select("shard", "block", "totals")
    return rows.groupBy("block").cogroup(asked_for.groupBy("block")).applyInArrow(walk, SCORED)

