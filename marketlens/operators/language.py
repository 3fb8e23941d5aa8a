"""Text operators on whole tables: tokens without stop words and with lemmas,
dictionary phrase profiles, word-count match scores, gazetteer entities,
redaction, sentence chunks that break where the topic shifts, profile ranking
and word error rates.

Token work stays in JVM expressions (``split``, ``filter``, ``transform``,
``aggregate``); joins to word tables are broadcast only after a size check.
Python runs only where no expression exists (sentence encoders, multi-pattern
matching, word-level edit distance), in Arrow batches over rows Spark has
already partitioned.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import text as tx
from marketlens.operators.blocks import block_cogroup

Encoder = Callable[[list[str]], np.ndarray]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ---------------------------------------------------------------- tokens

def tokenize(df: DataFrame, key: str, col: str, stopwords: Sequence[str] = (), keep: Sequence[str] = (),
             lemmas: DataFrame | None = None, out: str = "tokens") -> DataFrame:
    """Lower-case word tokens of ``col`` without ``stopwords`` (except those in ``keep``).

    With ``lemmas`` (columns ``word``, ``lemma``) each token is replaced by its
    lemma; tokens are exploded with their position, joined to the lemma table and
    regrouped per ``key`` in position order, so the lemma table can be any size.
    """
    drop = sorted(set(w.lower() for w in stopwords) - set(w.lower() for w in keep))
    toks = tx.words(F.lower(_c(col)))
    if drop:
        toks = F.filter(toks, lambda w: ~F.array_contains(F.array(*[F.lit(x) for x in drop]), w))
    if lemmas is None:
        return df.withColumn(out, toks)
    lem = lemmas.select(F.lower("word").alias("_w"), F.col("lemma").alias("_lemma")).dropDuplicates(["_w"])
    exploded = df.select(key, F.posexplode(toks).alias("_pos", "_w"))
    mapped = exploded.join(lem, "_w", "left").select(
        key, "_pos", F.coalesce("_lemma", "_w").alias("_t"))
    regrouped = mapped.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_pos", "_t"))).alias("_s"))
    back = regrouped.select(F.col(key).alias("_key"), F.transform("_s", lambda s: s["_t"]).alias(out))
    joined = df.join(back, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
    return joined.withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>")))


# ---------------------------------------------------------------- dictionary profiles

def _grams(words: Column, n: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size(words) - n),
                       lambda i: F.array_join(F.slice(words, i + 1, n), " "))


def keyword_profile(df: DataFrame, key: str, col: str, dictionary: DataFrame) -> DataFrame:
    """Counts of dictionary phrases per row and subject.

    ``dictionary`` has ``phrase`` and ``subject``; phrases are matched as whole
    word n-grams of the cleaned text, up to the longest phrase's word count.
    """
    d = dictionary.select(tx.normalize_term(tx.clean_text("phrase")).alias("phrase"), "subject").dropDuplicates()
    max_n = d.agg(F.max(F.size(tx.words("phrase")))).first()[0] or 0
    words = tx.words(tx.clean_text(_c(col)))
    grams = F.flatten(F.array(*[F.when(F.size(words) >= n, _grams(words, n)).otherwise(F.array().cast("array<string>"))
                                for n in range(1, max_n + 1)])) if max_n else F.array().cast("array<string>")
    hits = df.select(key, F.explode(grams).alias("phrase")).join(d, "phrase")
    return hits.groupBy(key, "subject", "phrase").agg(F.count(F.lit(1)).alias("count"))


def _first_hit(key: str, col: str):
    def run(d: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
        import ahocorasick

        auto = ahocorasick.Automaton()
        for phrase, subject, prio in zip(d["_p"], d["_s"], d["_r"]):
            if phrase:
                auto.add_word(phrase, (prio, subject))
        auto.make_automaton()
        keys, cats, prios = [], [], []
        for k, text in zip(docs[key], docs[col]):
            hits = [v for _, v in auto.iter(text.lower())] if text else []
            if hits:
                prio, subject = min(hits)
                keys.append(k), cats.append(subject), prios.append(prio)
        return pd.DataFrame({"_key": keys, "_cat": cats, "_prio": prios})

    return run


def first_category(df: DataFrame, key: str, col: str, dictionary: DataFrame, default: str = "other",
                   out: str = "category") -> DataFrame:
    """The ``subject`` of the dictionary row with the lowest ``priority`` whose ``phrase``
    occurs (case-insensitively) in the row's text, else ``default``.

    Phrases and rows meet in bounded blocks with a multi-pattern matcher per task,
    so neither side is broadcast or compared pair by pair.
    """
    d = dictionary.select(F.lower("phrase").alias("_p"), F.col("subject").alias("_s"),
                          F.col("priority").cast("long").alias("_r"))
    key_type = dict(df.dtypes)[key]
    hits = block_cogroup(d, df.select(key, col), "_p", key, 200_000, 20_000, _first_hit(key, col),
                         f"_key {key_type}, _cat string, _prio long")
    best = hits.groupBy("_key").agg(F.min_by("_cat", F.struct("_prio", "_cat")).alias(out))
    return df.join(best, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key") \
        .withColumn(out, F.coalesce(F.col(out), F.lit(default)))


# ---------------------------------------------------------------- match scores

def _count_of(arr: Column, w: Column) -> Column:
    return F.size(F.filter(arr, lambda x: x == w))


def count_cosine(a, b) -> Column:
    """Cosine of the word-count vectors of two token arrays (NULL when either is empty)."""
    a, b = _c(a), _c(b)
    dot = F.aggregate(F.array_distinct(a), F.lit(0).cast("long"),
                      lambda acc, w: acc + _count_of(a, w) * _count_of(b, w))

    def norm(x: Column) -> Column:
        return F.sqrt(F.aggregate(F.array_distinct(x), F.lit(0).cast("long"),
                                  lambda acc, w: acc + _count_of(x, w) * _count_of(x, w)))

    return F.try_divide(dot.cast("double"), F.nullif(norm(a) * norm(b), F.lit(0.0)))


def text_match(pairs: DataFrame, left: str, right: str, out: str = "match_pct") -> DataFrame:
    """Match percentage (cosine of word counts of the cleaned texts, times 100, two
    decimals) of each row's ``left`` and ``right`` texts, e.g. a CV and a job advert."""
    return pairs.withColumn(out, F.round(count_cosine(tx.words(tx.clean_text(left)),
                                                      tx.words(tx.clean_text(right))) * 100, 2))


# ---------------------------------------------------------------- entities and redaction

GAZETTEER_BLOCK_ROWS = 200_000
TEXT_BLOCK_ROWS = 20_000


def _fold(text: str) -> str:
    """Lower case, character by character, so that positions stay."""
    return "".join(low if len(low := c.lower()) == 1 else c for c in text)


def _find_phrases(col: str):
    def run(gaz: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
        import ahocorasick

        labels: dict[str, set] = {}
        for phrase, label in zip(gaz["phrase"], gaz["label"]):
            words = (phrase or "").split()
            if words:
                labels.setdefault(_fold(" ".join(words)), set()).add(label)
        auto = ahocorasick.Automaton()
        for phrase, found in labels.items():
            auto.add_word(phrase, (len(phrase), found))
        out = []
        if labels:
            auto.make_automaton()
            for row, text in enumerate(docs[col]):
                # a run of white space counts as one space; ``at`` leads back to the text as written
                at = [i for i, c in enumerate(text) if not c.isspace() or i == 0 or not text[i - 1].isspace()]
                folded = _fold("".join(" " if text[i].isspace() else text[i] for i in at))
                for last, (length, found) in auto.iter(folded):
                    first = last - length + 1
                    if not (first and folded[first - 1].isalnum()) and not folded[last + 1:last + 2].isalnum():
                        start, end = at[first], at[last] + 1
                        out += [(row, text[start:end], label, start, end) for label in found]
        found = pd.DataFrame(out, columns=["row", "entity", "label", "start", "end"])
        found.insert(0, "key", docs.iloc[found.pop("row").astype(int), 0].to_numpy())
        return found

    return run


def phrase_matches(df: DataFrame, key: str, col: str, gazetteer: DataFrame) -> DataFrame:
    """Every match of a gazetteer phrase, ``(key, entity, label, start, end)``, overlapping ones included.

    Case is ignored and any run of white space stands for any other; no letter or digit may
    stand next to a match.  Blank phrases match nothing.  Offsets are 0-based, end exclusive.
    """
    return block_cogroup(gazetteer.select("phrase", "label").distinct(), df.select(key, col).where(F.col(col).isNotNull()),
                         "phrase", key, GAZETTEER_BLOCK_ROWS, TEXT_BLOCK_ROWS, _find_phrases(col),
                         f"key {dict(df.dtypes)[key]}, entity string, label string, start int, `end` int") \
        .withColumnRenamed("key", key).distinct()


def _leftmost(spans: pd.Series) -> pd.Series:
    """Of spans sorted by start, those that begin at or after the end of the one kept before."""
    kept = []
    for row in spans:
        end, starts = 0, []
        for span in row:
            if span["start"] >= end:
                starts.append(span["start"])
                end = span["end"]
        kept.append(starts)
    return pd.Series(kept)


def extract_entities(df: DataFrame, key: str, col: str, gazetteer: DataFrame) -> DataFrame:
    """``(key, entity, label, start, end)`` for gazetteer phrases (places, domain terms), matched as
    ``phrase_matches`` does.  Of overlapping matches the first to start stays, of those the longest;
    a phrase with several labels gives a row for each."""
    from pyspark.sql.functions import pandas_udf

    found = phrase_matches(df, key, col, gazetteer)
    longest = found.groupBy(key, "start").agg(
        F.max("end").alias("end"), F.max_by(F.struct("entity"), "end")["entity"].alias("entity"))
    kept = longest.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_s")) \
        .select(key, F.explode(pandas_udf(_leftmost, "array<int>")("_s")).alias("start"))
    return found.join(longest.join(kept, [key, "start"]).select(key, "start", "end"), [key, "start", "end"], "left_semi")


def redact_text(df: DataFrame, key: str, col: str, spans: DataFrame | None = None,
                patterns: dict[str, str] | None = None, allow: Sequence[str] = (), out: str | None = None) -> DataFrame:
    """Replace entity spans (``key, start, end, label`` as from ``extract_entities``) and
    regular-expression matches by ``[LABEL]``, sparing words in ``allow``.

    Spans are applied right to left on the original text, so earlier offsets stay
    valid; patterns are applied afterwards.
    """
    allowed = {w.lower() for w in allow}
    out = out or f"{col}_redacted"
    res = df.withColumn(out, _c(col))
    if spans is not None:
        s = spans.select(F.col(key).alias("_key"), "start", "end", "label")
        per = s.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("start", "end", "label")), asc=False).alias("_s"))
        res = res.join(per, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")

        def apply(acc: Column, sp: Column) -> Column:
            piece = F.substring(acc, sp["start"] + 1, sp["end"] - sp["start"])
            spared = F.array_contains(F.array(*[F.lit(w) for w in sorted(allowed)] or [F.lit(None).cast("string")]),
                                      F.lower(piece))
            marker = F.concat(F.lit("["), F.upper(sp["label"]), F.lit("]"))
            return F.when(spared, acc).otherwise(F.overlay(acc, marker, sp["start"] + 1, sp["end"] - sp["start"]))

        res = res.withColumn(out, F.aggregate(F.coalesce("_s", F.array().cast(per.schema["_s"].dataType)),
                                              F.col(out), apply)).drop("_s")
    for label, pattern in (patterns or {}).items():
        res = res.withColumn(out, F.regexp_replace(out, pattern, f"[{label.upper()}]"))
    return res


# Common patterns for redaction: ISO and day/month/year dates, e-mail addresses and phone numbers.
REDACTION_PATTERNS = {
    "date": r"\b\d{4}-\d{2}-\d{2}\b|\b\d{1,2}/\d{1,2}/\d{2,4}\b",
    "email": r"[\w.+-]+@[\w-]+\.[\w.]+",
    "phone": r"\+?\d[\d -]{7,}\d",
}


# ---------------------------------------------------------------- sentence chunks

_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


def hashing_encoder(dim: int = 256) -> Encoder:
    """Deterministic bag-of-words vectors (word hash modulo ``dim``), L2-normalised."""
    def encode(texts: list[str]) -> np.ndarray:
        import zlib

        m = np.zeros((len(texts), dim))
        for i, t in enumerate(texts):
            for w in (t or "").lower().split():
                m[i, zlib.crc32(w.encode()) % dim] += 1.0
        n = np.linalg.norm(m, axis=1, keepdims=True)
        return np.divide(m, n, out=np.zeros_like(m), where=n > 0)

    return encode


def _chunk_rows(key: str, col: str, encoder_factory: Callable[[], Encoder], threshold: float, size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_factory()
        for b in batches:
            out = {"key": [], "chunk_no": [], "chunk": [], "sentences": []}
            for k, text in zip(b[key], b[col]):
                sents = [s for s in _SENTENCE_END.split(text.strip())] if text and text.strip() else []
                if not sents:
                    continue
                vecs = encoder(sents)
                chunk, words, no = [sents[0]], len(sents[0].split()), 0
                for i in range(1, len(sents)):
                    a, c = vecs[i - 1], vecs[i]
                    na, nc = np.linalg.norm(a), np.linalg.norm(c)
                    sim = float(a @ c / (na * nc)) if na and nc else 0.0
                    n = len(sents[i].split())
                    if sim < threshold or words + n > size:
                        out["key"].append(k), out["chunk_no"].append(no)
                        out["chunk"].append(" ".join(chunk)), out["sentences"].append(len(chunk))
                        chunk, words, no = [sents[i]], n, no + 1
                    else:
                        chunk.append(sents[i])
                        words += n
                out["key"].append(k), out["chunk_no"].append(no)
                out["chunk"].append(" ".join(chunk)), out["sentences"].append(len(chunk))
            if out["key"]:
                yield pd.DataFrame(out)

    return run


def semantic_chunks(df: DataFrame, key: str, col: str, encoder_factory: Callable[[], Encoder] = hashing_encoder,
                    threshold: float = 0.5, size: int = 512) -> DataFrame:
    """Chunks of consecutive sentences: a new chunk starts where a sentence's vector has
    cosine below ``threshold`` with the previous sentence's, or where adding it would
    pass ``size`` words.  Each document is chunked inside the task that reads it; the
    encoder is built once per task by ``encoder_factory``."""
    from marketlens.session import ship_package

    ship_package(df.sparkSession)
    key_type = dict(df.dtypes)[key]
    return df.select(key, col).mapInPandas(
        _chunk_rows(key, col, encoder_factory, threshold, size),
        f"key {key_type}, chunk_no int, chunk string, sentences int").withColumnRenamed("key", key)


# ---------------------------------------------------------------- profile ranking

def rank_profiles(profiles: DataFrame, briefs: DataFrame, profile_key: str, brief_key: str,
                  profile_cols: Sequence[str], brief_cols: Sequence[str], k: int = 10,
                  encoder_factory: Callable[[], Encoder] = hashing_encoder) -> DataFrame:
    """Best ``k`` profiles per brief by cosine of encoded text, with a match percentage.

    Each side's non-NULL, non-blank fields are joined, cleaned and encoded in Arrow
    batches; the exact blocked neighbour search ranks them.
    """
    from marketlens.operators.neighbours import nearest
    from marketlens.operators.udf import apply_batched_model

    def text_of(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
        parts = [F.nullif(F.trim(F.col(c).cast("string")), F.lit("")) for c in cols]
        return df.select(F.col(key).cast("long").alias("_id"), tx.clean_text(F.concat_ws(" ", *parts)).alias("_text"))

    def encode_batch(pdf: pd.DataFrame, model) -> pd.DataFrame:
        vecs = model(list(pdf["_text"].fillna("")))
        return pd.DataFrame({"_id": pdf["_id"], "_vec": list(vecs)})

    p = apply_batched_model(text_of(profiles, profile_key, profile_cols), encoder_factory, encode_batch,
                            "_id long, _vec array<double>")
    b = apply_batched_model(text_of(briefs, brief_key, brief_cols), encoder_factory, encode_batch,
                            "_id long, _vec array<double>")
    nb = nearest(p, b, k, "cosine")
    return nb.select(F.col("query_id").alias(brief_key), "rank", F.col("neighbour_id").alias(profile_key),
                     F.round(F.col("score") * 100, 2).alias("match_pct"))


# ---------------------------------------------------------------- word error

def word_edits(truth: list[str], pred: list[str]) -> int:
    """Fewest insertions, deletions and substitutions of words; one long integer holds a whole column of the table."""
    if not truth:
        return len(pred)
    places: dict[str, int] = {}
    for i, word in enumerate(truth):
        places[word] = places.get(word, 0) | 1 << i
    mask, last = (1 << len(truth)) - 1, 1 << len(truth) - 1
    up, down, edits = mask, 0, len(truth)
    for word in pred:
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same
        right_up, right_down = down | ~(diagonal | up) & mask, up & diagonal
        edits += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 | 1, right_down << 1
        same |= down
        up, down = (right_down | ~(same | right_up)) & mask, right_up & same & mask
    return edits


def _word_edit_distance(truth: pd.Series, pred: pd.Series) -> pd.Series:
    return pd.Series([word_edits((t or "").split(), (p or "").split()) for t, p in zip(truth, pred)], dtype="int64")


def word_error(df: DataFrame, truth: str, predicted: str) -> DataFrame:
    """Corpus word error: mean word-level edit distance per row, and total edits over
    total reference words (the usual word error rate).  Text is lower-cased and
    split on white space; a NULL text counts as empty."""
    from pyspark.sql.functions import pandas_udf

    from marketlens.session import ship_package

    ship_package(df.sparkSession)
    dist = pandas_udf(_word_edit_distance, "long")
    t = tx.collapse_spaces(F.lower(F.coalesce(_c(truth), F.lit(""))))
    p = tx.collapse_spaces(F.lower(F.coalesce(_c(predicted), F.lit(""))))
    per = df.select(dist(t, p).alias("_d"), F.size(tx.words(t)).alias("_n"))
    return per.agg(F.avg("_d").alias("mean_edits"), F.try_divide(F.sum("_d"), F.sum("_n")).alias("word_error_rate"),
                   F.count(F.lit(1)).alias("rows"))
