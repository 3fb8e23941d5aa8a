"""Plain-Python statements of the text jobs, used as brute-force checks in tests."""

from __future__ import annotations

import math
import re
from collections import Counter

URL = re.compile(r"https?://\S*")
NOT_WORD = re.compile(r"[^\w\s]|_")


def clean(text):
    if text is None:
        return None
    t = URL.sub("", text)
    t = NOT_WORD.sub(" ", t)
    return " ".join(t.lower().split())


def words(text):
    return [] if text is None else text.split()


def chunks(text, size=256, overlap=20):
    toks = words(text)
    out = []
    start = 0
    while toks:
        piece = toks[start:start + size]
        out.append(" ".join(piece))
        if start + size >= len(toks):
            break
        start += size - overlap
    return out


def tfidf(docs: dict[int, str], min_df=2):
    tf = {d: Counter(words(clean(t))) for d, t in docs.items()}
    df = Counter(w for c in tf.values() for w in c)
    n = len(docs)
    out = {}
    for d, c in tf.items():
        w = {k: v * (math.log((1 + n) / (1 + df[k])) + 1) for k, v in c.items() if df[k] >= min_df}
        norm = math.sqrt(sum(x * x for x in w.values()))
        for k, x in w.items():
            out[(d, k)] = (c[k], x / norm)
    return out


def keyword_scores(docs: dict[int, str], queries: dict[int, str]):
    out = {}
    for q, qt in queries.items():
        terms = set(qt.lower().split())
        for d, t in docs.items():
            low = t.lower()
            title, _, body = low.partition("\n")
            s = sum((3 if term in title else 0) + (1 if term in body else 0) for term in terms)
            if s >= 2 * len(terms):
                out[(q, d)] = s
    return out


def cosine_top(queries: dict[int, list], corpus: dict[int, list], k: int):
    out = {}
    for q, qv in queries.items():
        qn = math.sqrt(sum(x * x for x in qv))
        scored = []
        for c, cv in corpus.items():
            cn = math.sqrt(sum(x * x for x in cv))
            if qn == 0 or cn == 0:
                continue
            scored.append((-(sum(a * b for a, b in zip(qv, cv)) / (qn * cn)), c))
        scored.sort()
        out[q] = [(c, -s) for s, c in scored[:k]]
    return out


def retrieval(docs: dict[int, str], queries: dict[int, str], k=15):
    """Best ``k`` chunks per question by cosine of word counts, as (doc_id, chunk_no) lists."""
    chunk_counts = {}
    for d, t in docs.items():
        for i, c in enumerate(chunks(t)):
            chunk_counts[(d, i)] = Counter(c.lower().split(" "))
    out = {}
    for q, qt in queries.items():
        qc = Counter(words(qt.lower()))
        qn = math.sqrt(sum(v * v for v in qc.values()))
        scored = []
        for key, cc in chunk_counts.items():
            cn = math.sqrt(sum(v * v for v in cc.values()))
            dot = sum(v * cc.get(w, 0) for w, v in qc.items())
            if qn and cn and dot > 0:
                scored.append((-dot / (qn * cn), key))
        scored.sort()
        if scored:
            out[q] = [key for _, key in scored[:k]]
    return out
