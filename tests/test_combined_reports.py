"""Reports that combine models or texts, against their parts and plain loops."""

import re

import numpy as np
import pytest

from marketlens.plans import feedback
from marketlens.sources.tables import Tables


def test_feedback_topics(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    phrases = {(" ".join(r.phrase.split()), r.label) for r in t.gazetteer.collect() if r.label not in ("person", "place") and r.phrase.strip()}
    patterns = [(re.compile(r"(?<![^\W_])" + r"\s+".join(map(re.escape, phrase.split())) + r"(?![^\W_])", re.I), label) for phrase, label in phrases]
    groups = {}
    for r in t.survey_responses.where("comment is not null").collect():
        for topic in {label for pattern, label in patterns if pattern.search(r.comment)}:
            groups.setdefault((r.answered_at.strftime("%Y-%m"), topic), []).append(r.score)
    got = {(r.month, r.topic): (r.comments, r.detractors, r.promoters, r.mean_score) for r in feedback.feedback_topics(spark, sf_tiny).collect()}
    assert set(got) == set(groups) and got
    for key, scores in groups.items():
        known = [s for s in scores if s is not None]
        assert got[key] == (len(scores), sum(s <= 6 for s in known), sum(s >= 9 for s in known), pytest.approx(np.mean(known)) if known else None)
