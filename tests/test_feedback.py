"""Comments, transcripts and nearest places against plain Python on made-up rows and the sample tables."""

import random

from marketlens.operators import language
from marketlens.plans import delivery, feedback
from marketlens.sources.tables import Tables


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_word_edits_match_the_table_of_distances():
    rng = random.Random(3)
    for _ in range(500):
        a, b = ([rng.choice("abc") for _ in range(rng.randrange(12))] for _ in range(2))
        assert language.word_edits(a, b) == edits(a, b)


def test_word_error_per_language(spark):
    # made-up transcripts for the test
    rows = [("en", "a b c", "a x"), ("en", "", "a"), ("en", None, "left out"), (None, "a\nb", None), ("de", " ", None)]
    clips = spark.createDataFrame(rows, "lang string, reference_text string, recognised_text string")
    got = {r.lang: (r.clips, r["words"], r.errors, r.mean_errors, r.error_rate) for r in feedback.word_error_table(clips).collect()}
    assert got == {"en": (2, 3, 3, 1.5, 1.0), None: (1, 2, 2, 2.0, 1.0), "de": (1, 0, 0, 0.0, None)}


def test_entities_across_blocks_and_labels(spark, monkeypatch):
    # made-up comments and phrases for the test
    comments = spark.createDataFrame([(1, "New\n York City, new yorker; NEW YORK"), (2, None), (3, "\U0001f600 ann Ann2")],
                                     "response_id long, comment string")
    phrases = spark.createDataFrame([(" new  york ", "place"), ("york city", "place"), ("New York", "topic"), ("Ann", "person"),
                                     ("  ", "place"), ("city", "topic")], "phrase string, label string")
    expected = {(1, 0, 9, "place", "New\n York"), (1, 0, 9, "topic", "New\n York"), (1, 10, 14, "topic", "City"),
                (1, 28, 36, "place", "NEW YORK"), (1, 28, 36, "topic", "NEW YORK"), (3, 2, 5, "person", "ann")}
    for rows in (200_000, 1):
        monkeypatch.setattr(language, "GAZETTEER_BLOCK_ROWS", rows)
        found = language.extract_entities(comments, "response_id", "comment", phrases).collect()
        assert {(r.response_id, r.start, r.end, r.label, r.entity) for r in found} == expected and len(found) == len(expected)


def test_redacted_comments(spark):
    # made-up comments and names for the test
    rows = [(1, "Ann Lee of Lee  Town, 5  march 2024, 2024-03-05 and 05/03/2024."), (2, None), (3, "Doctor Ann2, 12024-03-05"), (4, "")]
    comments = spark.createDataFrame(rows, "response_id long, comment string")
    names = spark.createDataFrame([("ann lee", "person"), ("lee", "person"), ("lee town", "place"), ("doctor", "person"),
                                   ("and", "service")], "phrase string, label string")
    got = {r.response_id: (r.redacted, r.markers) for r in feedback.redacted_comments(comments, names).collect()}
    hidden = "[REDACTED]"
    assert got == {1: (f"{hidden} of {hidden}, {hidden}, {hidden} and {hidden}.", 5), 2: (None, 0),
                   3: ("Doctor Ann2, 12024-03-05", 0), 4: ("", 0)}


def test_no_other_place_is_nearer(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    places = [(p.latitude, p.longitude) for p in t.gazetteer.where("label = 'place'").collect()
              if p.latitude is not None and p.longitude is not None]
    stops = {s.stop_id: s for s in delivery.valid_stops(t.delivery_stops).collect()}
    got = delivery.stop_places(spark, sf_tiny).collect()
    assert {r.stop_id for r in got} == set(stops) and len(got) == len(stops)
    for r in got:
        s = stops[r.stop_id]
        assert abs(r.km - min(float(delivery._hav(s.latitude, s.longitude, a, b)) for a, b in places)) < 1e-6
