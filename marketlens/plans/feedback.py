"""Customer feedback and subscriptions: promoter scores, names found or hidden in comments,
recognised speech against its transcript, subscription segments, chunks of long texts by subject."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marketlens.operators import language
from marketlens.plans import customers, stats
from marketlens.session import ship_package
from marketlens.sources.tables import Tables

MARKER = "[REDACTED]"
# Dates like 2024-03-05, 05/03/2024 and 5 March 2024, at every place where one starts.
DATES = re.compile(
    r"(?<![^\W_])(?=([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{1,2}\s+(?:January|February|March|April|May"
    r"|June|July|August|September|October|November|December)\s+[0-9]{4})(?![^\W_]))", re.IGNORECASE)
# Phrases with one of these words name a role, not a person.
ROLES = r"(?i)(?<![\p{L}\p{N}])(parent|mother|father|guardian|patient|doctor|nurse)(?![\p{L}\p{N}])"


def nps_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detractors, neutrals and promoters per month with the net promoter score."""
    per = stats.nps_breakdown(Tables(spark, tables_dir).survey_responses, "score", "answered_at")
    return per.select("month", "responses", "detractors", F.col("passives").alias("neutrals"), "promoters", "nps")


def subscription_segments(spark: SparkSession, tables_dir: str, until: str = "2025-01-01") -> DataFrame:
    """Subscriptions scored by quartiles of length and billing; open ones are counted up to ``until``."""
    subs = Tables(spark, tables_dir).subscriptions.select(
        "subscription_id", F.datediff(F.coalesce("ended_on", F.lit(until).cast("date")), "started_on").alias("length_days"),
        "total_billed")
    scored = customers.subscription_segments(subs, "length_days", "total_billed", "subscription_id")
    long_, high = F.col("length_score") >= 3, F.col("billing_score") >= 3
    return scored.withColumn("segment", F.when(long_ & high, "top").when(long_, "top_less_billed")
                             .when(high, "needs_attention").otherwise("underperforming"))


def word_error_table(clips: DataFrame) -> DataFrame:
    """Word errors per language; clips without a reference are left out, nothing recognised means no words."""
    ship_package(clips.sparkSession)

    @pandas_udf("words long, errors long")
    def compared(reference: pd.Series, recognised: pd.Series) -> pd.DataFrame:
        pairs = [(r.split(), (p or "").split()) for r, p in zip(reference, recognised)]
        return pd.DataFrame([(len(r), language.word_edits(r, p)) for r, p in pairs], columns=["words", "errors"])

    per = clips.where(F.col("reference_text").isNotNull()).select("lang", compared("reference_text", "recognised_text").alias("c"))
    sums = per.groupBy("lang").agg(F.count(F.lit(1)).alias("clips"), F.sum("c.words").alias("words"), F.sum("c.errors").alias("errors"))
    return sums.select("*", (F.col("errors") / F.col("clips")).alias("mean_errors"),
                       F.try_divide("errors", "words").alias("error_rate"))


def word_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_error_table(Tables(spark, tables_dir).transcripts)


def extract_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People, places and topics of the gazetteer named in survey comments, with their positions."""
    t = Tables(spark, tables_dir)
    found = language.extract_entities(t.survey_responses, "response_id", "comment", t.gazetteer)
    return found.select("response_id", F.col("start").alias("start_at"), F.col("end").alias("end_at"), "label", "entity")


def topic_table(responses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Comments per month and topic with their scores; a comment counts once for each topic it names."""
    topics = gazetteer.where(~F.col("label").isin("person", "place"))
    named = language.phrase_matches(responses, "response_id", "comment", topics).select("response_id", F.col("label").alias("topic")).distinct()
    score = F.col("score")
    return (named.join(responses.select("response_id", "answered_at", "score"), "response_id")
            .groupBy(F.date_format("answered_at", "yyyy-MM").alias("month"), "topic")
            .agg(F.count(F.lit(1)).alias("comments"), F.count_if(score <= 6).alias("detractors"), F.count_if(score >= 9).alias("promoters"),
                 F.avg("score").alias("mean_score")))


def feedback_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What customers write about each month, with the scores they gave."""
    t = Tables(spark, tables_dir)
    return topic_table(t.survey_responses, t.gazetteer)


def hide(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Texts with a marker in place of the given spans and of dates; spans that overlap share one."""
    out = []
    for text, given in zip(texts, spans):
        if text is None:
            out.append((None, 0))
            continue
        merged: list[list[int]] = []
        for start, end in sorted([(s["start"], s["end"]) for s in (given if given is not None else [])]
                                 + [m.span(1) for m in DATES.finditer(text)]):
            if merged and start < merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        pieces, done = [], 0
        for start, end in merged:
            pieces += [text[done:start], MARKER]
            done = end
        out.append(("".join(pieces) + text[done:], len(merged)))
    return pd.DataFrame(out, columns=["redacted", "markers"])


def redacted_comments(responses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Comments without names of people and places or dates; phrases that name a role are spared."""
    ship_package(responses.sparkSession)
    names = gazetteer.where(F.col("label").isin("person", "place") & ~F.col("phrase").rlike(ROLES))
    spans = language.phrase_matches(responses, "response_id", "comment", names).groupBy("response_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))
    return responses.join(spans, "response_id", "left").select("response_id", pandas_udf(hide, "redacted string, markers int")("comment", "spans").alias("h")) \
        .select("response_id", "h.redacted", "h.markers")


def redact_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return redacted_comments(t.survey_responses, t.gazetteer)


def semantic_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in chunks of consecutive sentences that share their words."""
    return language.semantic_chunks(Tables(spark, tables_dir).documents, "doc_id", "text", threshold=0.1)
