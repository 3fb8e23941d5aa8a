"""Telling several classes of documents apart by their words and letters."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, OneVsRest
from pyspark.ml.feature import HashingTF, IDF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import job_dir, path_tag
from marketlens.sources.files import kept
from marketlens.sources.tables import Tables

# Places that words and letters are hashed to.
FEATURES = 1 << 15


def tokens(text: str = "text"):
    """Words and single letters of a text in lower case; letters tell scripts without spaces apart."""
    letters = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}]+", " "))
    return F.filter(F.concat(F.split(letters, " "), F.split(letters, "")), lambda t: F.trim(t) != "")


def separators() -> Pipeline:
    """Hashed and weighted token counts, and one linear separator per class; the largest margin wins."""
    margin = LinearSVC(maxIter=30, regParam=1e-3, standardization=False)
    return Pipeline(stages=[HashingTF(inputCol="tokens", outputCol="counts", numFeatures=FEATURES),
                            IDF(inputCol="counts", outputCol="weighted"), Normalizer(inputCol="weighted", outputCol="features"),
                            OneVsRest(classifier=margin, labelCol="label", featuresCol="features", parallelism=4)])


def predict_classes(docs: DataFrame, learn, model_path: str) -> DataFrame:
    """``doc_id``, ``actual`` and ``predicted`` class of every document that is not learnt from.

    ``docs`` has ``doc_id``, ``text`` and ``class``; documents with a class that meet the
    condition ``learn`` train the separators, which are saved and loaded again.  A text
    without letters gets the most frequent class learnt, of equally frequent ones the first
    in the alphabet.  Without any class to learn the result is empty.
    """
    spark = docs.sparkSession
    learnt = F.col("class").isNotNull() & F.coalesce(learn, F.lit(False))
    counts = docs.where(learnt).groupBy("class").count().orderBy(F.desc("count"), "class").collect()  # a row per class
    rest = docs.where(~learnt)
    schema = "doc_id long, actual string, predicted string"
    if not counts:
        return spark.createDataFrame([], schema)
    classes = [row["class"] for row in counts]
    common = F.lit(classes[0])
    if len(classes) == 1:
        return rest.select("doc_id", F.col("class").alias("actual"), common.alias("predicted"))
    names = F.array(*map(F.lit, classes))
    train = kept(docs.where(learnt).select((F.array_position(names, F.col("class")) - 1).cast("double").alias("label"), tokens().alias("tokens"))
                 .where(F.size("tokens") > 0), "document_tokens")
    # the number of classes is given, so that it isn't guessed from the rows
    label = F.col("label").alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": len(classes)}})
    separators().fit(train.select(label, "tokens")).write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(rest.withColumn("tokens", tokens()))
    named = F.element_at(names, F.col("prediction").cast("int") + 1)
    return scored.select("doc_id", F.col("class").alias("actual"), F.when(F.size("tokens") > 0, named).otherwise(common).alias("predicted"))


def predict_document_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of the documents that have none, and of a fifth of the others as a test."""
    name = F.lower(F.trim("lang"))
    docs = Tables(spark, tables_dir).documents.select("doc_id", "text", F.when(name != "", name).alias("class"))
    return predict_classes(docs, F.col("doc_id") % 5 != 0, job_dir(spark, "models", path_tag(tables_dir), "document_classes"))
