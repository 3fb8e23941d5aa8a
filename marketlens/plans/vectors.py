"""Jobs over the table of embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.vector_index import build_index, search_index
from marketlens.session import fresh_dir
from marketlens.sources.tables import Tables


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar other vectors of every vector, found through an index that stays for later searches."""
    vectors = Tables(spark, tables_dir).embeddings.select(F.col("vec_id").alias("_id"), F.col("embedding").alias("_vec"))
    path = fresh_dir(spark, "tables", "vector_index")
    build_index(vectors, path)
    return search_index(spark, path, vectors).select(F.col("query_id").alias("vec_id"), "rank", "neighbour_id", F.col("score").alias("cosine"))
