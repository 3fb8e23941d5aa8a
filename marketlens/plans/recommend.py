"""Recommendations from a low-rank picture of who bought what."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.blocks import block_cogroup
from marketlens.operators.factorisation import multiply, truncated_svd
from marketlens.operators.relational import top_k_per_group
from marketlens.plans.orders import sales_lines
from marketlens.sources.files import kept

FACTORS, RECOMMENDED = 10, 10
# Customers and products that meet in one task, and customers scored at a time.
CUSTOMER_ROWS, PRODUCT_ROWS, STEP = 20_000, 50_000, 512


def _best_new(customers: pd.DataFrame, products: pd.DataFrame) -> pd.DataFrame:
    """The highest-scoring products of the block that each customer has not bought."""
    products = products.sort_values("id")
    ids, factors = products["id"].to_numpy(), np.stack(products["vector"].to_numpy())
    k, found = min(RECOMMENDED, len(ids)), []
    for start in range(0, len(customers), STEP):
        part = customers.iloc[start:start + STEP]
        scores = np.stack(part["vector"].to_numpy()) @ factors.T
        bought = np.concatenate(part["bought"].to_numpy())
        place = np.minimum(np.searchsorted(ids, bought), len(ids) - 1)
        row = np.repeat(np.arange(len(part)), part["bought"].str.len())
        here = ids[place] == bought
        scores[row[here], place[here]] = -np.inf
        best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        score = np.take_along_axis(scores, best, axis=1).reshape(-1)
        rows = pd.DataFrame({"customer_id": np.repeat(part["id"].to_numpy(), k), "product_line_id": ids[best].reshape(-1), "score": score})
        found.append(rows[np.isfinite(score)])
    return pd.concat(found)


def recommendations(lines: DataFrame) -> DataFrame:
    """Ten products for every customer that they have not bought, by the low-rank matrix of units bought.

    The matrix has a row per product and a column per customer.  The product factors stay
    as a table; a customer's score for a product is the product of their factors.
    """
    units = kept(lines.where("customer_id is not null and product_line_id is not null")
                 .groupBy(F.col("product_line_id").alias("row"), F.col("customer_id").alias("column"))
                 .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("value")), "units_bought")
    products = kept(truncated_svd(units, FACTORS)[0], "product_factors")
    bought = units.groupBy(F.col("column").alias("id")).agg(F.collect_list("row").alias("bought"))
    customers = kept(multiply(units, products, "row", "column", FACTORS).join(bought, "id"), "customer_factors")
    found = block_cogroup(customers, products, "id", "id", CUSTOMER_ROWS, PRODUCT_ROWS, _best_new,
                          "customer_id long, product_line_id long, score double")
    return top_k_per_group(found, ["customer_id"], [F.desc("score"), F.asc("product_line_id")], RECOMMENDED).select(
        "customer_id", "rank", "product_line_id", "score")


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendations(sales_lines(spark, tables_dir, "product_line_id", "quantity"))
