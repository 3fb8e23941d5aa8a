"""All-against-all work on two tables in bounded blocks, shuffled by Spark.

Exact searches (nearest vectors, word-count cosine, substring matching of a term
list) must compare every left row with every right row, yet must never emit all
pairs nor pass either table through the driver.  Each side is hashed into blocks
of a bounded row count; a left row is copied to every right block and a right row
to every left block, so each (left block, right block) cell meets exactly once in
a ``cogroup``.  A pandas function handles one cell in bounded memory and returns
only what the caller keeps (a few best matches per row, or the hits).  Shuffle
volume is ``n_left * right_blocks + n_right * left_blocks`` rows; with a small
left side there is one left block and the right side is not copied at all; the
large side is then cut into at least as many blocks as there are cores.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import ship_package

CellFn = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


def n_blocks(rows: int, block_rows: int) -> int:
    return max(1, -(-rows // block_rows))


def block_cogroup(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_rows: int,
                  right_rows: int, fn: CellFn, schema: str) -> DataFrame:
    """Apply ``fn(left_cell, right_cell)`` to every pair of blocks of at most about
    ``left_rows`` and ``right_rows`` rows; the result is the union of its outputs.

    Blocks are assigned by a hash of each side's key column, so repeated runs
    place rows the same way and a hot key value cannot overfill a block beyond
    its own duplicates.
    """
    ship_package(left.sparkSession)
    n_left, n_right = left.count(), right.count()
    lb, rb = n_blocks(n_left, left_rows), n_blocks(n_right, right_rows)
    # When one side fits a single block, split the other at least as many ways as
    # there are cores: only the small side is copied per extra block.
    cores = left.sparkSession.sparkContext.defaultParallelism
    if lb == 1:
        rb = max(rb, min(cores, max(n_right, 1)))
    elif rb == 1:
        lb = max(lb, min(cores, max(n_left, 1)))
    lcols, rcols = left.columns, right.columns
    l_cells = left.select("*", F.pmod(F.xxhash64(left_key), F.lit(lb)).cast("int").alias("_lb"),
                          F.explode(F.sequence(F.lit(0), F.lit(rb - 1))).alias("_rb"))
    r_cells = right.select("*", F.explode(F.sequence(F.lit(0), F.lit(lb - 1))).alias("_lb"),
                           F.pmod(F.xxhash64(right_key), F.lit(rb)).cast("int").alias("_rb"))

    def cell(l_pdf: pd.DataFrame, r_pdf: pd.DataFrame) -> pd.DataFrame:
        if l_pdf.empty or r_pdf.empty:
            return pd.DataFrame()
        out = fn(l_pdf[lcols].reset_index(drop=True), r_pdf[rcols].reset_index(drop=True))
        # a cell without results returns no columns, so untyped empty columns never reach Arrow
        return out if len(out) else pd.DataFrame()

    return l_cells.groupBy("_lb", "_rb").cogroup(r_cells.groupBy("_lb", "_rb")).applyInPandas(cell, schema)
