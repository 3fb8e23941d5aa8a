"""Block pairing: every left row meets every right row exactly once, in bounded cells."""

import pandas as pd

from marketlens.operators.blocks import block_cogroup


def _cells(spark, n_left, n_right, left_rows, right_rows):
    left = spark.range(n_left).withColumnRenamed("id", "a")
    right = spark.range(n_right).withColumnRenamed("id", "b")

    def cell(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"left_rows": [len(lp)], "right_rows": [len(rp)], "pairs": [len(lp) * len(rp)]})

    return block_cogroup(left, right, "a", "b", left_rows, right_rows, cell,
                         "left_rows long, right_rows long, pairs long").collect()


def test_every_pair_meets_once(spark):
    rows = _cells(spark, 37, 101, 10, 25)
    assert sum(r.pairs for r in rows) == 37 * 101
    assert max(r.left_rows for r in rows) < 2 * 10 and max(r.right_rows for r in rows) < 2 * 25


def test_small_side_spreads_the_large_side_over_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = _cells(spark, 5, 400, 100, 10_000)      # both sides fit one block
    assert len(rows) == cores and sum(r.right_rows for r in rows) == 400
    assert all(r.left_rows == 5 for r in rows)
