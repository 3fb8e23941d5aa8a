"""The Python surface: custom values per row, custom tables per group and a
caller's model applied in batches.

All three move data as Arrow batches.  A scalar function sees a pandas Series
per batch; a group function sees one group (groups are shuffled by key, so a
group must fit one task); a batched model is loaded once per task and may emit
any number of rows per input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def apply_scalar(df: DataFrame, fn: Callable[..., pd.Series], cols: Sequence[str], dtype: str,
                 out: str) -> DataFrame:
    """``out`` = ``fn(*series)`` over Arrow batches of ``cols``; ``fn`` returns a Series of ``dtype``."""
    udf = pandas_udf(fn, dtype)
    return df.withColumn(out, udf(*[F.col(c) for c in cols]))


def apply_per_group(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: str) -> DataFrame:
    """``fn(group) -> table`` for each key group; ``schema`` must hold the key columns and
    a string column ``error``.  A group whose function fails yields one row with its
    keys and the error text, and the other groups go on."""
    names = [f.split()[0].strip("`") for f in schema.split(",")]

    def safe(pdf: pd.DataFrame) -> pd.DataFrame:
        try:
            res = fn(pdf)
            res = res.assign(error=None) if "error" not in res.columns else res
        except Exception as exc:  # report the failing group as a row; the rest of the job continues
            res = pd.DataFrame([{**{k: pdf[k].iloc[0] for k in keys}, "error": f"{type(exc).__name__}: {exc}"}])
        for n in names:
            if n not in res.columns:
                res[n] = None
        return res[names]

    return df.groupBy(*keys).applyInPandas(safe, schema)


def group_aggregate_udf(fn: Callable[[pd.Series], float], dtype: str = "double") -> Callable[..., Column]:
    """A grouped-aggregate pandas function usable in ``groupBy().agg(...)``: ``fn`` maps
    the group's values (a Series) to one value."""
    def reduce(values: pd.Series) -> float:
        return fn(values)

    return pandas_udf(reduce, dtype)


def apply_batched_model(df: DataFrame, loader: Callable[[], object],
                        fn: Callable[[pd.DataFrame, object], pd.DataFrame], schema: str,
                        batch_size: int = 32) -> DataFrame:
    """``fn(batch, model)`` over batches of ``batch_size`` rows; ``loader()`` runs once per
    task (an encoder, a tagger), not once per row or batch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = loader()
        for b in batches:
            for start in range(0, len(b), batch_size):
                yield fn(b.iloc[start:start + batch_size].reset_index(drop=True), model)

    from marketlens.session import ship_package

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)
