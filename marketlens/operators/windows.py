"""Window operators per entity: event numbers, ranks with ties, gaps since the
previous row, first values, running totals and group statistics on every row.

Every window is partitioned by the entity key, so each runs inside one shuffle
on that key.  Order keys should break ties wherever the result must not depend
on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list:
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def number_events(df: DataFrame, key, order_by, out: str = "event_number") -> DataFrame:
    """1-based sequence number per entity."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*_cols(key)).orderBy(*_cols(order_by))))


def rank_events(df: DataFrame, key, order_by, out: str = "event_rank", dense: bool = False) -> DataFrame:
    """Rank per entity; ties share a rank, with gaps after them unless ``dense``."""
    w = Window.partitionBy(*_cols(key)).orderBy(*_cols(order_by))
    return df.withColumn(out, (F.dense_rank() if dense else F.rank()).over(w))


def gap_since_previous(df: DataFrame, key, day: str, out: str = "days_since_previous") -> DataFrame:
    """Days since the entity's previous row (by ``day``); NULL on its first row."""
    w = Window.partitionBy(*_cols(key)).orderBy(day)
    return df.withColumn(out, F.datediff(F.to_date(day), F.lag(F.to_date(day)).over(w)))


def first_in_group(df: DataFrame, key, order_by, col: str, out: str | None = None) -> DataFrame:
    """The value of ``col`` on the entity's first row, copied to every row.

    It is a ``min_by`` aggregate joined back on the key rather than an ordered
    window, so rows of a large entity are never sorted just to read one value.
    """
    k = _cols(key)
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in _cols(order_by)])
    first = df.groupBy(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(k)]).agg(
        F.min_by(col, order).alias(out or f"first_{col}"))
    return _join_back(df, first, k)


def _join_back(df: DataFrame, per_key: DataFrame, k: list) -> DataFrame:
    """Left join of per-key values (keys named ``_k0``, ``_k1``, ...) back to every row; NULL keys match."""
    cond = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(k)]
    return df.join(per_key, cond, "left").drop(*[f"_k{i}" for i in range(len(k))])


def running_total(df: DataFrame, key, order_by: str, col: str, frame: str = "range",
                  out: str | None = None) -> DataFrame:
    """Cumulative sum per entity.

    ``frame='range'`` (the SQL default) gives tied order values the same total;
    ``frame='rows'`` adds rows one at a time, as a pandas ``cumsum`` does.
    """
    w = Window.partitionBy(*_cols(key)).orderBy(order_by)
    w = (w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if frame == "range"
         else w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out or f"running_{col}", F.sum(col).over(w))


def partition_stats(df: DataFrame, key, cols: Sequence[str], distinct: Sequence[str] = ()) -> DataFrame:
    """Group mean and total of ``cols`` and distinct counts of ``distinct`` on every row.

    Spark has no distinct count over a window, so distinct counts are a grouped
    aggregate joined back on the key (NULL keys included).
    """
    k = _cols(key)
    w = Window.partitionBy(*k)
    out = df.select("*", *[F.avg(c).over(w).alias(f"group_mean_{c}") for c in cols],
                    *[F.sum(c).over(w).alias(f"group_total_{c}") for c in cols])
    if distinct:
        d = df.groupBy(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(k)]).agg(
            *[F.count_distinct(c).alias(f"group_distinct_{c}") for c in distinct])
        out = _join_back(out, d, k)
    return out
