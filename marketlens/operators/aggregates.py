"""Aggregation operators: grouped aggregates, several exact distinct counts,
conditional aggregates, grouped quantiles, member lists and resampling onto a
complete calendar.

All are single ``groupBy`` plans, so Spark combines partial aggregates on the
map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.quantiles import _names, grouped_quantiles

_AGGS = {
    "sum": F.sum, "mean": F.avg, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count,
    "count_distinct": F.count_distinct, "median": F.median, "stddev": F.stddev, "first": None,
}


def group_aggregate(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, tuple[str, str]],
                    order_by: str | None = None) -> DataFrame:
    """``aggs`` maps an output name to ``(function, column)``.

    Functions: sum, mean, min, max, count, count_distinct, median, stddev and
    ``first``, which takes the value at the smallest ``order_by`` (``min_by``),
    so the result does not depend on row order.
    """
    cols = []
    for out, (fn, col) in aggs.items():
        if fn == "first":
            if order_by is None:
                raise ValueError("'first' needs order_by")
            cols.append(F.min_by(col, order_by).alias(out))
        else:
            cols.append(_AGGS[fn](col).alias(out))
    return df.groupBy(*keys).agg(*cols)


def count_distinct_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Exact distinct count of each of ``cols`` per key, as ``<col>_distinct``."""
    return df.groupBy(*keys).agg(*[F.count_distinct(c).alias(f"{c}_distinct") for c in cols])


def conditional_aggregate(df: DataFrame, keys: Sequence[str],
                          conditions: Mapping[str, tuple[Column, str, str | None]]) -> DataFrame:
    """``conditions`` maps an output name to ``(condition, function, column)``.

    Function ``count`` counts rows meeting the condition; ``count_distinct``,
    ``sum`` and ``mean`` look only at the column's values on those rows.
    """
    cols = []
    for out, (cond, fn, col) in conditions.items():
        if fn == "count":
            cols.append(F.count_if(cond).alias(out))
        else:
            cols.append(_AGGS[fn](F.when(cond, F.col(col))).alias(out))
    return df.groupBy(*keys).agg(*cols)


def group_quantiles(df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0),
                    exact: bool = True, names: Sequence[str] | None = None) -> DataFrame:
    """Quantiles per group (columns ``q0``, ``q25``, ...) with linear interpolation when
    ``exact``, else by ``percentile_approx``."""
    if exact:
        return grouped_quantiles(df, list(keys), col, list(probs), names)
    names = _names(probs, names)
    q = F.percentile_approx(col, list(probs), 10000)
    return df.groupBy(*keys).agg(q.alias("_q")).select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def collect_ids(df: DataFrame, keys: Sequence[str], col: str, sep: str = ", ") -> DataFrame:
    """Count of members and the sorted, joined list of distinct members per key."""
    return df.groupBy(*keys).agg(
        F.count(col).alias("members"),
        F.array_join(F.sort_array(F.collect_set(F.col(col).cast("string"))), sep).alias(f"{col}_list"))


def resample(df: DataFrame, keys: Sequence[str], ts: str, grain: str, aggs: Mapping[str, Column],
             fill: Mapping[str, object] | None = None) -> DataFrame:
    """Aggregate per key and ``day``/``week``/``month`` period, empty periods included.

    Each key's spine runs from its first to its last period with data
    (``sequence`` exploded per key, so no global calendar is broadcast); periods
    without rows read ``fill`` (NULL by default; counts usually want 0).  A NULL
    key is a key of its own.
    """
    unit = {"day": "DAY", "week": "WEEK", "month": "MONTH"}[grain]
    step = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH"}[grain]
    period = F.to_date(F.date_trunc(unit, F.col(ts)))
    per = df.withColumn("period", period).where(F.col("period").isNotNull()) \
        .groupBy(*keys, "period").agg(*[c.alias(n) for n, c in aggs.items()])
    bounds = per.groupBy(*keys).agg(F.min("period").alias("_lo"), F.max("period").alias("_hi"))
    spine = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr(step))).alias("period"))
    vals = per.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("period").alias("_p"), *aggs)
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)] + [F.col("period") == F.col("_p")]
    out = spine.join(vals, cond, "left").select(*keys, "period", *aggs)
    return out.fillna(dict(fill)) if fill else out
