"""Relational building blocks: de-duplication, latest row per key, top-k per group,
banding, first-match rules and order-dependent prefix sums that stay distributed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def one_row_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column] = ()) -> DataFrame:
    """Keep exactly one row per key, deterministically.

    Among rows sharing the key, the row with the greatest ``prefer`` tuple wins,
    then the greatest whole row, so identical double loads collapse to one and
    differing versions resolve the same way on every run.  It is an aggregate (``max``
    of a struct), so duplicates are combined before the shuffle.  The struct holds every
    column of ``df``: select the needed ones first, or the scan reads them all.
    """
    cols = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(prefer)],
                      *[F.col(c) for c in cols])
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in cols]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Row with the greatest ``order`` tuple per key (a ``max_by`` aggregate, not a window sort)."""
    cols = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in cols]).select(*df.columns)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must break all ties).

    Spark plans ``row_number() <= k`` as a group limit that keeps only the top
    ``k`` per group inside each input partition before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def band(col, edges: Sequence[float], labels: Sequence[str], closed: str = "right",
         low_open: bool = True) -> Column:
    """Label values by consecutive edges.

    ``closed='right'`` gives bands ``(e0, e1], (e1, e2], ...``; ``'left'`` gives
    ``[e0, e1), ...``.  One more label than inner edges covers values above the last
    edge.  Values outside all bands and NULLs get NULL.
    """
    c = _c(col)
    expr = None
    for i, label in enumerate(labels):
        lo = edges[i] if i < len(edges) else None
        hi = edges[i + 1] if i + 1 < len(edges) else None
        if closed == "right":
            cond = (c > lo) if lo is not None else F.lit(True)
            if hi is not None:
                cond = cond & (c <= hi)
        else:
            cond = (c >= lo) if lo is not None else F.lit(True)
            if hi is not None:
                cond = cond & (c < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def first_match(rules: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """Label of the first rule whose condition holds, else ``default``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def _with_value_buckets(df: DataFrame, value: str, group: Sequence[str], n_buckets: int,
                        descending: bool) -> DataFrame:
    """Add ``_bucket`` so that bucket order follows value order within each group.

    Boundaries are ``n_buckets - 1`` approximate quantiles per group, joined back as
    a table with one row per group, so the plan stays lazy.  Without groups that is a single
    row, which is sent to every task.  Equal values always share a bucket.
    """
    n_buckets = max(1, n_buckets)
    keys = list(group) or ["_g"]
    if not group:
        df = df.withColumn("_g", F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)] or [0.5]
    bounds = df.groupBy(*keys).agg(
        F.percentile_approx(F.col(value).cast("double"), probs, 10000).alias("_bounds"))
    v = F.col(value).cast("double")
    if descending:
        bucket = F.size(F.filter("_bounds", lambda b: b >= v))
    else:
        bucket = F.size(F.filter("_bounds", lambda b: b < v))
    out = df.join(bounds if group else F.broadcast(bounds), keys).withColumn("_bucket", bucket).drop("_bounds")
    return out if group else out.drop("_g")


def cumulative_by_value(df: DataFrame, value: str, weight: str, descending: bool = True,
                        group: Sequence[str] = (), n_buckets: int | None = None,
                        per_value: bool = False) -> DataFrame:
    """Add ``cumulative``: the sum of ``weight`` over all rows (of the same group) whose
    ``value`` comes before or ties with this row's value in the given direction.

    A single global running sum would pull every row into one task.  Instead the
    rows are reduced to one per distinct value, split into value-range buckets,
    bucket totals give each bucket's offset, and the running sum is taken inside
    each bucket in parallel.  With ``per_value`` the result has one row per
    (group, value) with its total weight ``_w``; otherwise it is joined back to ``df``.
    """
    spark = df.sparkSession
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    pv = df.groupBy(*group, value).agg(F.sum(weight).alias("_w"))
    pv = _with_value_buckets(pv, value, group, n_buckets, descending)
    totals = pv.groupBy(*group, "_bucket").agg(F.sum("_w").alias("_bw"))
    before = Window.partitionBy(*(group or [F.lit(0)])).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_bucket", F.coalesce(F.sum("_bw").over(before), F.lit(0)).alias("_offset"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    cum = (pv.join(offsets, [*group, "_bucket"])
           .select(*group, value, "_w", (F.col("_offset") + F.sum("_w").over(w)).alias("cumulative")))
    if per_value:
        return cum
    return df.join(cum.drop("_w"), [*group, value])


def global_position(df: DataFrame, value: str, tie_breakers: Sequence[Column], descending: bool = True,
                    n_buckets: int | None = None, position_col: str = "position") -> DataFrame:
    """1-based position of each row in the order (value, then ``tie_breakers``).

    Same bucketing as :func:`cumulative_by_value`: bucket counts give offsets and
    ``row_number`` runs inside each value-range bucket, so no task sees all rows.
    """
    spark = df.sparkSession
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed = _with_value_buckets(df, value, [], n_buckets, descending)
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(F.lit(0)).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy("_bucket").orderBy(order, *tie_breakers)
    return (bucketed.join(offsets, "_bucket")
            .withColumn(position_col, (F.col("_offset") + F.row_number().over(w)).cast("long"))
            .drop("_bucket", "_offset"))
