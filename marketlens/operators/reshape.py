"""General table operators: multi-value splits, weighted expansion, pivots, value
counts, contingency tables, complete periods, gap filling, remainders, date and
quantity parsing, n-grams, tagged-text splitting and regression summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_multivalue(df: DataFrame, col: str, sep: str = ",", out: str | None = None) -> DataFrame:
    """One row per trimmed, non-empty value of a delimited string column."""
    out = out or col
    vals = F.filter(F.transform(F.split(F.col(col), sep), lambda v: F.trim(v)), lambda v: v != "")
    return df.withColumn(out, F.explode(vals))


def filter_contains(df: DataFrame, cols: Sequence[str], needle: str) -> DataFrame:
    """Rows where any of ``cols`` contains ``needle`` ignoring case; NULL never matches."""
    n = needle.lower()
    cond = None
    for c in cols:
        hit = F.coalesce(F.lower(F.col(c)).contains(n), F.lit(False))
        cond = hit if cond is None else cond | hit
    return df.where(cond)


def expand_by_weight(df: DataFrame, weight: str) -> DataFrame:
    """Repeat each row ``weight`` times (integer survey weights; NULL or < 1 drops the row)."""
    return df.withColumn("_rep", F.explode(F.sequence(F.lit(1), F.col(weight).cast("int")))) \
        .where(F.col(weight) >= 1).drop("_rep")


def pivot_wide(df: DataFrame, index: Sequence[str], col: str, values: Sequence, agg: Column,
               fill=None) -> DataFrame:
    """Long to wide with the pivot values given up front (no extra job to discover them)."""
    out = df.groupBy(*index).pivot(col, list(values)).agg(agg)
    return out.fillna(fill) if fill is not None else out


def unpivot_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], variable: str = "variable",
                 value: str = "value") -> DataFrame:
    return df.unpivot(list(ids), list(cols), variable, value)


def frequency_table(df: DataFrame, col: str) -> DataFrame:
    """Value counts with their share of all rows.

    The total is a scalar subquery (a partial count per partition), so the share
    needs no single-partition window however many distinct values there are.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("count") / total)


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Contingency counts with the share of each cell in its row."""
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("row_share", F.col("count") / F.sum("count").over(Window.partitionBy(row)))


def complete_periods(df: DataFrame, day: str, key: Sequence[str] = ()) -> DataFrame:
    """Months (per key) in which every calendar day appears at least once."""
    d = df.select(*key, F.to_date(F.col(day)).alias("_d")).where(F.col("_d").isNotNull())
    per = d.groupBy(*key, F.trunc("_d", "month").alias("month")).agg(
        F.count_distinct("_d").alias("days_seen"), F.dayofmonth(F.last_day(F.first("_d"))).alias("days_in_month"))
    return per.where(F.col("days_seen") == F.col("days_in_month"))


def backfill(df: DataFrame, key: Sequence[str], order_by: str, col: str, out: str | None = None) -> DataFrame:
    """Fill a NULL with the next known value of the same key."""
    w = Window.partitionBy(*key).orderBy(order_by).rowsBetween(0, Window.unboundedFollowing)
    return df.withColumn(out or col, F.first(col, ignorenulls=True).over(w))


def remainder(df: DataFrame, taken: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not among the rows already taken."""
    return df.join(taken.select(*key).distinct(), list(key), "left_anti")


def parse_dates(col, formats: Sequence[str] = ("yyyy/MM/dd", "dd/MM/yyyy", "yyyy-MM-dd", "MM/dd/yyyy")) -> Column:
    """Collapse repeated slashes, then try each format in turn; unparseable text gives NULL."""
    cleaned = F.regexp_replace(F.trim(_c(col)), "/+", "/")
    return F.coalesce(*[F.try_to_timestamp(cleaned, F.lit(f)) for f in formats])


def parse_amount(col) -> Column:
    """Currency text such as 'R 1,234.50' or '$12' to a number; other text gives NULL."""
    num = F.regexp_replace(F.regexp_extract(_c(col), r"(-?[0-9][0-9,]*\.?[0-9]*)", 1), ",", "")
    return F.when(num == "", F.lit(None).cast("double")).otherwise(num.try_cast("double"))


def ratio(num, den) -> Column:
    """Zero- and NULL-safe ratio."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def word_ngrams(words_col, n: int) -> Column:
    """Array of space-joined ``n``-grams of a word array."""
    w = _c(words_col)
    return F.when(F.size(w) >= n, F.transform(F.sequence(F.lit(0), F.size(w) - n),
                                              lambda i: F.array_join(F.slice(w, i + 1, n), " "))) \
        .otherwise(F.array().cast("array<string>"))


def top_ngrams(df: DataFrame, words_col: str, n: int, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Most frequent ``n``-grams (per group), ties by the n-gram text."""
    from marketlens.operators.relational import top_k_per_group

    grams = df.select(*by, F.explode(word_ngrams(words_col, n)).alias("ngram"))
    counts = grams.groupBy(*by, "ngram").agg(F.count(F.lit(1)).alias("count"))
    if by:
        return top_k_per_group(counts, list(by), [F.col("count").desc(), F.col("ngram").asc()], k)
    return counts.orderBy(F.col("count").desc(), F.col("ngram").asc()).limit(k)


def split_tagged_text(df: DataFrame, col: str, tag: str) -> DataFrame:
    """Separate a ``<tag>...</tag>`` block (first one, across lines) from the rest of the text."""
    pattern = rf"(?s)<{tag}>(.*?)</{tag}>"

    def strip(c: Column) -> Column:
        # F.trim removes spaces only; line breaks around the block must go too
        return F.regexp_replace(c, r"^\s+|\s+$", "")

    return df.withColumn(f"{tag}_text", F.nullif(strip(F.regexp_extract(col, pattern, 1)), F.lit(""))) \
        .withColumn(f"{col}_without_{tag}", strip(F.regexp_replace(col, pattern, "")))


def regression_summary(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """MSE, R², residual quantiles and the variance inflation 1 / (1 - R²) in one aggregate."""
    e = F.col(label) - F.col(prediction)
    agg = scored.agg(F.avg(e * e).alias("mse"), F.var_pop(label).alias("_var"), F.count(F.lit(1)).alias("n"),
                     F.percentile_approx(e, [0.0, 0.25, 0.5, 0.75, 1.0], 10000).alias("_q"))
    r2 = F.lit(1.0) - F.try_divide(F.col("mse"), F.col("_var"))
    return agg.select("n", "mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"),
                      F.try_divide(F.lit(1.0), F.lit(1.0) - r2).alias("vif"),
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(["resid_min", "resid_q1", "resid_median",
                                                                          "resid_q3", "resid_max"])])


def project_nested(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Select nested fields as flat columns: ``paths`` maps an output name to a dotted path."""
    return df.select(*[F.col(path).alias(name) for name, path in paths.items()])


def explode_items(df: DataFrame, array_col: str, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per element of an array of structs, the element's fields beside the parent's.

    Rows whose array is empty or NULL vanish, as with SQL ``UNNEST``.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != array_col]
    return df.select(*keep, F.inline(array_col))


def dedupe(df: DataFrame, keys: Sequence[str] | None = None, order_by: Sequence[Column] = ()) -> DataFrame:
    """Whole-row distinct, or one row per key: the greatest ``order_by`` tuple, ties by the whole row."""
    from marketlens.operators.relational import one_row_per_key

    if not keys:
        return df.distinct()
    return one_row_per_key(df, list(keys), list(order_by))


def bucketize(df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str], closed: str = "right",
              out: str | None = None) -> DataFrame:
    """Label values by bands between consecutive edges; NULL and out-of-range values get NULL."""
    from marketlens.operators.relational import band

    return df.withColumn(out or f"{col}_band", band(col, edges, labels, closed))


def label_by_rules(df: DataFrame, rules: Sequence[tuple[Column, str]], default: str | None = None,
                   out: str = "label") -> DataFrame:
    """The label of the first rule whose condition holds, else ``default``."""
    from marketlens.operators.relational import first_match

    return df.withColumn(out, first_match(rules, default))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order_by`` (which must break ties); Spark plans it as a
    partial top-k per partition followed by one small merge."""
    return df.orderBy(*order_by).limit(k)


def union_sources(frames: Sequence[DataFrame], tags: Sequence[str] | None = None, tag_col: str = "source") -> DataFrame:
    """``UNION ALL`` by column name; columns missing from a frame read NULL; optional source tag."""
    out = None
    for i, f in enumerate(frames):
        if tags is not None:
            f = f.withColumn(tag_col, F.lit(tags[i]))
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out
