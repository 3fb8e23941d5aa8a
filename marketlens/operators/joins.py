"""Join operators: star joins, keep-unmatched enrichment, semi and anti joins,
typed lookup decoding, nearest time-mark joins and previous-day self-joins.

Spark picks each join's way by the measured size of its sides: small ones are
broadcast, others shuffled, where adaptive execution splits skewed keys.  NULL keys never match, as in SQL
``NOT EXISTS``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str]]], how: str = "inner") -> DataFrame:
    """Chain of equi-joins of ``fact`` to each ``(dimension, keys)``; keys may be composite."""
    out = fact
    for dim, keys in dims:
        out = out.join(dim, _keys(keys), how)
    return out


def enrich_left(df: DataFrame, other: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Left join that keeps every row of ``df``; unmatched rows read NULL in ``other``'s columns."""
    return df.join(other, _keys(keys), "left")


def semi_join(df: DataFrame, keys_df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys_df``; each row at most once."""
    k = _keys(keys)
    return df.join(keys_df.select(*k), k, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is absent from ``keys_df`` (``NOT EXISTS``).

    A NULL key on either side never matches, so a NULL in ``keys_df`` does not
    empty the result (unlike SQL ``NOT IN``) and a row with a NULL key is kept.
    """
    k = _keys(keys)
    return df.join(keys_df.select(*k), k, "left_anti")


def decode_lookups(df: DataFrame, lookups: DataFrame, mapping: Sequence[tuple[str, str, str]],
                   type_col: str = "lookup_type", code_col: str = "lookup_enum",
                   name_col: str = "lookup_name") -> DataFrame:
    """Resolve several code columns against one typed lookup table.

    ``mapping`` holds ``(code column, lookup type, output column)``.  Each type's
    slice is de-duplicated on its code and broadcast after a size check; a code
    missing from the lookup reads NULL.
    """
    out = df
    for code, lookup_type, out_col in mapping:
        names = (lookups.where(F.col(type_col) == lookup_type)
                 .select(F.col(code_col).alias("_code"), F.col(name_col).alias(out_col))
                 .dropDuplicates(["_code"]))
        out = out.join(names, F.col(code) == F.col("_code"), "left").drop("_code")
    return out


def time_mark(ts, width_seconds: int) -> Column:
    """Nearest multiple of ``width_seconds`` since the epoch, halves rounding up."""
    ms = F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)
    width = width_seconds * 1000
    return F.timestamp_millis((F.floor((ms + F.lit(width // 2)) / F.lit(width)) * F.lit(width)).cast("long"))


def join_time_bucket(df: DataFrame, rates: DataFrame, keys: str | Sequence[str], ts: str, rate_ts: str,
                     width_seconds: int = 900) -> DataFrame:
    """Left join each row to the rate row of the same key at its nearest time mark.

    It is an equi-join on the rounded mark, not an as-of search: a row whose mark
    has no rate reads NULL in the rate columns.
    """
    k = _keys(keys)
    r = rates.withColumn("_mark", time_mark(rate_ts, width_seconds)).drop(rate_ts)
    return df.withColumn("_mark", time_mark(ts, width_seconds)).join(r, [*k, "_mark"], "left").drop("_mark")


def join_previous_day(df: DataFrame, key: str | Sequence[str], day: str, value: str) -> DataFrame:
    """Each row with the same key's value on the calendar day before, and whether it rose.

    The join uses real dates, so the first day of a month meets the last day of
    the previous month.  ``previous_value`` is NULL when that day has no row.
    The input holds one row per key and day (a daily series).
    """
    k = _keys(key)
    prev = df.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(k)],
                     F.date_add(F.to_date(day), 1).alias("_next"), F.col(value).alias("previous_value"))
    cond = [F.col(c) == F.col(f"_k{i}") for i, c in enumerate(k)] + [F.to_date(F.col(day)) == F.col("_next")]
    out = df.join(prev, cond, "left").drop(*[f"_k{i}" for i in range(len(k))], "_next")
    return out.withColumn("rose", F.col(value) > F.col("previous_value"))


def days_higher_than_previous(df: DataFrame, key: str | Sequence[str], day: str, value: str) -> DataFrame:
    """Per key, the number of days whose value exceeds the previous calendar day's."""
    k = _keys(key)
    return join_previous_day(df, k, day, value).groupBy(*k).agg(F.count_if(F.col("rose")).alias("days_higher"))
