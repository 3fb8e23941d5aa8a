"""Row-level column operators over whole tables: calendar and fiscal parts, epoch
and time-zone normalisation, stage timings, date offsets, quantity parsing,
string standardisation, safe ratios, first non-NULL values, flattened profile
arrays, JSON report features and great-circle distances.

Each takes and returns a DataFrame and is built only from native column
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.calendar import season
from marketlens.functions.geo import bearing_deg, haversine_km


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def calendar_features(df: DataFrame, ts: str, prefix: str = "", weekend_days: Sequence[int] = (5, 6),
                      hemisphere: str = "south") -> DataFrame:
    """Year, quarter, month, ISO week, day of year, weekday (Monday 0), period start
    and end flags, season from the integer month, and a weekend flag whose days
    (Monday 0 ... Sunday 6) are a parameter."""
    d = F.to_date(F.col(ts))
    wd = F.weekday(d)
    q_start = F.make_date(F.year(d), (F.quarter(d) - 1) * 3 + 1, F.lit(1))
    parts = {
        "year": F.year(d), "quarter": F.quarter(d), "month": F.month(d), "iso_week": F.weekofyear(d),
        "day_of_year": F.dayofyear(d), "weekday": wd,
        "is_month_start": F.dayofmonth(d) == 1, "is_month_end": d == F.last_day(d),
        "is_quarter_start": d == q_start, "is_quarter_end": d == F.date_sub(F.add_months(q_start, 3), 1),
        "is_year_start": F.dayofyear(d) == 1, "is_year_end": (F.month(d) == 12) & (F.dayofmonth(d) == 31),
        "season": season(F.month(d), hemisphere), "is_weekend": wd.isin(*weekend_days),
    }
    return df.select("*", *[c.alias(prefix + n) for n, c in parts.items()])


def fiscal_period(df: DataFrame, day: str, start_month: int = 4, out: str = "fiscal_year") -> DataFrame:
    """Fiscal year that starts in ``start_month``, named for the calendar year it ends in."""
    d = F.to_date(F.col(day))
    fy = F.year(d) if start_month == 1 else F.year(F.add_months(d, 13 - start_month))
    return df.withColumn(out, fy)


def normalize_time(df: DataFrame, col: str, unit: str = "ms", zone: str | None = None,
                   out: str | None = None) -> DataFrame:
    """Epoch ``s``/``ms``/``us`` numbers (or timestamps) to a timestamp, shifted from UTC
    to ``zone`` when given, plus its ``yyyy-MM`` month key."""
    c = F.col(col)
    ts = {"s": F.timestamp_seconds(c), "ms": F.timestamp_millis(c.cast("long")),
          "us": F.timestamp_micros(c.cast("long")), "ts": c.cast("timestamp")}[unit]
    if zone:
        ts = F.from_utc_timestamp(ts, zone)
    name = out or f"{col}_ts"
    return df.withColumn(name, ts).withColumn(f"{name}_month", F.date_format(name, "yyyy-MM"))


def day_part(ts) -> Column:
    """night before 06:00, morning before 12:00, afternoon before 18:00, else evening."""
    h = F.hour(_c(ts))
    return F.when(h < 6, "night").when(h < 12, "morning").when(h < 18, "afternoon").when(h.isNotNull(), "evening")


def stage_durations(df: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Seconds since midnight of each stage timestamp, seconds between consecutive
    stages and the day part of the first stage."""
    out = df
    for s in stages:
        out = out.withColumn(f"{s}_seconds", F.hour(s) * 3600 + F.minute(s) * 60 + F.second(s))
    for a, b in zip(stages, stages[1:]):
        out = out.withColumn(f"{a}_to_{b}_seconds", F.unix_timestamp(b) - F.unix_timestamp(a))
    return out.withColumn(f"{stages[0]}_day_part", day_part(stages[0]))


def date_offsets(df: DataFrame, start: str, end: str | None, as_of, prefix: str = "") -> DataFrame:
    """Day gap, calendar-month gap (difference of ``12 * year + month``) from ``start`` to
    ``end`` or, when that is NULL, to ``as_of``; and the latest Friday on or before ``as_of``."""
    a = F.to_date(F.lit(as_of)) if not isinstance(as_of, Column) else F.to_date(as_of)
    s = F.to_date(F.col(start))
    e = F.coalesce(F.to_date(F.col(end)), a) if end else a
    months = (F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))
    friday = F.date_sub(a, F.pmod(F.dayofweek(a) - 6, F.lit(7)).cast("int"))
    return df.select("*", F.datediff(e, s).alias(prefix + "days"), months.alias(prefix + "months"),
                     friday.alias(prefix + "latest_friday"))


# Rating words to numbers, as written on review and catalogue pages.
RATING_WORDS = {"zero": 0, "one": 1, "two": 2, "three": 3, "four": 4, "five": 5}


def parse_quantity(col, kind: str) -> Column:
    """One quantity from text.

    ``amount``: number with thousands separators and an optional currency ('R 1,234.50');
    ``currency``: the currency symbol or code in front of the number;
    ``rating``: a rating word such as 'Three' to its number;
    ``dose``: the number of a dose such as '500 mg';
    ``months``: 'N years' or 'N months' (also '1 year and 6 months') to months.
    Text that does not parse gives NULL.
    """
    from marketlens.operators.reshape import parse_amount

    c = F.trim(_c(col))
    if kind == "amount":
        return parse_amount(c)
    if kind == "currency":
        return F.nullif(F.trim(F.regexp_extract(c, r"^([^0-9\-\s]+)\s*-?[0-9]", 1)), F.lit(""))
    if kind == "rating":
        m = F.create_map(*[x for k, v in RATING_WORDS.items() for x in (F.lit(k), F.lit(v))])
        return F.element_at(m, F.lower(F.regexp_extract(c, r"([A-Za-z]+)$", 1)))
    if kind == "dose":
        return F.regexp_extract(c, r"([0-9]+(?:\.[0-9]+)?)\s*[A-Za-z]", 1).try_cast("double")
    if kind == "months":
        lower = F.lower(c)
        years = F.regexp_extract(lower, r"([0-9]+(?:\.[0-9]+)?)\s*(?:years?|yrs?)", 1).try_cast("double")
        months = F.regexp_extract(lower, r"([0-9]+(?:\.[0-9]+)?)\s*(?:months?|mths?)", 1).try_cast("double")
        return F.when(years.isNull() & months.isNull(), F.lit(None).cast("double")) \
            .otherwise(F.coalesce(years, F.lit(0.0)) * 12 + F.coalesce(months, F.lit(0.0)))
    raise ValueError(f"unknown quantity kind {kind!r}")


def parse_quantities(df: DataFrame, spec: Mapping[str, tuple[str, str]]) -> DataFrame:
    """``spec`` maps an output column to ``(kind, source column)``; see ``parse_quantity``."""
    return df.select("*", *[parse_quantity(src, kind).alias(out) for out, (kind, src) in spec.items()])


def standardize_string(col, kind: str, arg=None) -> Column:
    """``canonical``: first ``(like pattern, name)`` of ``arg`` matching the lowered text, else the text;
    ``prefix``: the first ``arg`` characters; ``after``: the text after the first ``arg``
    delimiter (NULL without one); ``segment``: the ``arg``-th '/'-separated path segment (1-based)."""
    c = _c(col)
    if kind == "canonical":
        low = F.lower(F.trim(c))
        expr = None
        for pattern, name in arg:
            cond = low.like(pattern)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        return expr.otherwise(c)
    if kind == "prefix":
        return F.substring(c, 1, int(arg))
    if kind == "after":
        return F.when(F.instr(c, arg) > 0, F.regexp_extract(c, rf"(?s)^.*?\Q{arg}\E(.*)$", 1))
    if kind == "segment":
        return F.nullif(F.split_part(c, F.lit("/"), F.lit(int(arg))), F.lit(""))
    raise ValueError(f"unknown string kind {kind!r}")


def standardize_strings(df: DataFrame, spec: Mapping[str, tuple]) -> DataFrame:
    """``spec`` maps an output column to ``(kind, source column[, arg])``; see ``standardize_string``."""
    return df.select("*", *[standardize_string(v[1], v[0], v[2] if len(v) > 2 else None).alias(out)
                            for out, v in spec.items()])


def ratio_metrics(df: DataFrame, ratios: Mapping[str, tuple], digits: int | None = None) -> DataFrame:
    """``ratios`` maps an output to ``(numerator, denominator[, scale])``; a zero or NULL
    denominator gives NULL, e.g. click-through rate = clicks / impressions * 100."""
    cols = []
    for out, spec in ratios.items():
        num, den = spec[0], spec[1]
        scale = spec[2] if len(spec) > 2 else 1
        r = F.try_divide(_c(num).cast("double"), F.nullif(_c(den).cast("double"), F.lit(0.0))) * F.lit(scale)
        cols.append((F.round(r, digits) if digits is not None else r).alias(out))
    return df.select("*", *cols)


def first_non_null(df: DataFrame, cols: Sequence[str], how: str = "first", out: str = "first_value") -> DataFrame:
    """``first``: the first non-NULL of ``cols`` in order; ``earliest``: their smallest value, NULLs skipped."""
    expr = F.coalesce(*cols) if how == "first" else F.least(*cols)
    return df.withColumn(out, expr)


def flatten_profiles(df: DataFrame, arrays: Mapping[str, tuple[str, str, Sequence[str]]], sep: str = "; ",
                     as_of=None, span: tuple[str, str] | None = None) -> DataFrame:
    """Arrays of structs to one delimited string each.

    ``arrays`` maps an output to ``(array column, format, fields)``: each element
    becomes ``format_string(format, *fields)``; NULL fields print as empty text and
    a NULL array as an empty string.
    With ``span = (start field, end field)`` each element also gets ``months``
    (calendar months from start to end, or to ``as_of`` while it is open), which
    ``fields`` may name.
    """
    out = df
    a = F.to_date(F.lit(as_of)) if as_of is not None else F.current_date()
    for name, (col, fmt, fields) in arrays.items():
        text = F.array_join(F.transform(F.col(col), _element_text(fmt, fields, span, a)), sep)
        out = out.withColumn(name, F.coalesce(text, F.lit("")))
    return out


def _element_text(fmt: str, fields: Sequence[str], span: tuple[str, str] | None, as_of: Column):
    def one(x: Column) -> Column:
        vals = []
        for f in fields:
            if f == "months" and span:
                s = F.to_date(x[span[0]])
                e = F.coalesce(F.to_date(x[span[1]]), as_of)
                vals.append(((F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))).cast("string"))
            else:
                vals.append(F.coalesce(x[f].cast("string"), F.lit("")))
        return F.format_string(fmt, *vals)

    return one


# Shape of a credit report document: accounts with status, arrears and limit, and dated enquiries.
CREDIT_REPORT_SCHEMA = T.StructType([
    T.StructField("accounts", T.ArrayType(T.StructType([
        T.StructField("status", T.StringType()), T.StructField("overdue", T.DoubleType()),
        T.StructField("credit_limit", T.DoubleType()), T.StructField("balance", T.DoubleType())]))),
    T.StructField("enquiries", T.ArrayType(T.StructType([T.StructField("date", T.StringType())]))),
])


def json_features(df: DataFrame, col: str, as_of, schema: T.StructType = CREDIT_REPORT_SCHEMA) -> DataFrame:
    """Credit report JSON to features: open and closed account counts, arrears and limits
    summed over open accounts, debt over limit and days since the latest enquiry.

    A document that does not parse gets ``parse_error = true`` and NULL features;
    a NULL document is not an error.
    """
    with_err = T.StructType(list(schema.fields) + [T.StructField("_corrupt_record", T.StringType())])
    r = F.col("_r")
    acc = F.coalesce(r["accounts"], F.array())
    open_acc = F.filter(acc, lambda x: F.lower(x["status"]) == "open")

    def total(arr: Column, field: str) -> Column:
        return F.aggregate(arr, F.lit(0.0), lambda s, x: s + F.coalesce(x[field], F.lit(0.0)))

    a = F.to_date(F.lit(as_of)) if not isinstance(as_of, Column) else F.to_date(as_of)
    latest = F.array_max(F.transform(F.coalesce(r["enquiries"], F.array()), lambda e: F.to_date(e["date"])))
    parsed = df.withColumn("_r", F.from_json(F.col(col), with_err, {"columnNameOfCorruptRecord": "_corrupt_record"}))
    ok = F.col(col).isNotNull() & r["_corrupt_record"].isNull()
    feats = {
        "open_accounts": F.size(open_acc),
        "closed_accounts": F.size(F.filter(acc, lambda x: F.lower(x["status"]) == "closed")),
        "open_overdue": total(open_acc, "overdue"),
        "open_limit": total(open_acc, "credit_limit"),
        "debt_to_limit": F.try_divide(total(open_acc, "balance"), F.nullif(total(open_acc, "credit_limit"), F.lit(0.0))),
        "days_since_enquiry": F.datediff(a, latest),
    }
    return parsed.select(*df.columns, *[F.when(ok, c.cast("double")).alias(n) for n, c in feats.items()],
                         (F.col(col).isNotNull() & r["_corrupt_record"].isNotNull()).alias("parse_error"))


def geo_distance(df: DataFrame, a: tuple[str, str], b: tuple[str, str], prefix: str = "") -> DataFrame:
    """Haversine kilometres (radius 6371) and initial compass bearing in [0, 360) from
    point ``a = (lat, lon)`` to ``b``, with named arguments so latitude and longitude cannot swap."""
    return df.select("*", haversine_km(a[0], a[1], b[0], b[1]).alias(prefix + "distance_km"),
                     bearing_deg(a[0], a[1], b[0], b[1]).alias(prefix + "bearing_deg"))
