"""Calendar expressions.  All day and month boundaries are UTC (the session zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_key(col) -> Column:
    """``yyyy-MM`` label of a timestamp or date."""
    return F.date_format(_c(col), "yyyy-MM")


def month_index(col) -> Column:
    """``12 * year + month``: month differences count calendar-month boundaries."""
    c = _c(col)
    return F.year(c) * 12 + F.month(c)


def fiscal_year(col, start_month: int = 4) -> Column:
    """Fiscal year starting in ``start_month``, named for the calendar year it ends in."""
    shift = 0 if start_month == 1 else 13 - start_month
    return F.year(F.add_months(F.to_date(_c(col)), shift))


def date_key(col) -> Column:
    """``yyyymmdd`` integer key of a day."""
    d = F.to_date(_c(col))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(col) -> Column:
    """Day of the week with Monday = 0 ... Sunday = 6."""
    return F.weekday(F.to_date(_c(col)))


def is_weekend(col, weekend_days=(5, 6)) -> Column:
    """Weekend membership; the days (Monday = 0) are a parameter because rules differ."""
    return day_of_week(col).isin(list(weekend_days))


def calendar_parts(col) -> list[Column]:
    """Standard calendar attributes of a date column, as named columns."""
    d = F.to_date(_c(col))
    return [
        date_key(d).alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("iso_week"),
        day_of_week(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
        fiscal_year(d).alias("fiscal_year"),
        (F.dayofmonth(d) == 1).alias("month_start"),
        (d == F.last_day(d)).alias("month_end"),
    ]


def season(month_col, hemisphere: str = "south") -> Column:
    """Meteorological season from an integer month."""
    m = _c(month_col)
    north = (F.when(m.isin(12, 1, 2), "winter").when(m.isin(3, 4, 5), "spring")
             .when(m.isin(6, 7, 8), "summer").otherwise("autumn"))
    south = (F.when(m.isin(12, 1, 2), "summer").when(m.isin(3, 4, 5), "autumn")
             .when(m.isin(6, 7, 8), "winter").otherwise("spring"))
    return south if hemisphere == "south" else north
