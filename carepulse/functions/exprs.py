"""Shared column expressions: length of stay, percentages, rounding, periods and filters.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Reporting date of the hospital feeds; every relative window ends here unless told otherwise.
AS_OF = dt.date(2026, 6, 30)

MICROS_PER_DAY = 86_400_000_000


def as_date(value: "dt.date | str | None") -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def utc_midnight(day: dt.date) -> dt.datetime:
    """The UTC instant that starts ``day``."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def as_instant(value: "dt.datetime | dt.date | str") -> dt.datetime:
    """A timezone-aware UTC instant; dates mean their UTC midnight, naive times are UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value) if ("T" in value or ":" in value) else dt.date.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        return utc_midnight(value)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def ts_lit(value: "dt.datetime | dt.date | str") -> Column:
    return F.lit(as_instant(value))


def los_days(admission_at: str = "admission_at", discharge_at: str = "discharge_at") -> Column:
    """Length of stay in days: elapsed seconds (with fractions) / 86400; negative stays are kept."""
    return (F.unix_micros(F.col(discharge_at)) - F.unix_micros(F.col(admission_at))) / F.lit(float(MICROS_PER_DAY))


def whole_days_between(earlier: str, later: str) -> Column:
    """floor(elapsed seconds / 86400) between two instants."""
    return F.floor((F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(float(MICROS_PER_DAY)))


def pct(part: "Column | str", whole: "Column | str") -> Column:
    """100 * part / whole as a double; null, not an error, when whole is 0 or null."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return part.cast("double") * F.lit(100.0) / F.nullif(whole.cast("double"), F.lit(0.0))


def round2(value: "Column | str", places: int = 2) -> Column:
    """Round half away from zero on the value as printed (8.075 -> 8.08)."""
    value = F.col(value) if isinstance(value, str) else value
    return F.round(value, places)


def utc_date(ts: str) -> Column:
    """UTC calendar date of an instant (the session time zone is pinned to UTC)."""
    return F.to_date(F.col(ts))


def age_years(born: str, day: dt.date) -> Column:
    """Completed years of age on ``day``; null for an unknown birth date or one after ``day``."""
    birthday_ahead = F.month(born) * 100 + F.dayofmonth(born) > day.month * 100 + day.day
    return F.when(F.col(born) <= F.lit(day), F.lit(day.year) - F.year(born) - birthday_ahead.cast("int"))


def month_start(day: "Column | str") -> Column:
    day = F.col(day) if isinstance(day, str) else day
    return F.trunc(day, "month")


def day_of_week_sunday0(ts: str) -> Column:
    """0 = Sunday .. 6 = Saturday."""
    return F.dayofweek(F.col(ts)) - F.lit(1)


def id_list(ids: "Iterable[int] | int | str | None") -> list[int]:
    """Branch or department ids from a list, one id, or a comma-separated string; empty means no filter."""
    if ids is None:
        return []
    if isinstance(ids, int):
        return [ids]
    if isinstance(ids, str):
        return [int(part) for part in ids.split(",") if part.strip()]
    return [int(i) for i in ids]


def require_within(low: float, high: float, **arguments: float) -> None:
    """Refuse arguments outside ``low``..``high``."""
    for name, value in arguments.items():
        if not low <= value <= high:
            raise ValueError(f"{name} must lie in {low}..{high}")


def where_in(df: DataFrame, column: str, ids: "Iterable[int] | int | str | None") -> DataFrame:
    """Keep rows whose ``column`` is listed; no ids means no filter."""
    wanted = id_list(ids)
    return df.filter(F.col(column).isin(wanted)) if wanted else df


def where_admitted_between(df: DataFrame, date_from, date_to, column: str = "admission_at") -> DataFrame:
    """Half-open UTC range [date_from 00:00, date_to + 1 day 00:00) on an instant column."""
    if date_from is not None:
        df = df.filter(F.col(column) >= ts_lit(as_date(date_from)))
    if date_to is not None:
        df = df.filter(F.col(column) < ts_lit(as_date(date_to) + dt.timedelta(days=1)))
    return df


def where_date_between(df: DataFrame, column: str, date_from=None, date_to=None) -> DataFrame:
    """Closed range on a date column; each bound optional."""
    if date_from is not None:
        df = df.filter(F.col(column) >= F.lit(as_date(date_from)))
    if date_to is not None:
        df = df.filter(F.col(column) <= F.lit(as_date(date_to)))
    return df


def null_to_zero(value: "Column | str") -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(value, F.lit(0.0))
