"""UTC calendar fields of a timestamp, independent of the session time zone.

Spark's ``to_date``, ``hour`` and ``dayofweek`` on a timestamp follow the session time zone,
so the same event would land on different days for different callers. These helpers work on
microseconds since the epoch instead: plain integer arithmetic that stays inside whole-stage
code generation and gives UTC values whatever the session zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    micros = F.unix_micros(_col(ts))
    whole_days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(whole_days.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 of ``ts`` in UTC, as BIGINT."""
    micros_of_day = F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY))
    return F.floor(micros_of_day / F.lit(MICROS_PER_HOUR)).cast("long")


def utc_hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def day_of_week(date: Column | str) -> Column:
    """Weekday of a date, 1 = Sunday to 7 = Saturday, as BIGINT."""
    return F.dayofweek(_col(date)).cast("long")


def week_start(date: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(date)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)).cast("int"))


def date_in_path(path: Column | str) -> Column:
    """The date encoded as ``/YYYY/MM/DD/`` in a lake path, or null."""
    parts = F.regexp_extract(_col(path), r"(\d{4})/(\d{2})/(\d{2})/[^/]*$", 0)
    return F.when(parts != "", F.try_to_date(F.substring(parts, 1, 10), "yyyy/MM/dd"))


def data_date_of_run(run_date: Column | str) -> Column:
    """The data date a daily run handles: the day before the run's date."""
    return F.date_sub(_col(run_date), 1)
