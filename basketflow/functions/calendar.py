"""Calendar fields computed in UTC whatever the session time zone.

Weekday and hour come from the epoch seconds of the instant, so results do
not depend on ``spark.sql.session.timeZone`` and stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday labels of the sales reports, 1 = Sunday through 7 = Saturday.
DAY_NAMES = {1: "Domingo", 2: "Lunes", 3: "Martes", 4: "Miércoles", 5: "Jueves", 6: "Viernes", 7: "Sábado"}

_SECONDS_PER_DAY = 86400


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp, in UTC."""
    return F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY)


def utc_weekday(ts: Column) -> Column:
    """Weekday in UTC, 1 = Sunday to 7 = Saturday (1970-01-01 was a Thursday)."""
    return (F.pmod(utc_day_number(ts) + 4, F.lit(7)) + 1).cast("int")


def utc_hour(ts: Column) -> Column:
    """Hour of day in UTC, 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "MM")


def day_name(dow: Column) -> Column:
    """Weekday label for a 1 (Sunday) to 7 (Saturday) weekday number."""
    mapping = F.create_map(*[x for k, v in DAY_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, dow)


def monday_first_order(dow: Column) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.pmod(dow.cast("int") + 5, F.lit(7)).cast("int")
