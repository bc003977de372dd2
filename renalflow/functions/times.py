"""Dates and zone-less timestamps. Nothing here depends on the session's time zone."""

import operator
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    substring_index,
    year,
)

from renalflow.functions.columns import ColumnOrName, as_column

ONE_DAY = timedelta(days=1)


def as_utc(moment: datetime) -> datetime:
    """`moment` in UTC without a zone. A time that has none is taken to be UTC already."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def utc_now() -> datetime:
    return as_utc(datetime.now(timezone.utc))


def dates_between(first: date, last: date) -> list[date]:
    if first > last:
        raise ValueError(f"the range ends on {last}, before it starts on {first}")
    return [first + timedelta(days=n) for n in range((last - first).days + 1)]


def timestamp_literal(moment: datetime) -> Column:
    """`moment` as a zone-less UTC timestamp, the form in which all times are stored."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(moment).isoformat(' ')}'")


def day_of(moment: ColumnOrName) -> Column:
    return as_column(moment).cast("date")


def midnight_of(moment: ColumnOrName) -> Column:
    return day_of(moment).cast("timestamp_ntz")


def at_time(day: ColumnOrName, clock: time) -> Column:
    """The timestamp on `day` at the time of day `clock`."""
    return midnight_of(day) + expr(f"INTERVAL '{clock:%H:%M:%S}' HOUR TO SECOND")


def day_ranges(days: Iterable[date]) -> list[tuple[date, date]]:
    """The unbroken stretches of `days`, each as its first and last day."""
    # Day numbers have neighbours even at the ends of the calendar, where broken clocks land.
    numbers = {day.toordinal() for day in days}
    firsts = sorted(date.fromordinal(n) for n in numbers if n - 1 not in numbers)
    lasts = sorted(date.fromordinal(n) for n in numbers if n + 1 not in numbers)
    return list(zip(firsts, lasts))


def is_on_days(moment: ColumnOrName, days: Iterable[date]) -> Column:
    """Whether a timestamp falls on one of `days`, as ranges that reach the file or database."""
    moment = as_column(moment)
    ranges = [
        (moment >= expr(f"TIMESTAMP_NTZ '{first}'"))
        & (moment < expr(f"TIMESTAMP_NTZ '{last}' + INTERVAL 1 DAY"))
        for first, last in day_ranges(days)
    ]
    return reduce(operator.or_, ranges) if ranges else lit(False)


def seconds_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Whole seconds from one timestamp to another, fractions cut."""
    return (as_column(later) - as_column(earlier)).cast("bigint")


def exact_seconds(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """The seconds from one timestamp to another, as a decimal with their fraction."""
    return (as_column(later) - as_column(earlier)).cast("decimal(19, 6)")


def period_start(moment: ColumnOrName, minutes: int) -> Column:
    """The start of the period that holds `moment`, periods being counted from midnight."""
    minute = hour(moment) * 60 + F.minute(moment)
    return midnight_of(moment) + make_dt_interval(mins=minute - minute % minutes)


def age_years(birthday: ColumnOrName, day: ColumnOrName) -> Column:
    """Completed years from `birthday` to `day`; negative from a year before the birthday.

    Dates written as the number yyyymmdd differ by 10000 exactly when month and day are reached
    again, so someone born on 29 February has their birthday on 1 March in common years.
    """

    def as_number(value: ColumnOrName) -> Column:
        return year(value).cast("bigint") * 10000 + month(value) * 100 + F.day(value)

    return ((as_number(day) - as_number(birthday)) / 10000).cast("int")


def local_time_text(moment: ColumnOrName, zone: str) -> Column:
    """A stored UTC time as 'yyyy-MM-dd HH:mm:ss' in `zone`.

    `date_format` would pass through the session's zone and shift times in its summer-time gap.
    """
    local = convert_timezone(lit("UTC"), lit(zone), moment)
    return substring_index(local.cast("string"), ".", 1)


def parse_time_text(text: ColumnOrName) -> Column:
    """Payload time text as a zone-less timestamp, not shifted; null if it is no time."""
    return as_column(text).try_cast("timestamp_ntz")
