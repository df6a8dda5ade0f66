"""UTC wall-clock times and calendar months.

Months are handled as consecutive integers, which are cheap to group, subtract and enumerate, and get their
yyyy/MM label only on the way out.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
# The epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

ISO_WITH_ZONE = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
ISO_WITHOUT_ZONE = r"^\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?)?\z"


def utc_now() -> datetime:
    """The current UTC wall-clock time, for stamps that don't come from the data."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(moment: date | None) -> Column:
    """A date or time as a zone-less literal; `lit` would read it in this machine's time zone."""
    return F.lit(moment.isoformat() if moment else None).cast("timestamp_ntz")


def from_epoch_seconds(text: Column) -> Column:
    """The UTC time for a number of epoch seconds, fraction dropped; null for anything else."""
    seconds = text.try_cast("decimal(38,18)").try_cast("bigint")
    return F.when(
        seconds.between(*EPOCH_RANGE),
        F.timestamp_add("SECOND", seconds, time_literal(EPOCH)),
    )


def from_iso_time(text: Column) -> Column:
    """The UTC time for ISO-8601 text, which is taken as UTC if it names no zone; null for anything else."""
    instant = F.unix_micros(text.try_cast("timestamp_ltz"))
    in_utc = F.timestamp_add("MICROSECOND", instant, time_literal(EPOCH))
    as_written = text.try_cast("timestamp_ntz")
    return F.when(text.rlike(ISO_WITH_ZONE), in_utc).when(
        text.rlike(ISO_WITHOUT_ZONE), as_written
    )


def month_number(moment: Column | str) -> Column:
    """Consecutive integers for consecutive calendar months."""
    return F.year(moment) * 12 + F.month(moment) - 1


def month_label(number: Column) -> Column:
    """A month number as yyyy/MM, which sorts correctly as text."""
    year = F.floor(number / 12)
    month = number % 12 + 1
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        F.lit("/"),
        F.lpad(month.cast("string"), 2, "0"),
    )


def month_number_of(day: date) -> int:
    """`month_number` for a Python date."""
    return day.year * 12 + day.month - 1


def month_label_of(number: int) -> str:
    """`month_label` for a Python integer."""
    return f"{number // 12:04d}/{number % 12 + 1:02d}"


def lookback_start_date(latest: date, months: int) -> date:
    """The earliest day for which `months_between(latest, day) <= months`.

    That is the same day of the month, `months` earlier. If that month is too short to have it, its last day
    counts only when `latest` is a month end too. As a plain bound, the filter reaches the Parquet scan.
    """
    year, month = divmod(month_number_of(latest) - months, 12)
    month_end = date(year, month + 1, monthrange(year, month + 1)[1])
    if latest.day <= month_end.day:
        return month_end.replace(day=latest.day)
    ends_its_month = latest.day == monthrange(latest.year, latest.month)[1]
    return month_end if ends_its_month else month_end + timedelta(days=1)
