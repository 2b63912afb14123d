"""Epoch conversion, date ranges and lookback windows. All times are UTC."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from squadlake.functions.building import built_once
from squadlake.functions.text import to_column

# Epoch seconds at the start of years 1 and 10000. Timestamps outside this range are treated as null.
MIN_EPOCH_SECONDS = -62_135_596_800
END_EPOCH_SECONDS = 253_402_300_800

# The strength vendor mixes seconds and milliseconds; epochs above this threshold are milliseconds.
EPOCH_MILLIS_THRESHOLD = 1e12

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

LOOKBACK_MODES = ("calendar", "script", "rolling")


@built_once
def from_epoch(epoch: Column | str, per_second: int = 1) -> Column:
    """Convert an epoch with ``per_second`` ticks per second to a timestamp; null outside years 1-9999."""
    epoch = to_column(epoch)
    micros = F.rint(epoch * (MICROS_PER_SECOND / per_second)).cast("bigint")
    in_range = (epoch >= MIN_EPOCH_SECONDS * per_second) & (
        epoch < END_EPOCH_SECONDS * per_second
    )
    return F.when(in_range, F.timestamp_micros(micros))


@built_once
def from_mixed_epoch(epoch: Column | str) -> Column:
    """Convert an epoch in either seconds or milliseconds to a timestamp."""
    is_millis = to_column(epoch) > EPOCH_MILLIS_THRESHOLD
    return F.when(is_millis, from_epoch(epoch, 1_000)).otherwise(from_epoch(epoch))


def is_valid_time(moment: Column | str) -> Column:
    """Check whether a timestamp or date falls within years 1-9999."""
    return (
        to_column(moment)
        .cast("timestamp")
        .cast("bigint")
        .between(MIN_EPOCH_SECONDS, END_EPOCH_SECONDS - 1)
    )


def add_seconds(moment: Column | str, seconds: Column | str) -> Column:
    """Add whole seconds to a timestamp, returning null if the result is outside years 1-9999."""
    seconds = to_column(seconds)
    in_range = F.try_add(F.unix_seconds(moment), seconds).between(
        MIN_EPOCH_SECONDS, END_EPOCH_SECONDS - 1
    )
    return F.when(
        in_range,
        F.timestamp_micros(F.unix_micros(moment) + seconds * MICROS_PER_SECOND),
    )


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_literal(moment: datetime | None) -> Column:
    """Return a timestamp literal for ``moment``, defaulting to the time of this call."""
    return F.lit(as_utc(moment) if moment else datetime.now(UTC))


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the end date {self.last} is before the start date {self.first}"
            )

    @classmethod
    def optional(cls, first: date | None, last: date | None) -> DateRange | None:
        """Create a range, or return ``None`` if neither date is given. Raise if only one is given."""
        if first is None and last is None:
            return None
        if first is None or last is None:
            raise ValueError("give both a start date and an end date, or neither")
        return cls(first, last)

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def start(self) -> datetime:
        """The inclusive lower bound: midnight at the start of the first day."""
        return datetime.combine(self.first, time(), UTC)

    @property
    def end(self) -> datetime:
        """The exclusive upper bound: midnight after the last day."""
        return self.start + timedelta(days=self.days)

    def holds(self, moment: Column | str) -> Column:
        """Check whether a timestamp falls within the range."""
        return (to_column(moment) >= self.start) & (to_column(moment) < self.end)


def in_lookback(moment: Column | str, as_of: datetime, days: int, mode: str) -> Column:
    """Check whether a timestamp falls within a lookback window of ``days`` days (minimum one).

    ``calendar`` covers that many full days ending on the date of ``as_of``. ``script`` covers one
    extra full day. ``rolling`` covers ``days`` * 24 hours up to ``as_of``, inclusive at both ends.
    """
    if mode not in LOOKBACK_MODES:
        raise ValueError(
            f"unknown lookback mode {mode!r}; choose from {LOOKBACK_MODES}"
        )
    as_of = as_utc(as_of)
    window_start = as_of - timedelta(days=max(days, 1))
    if mode == "rolling":
        return to_column(moment).between(window_start, as_of)
    start_date = (
        window_start.date()
        if mode == "script"
        else window_start.date() + timedelta(days=1)
    )
    return DateRange(start_date, as_of.date()).holds(moment)
