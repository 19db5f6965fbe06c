"""Date and timestamp arithmetic in UTC."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    year,
)

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000


def floor_timestamp(timestamp: Column | str, seconds: int = 1) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    epoch_secs = unix_seconds(timestamp)
    return timestamp_seconds(
        epoch_secs if seconds == 1 else epoch_secs - pmod(epoch_secs, seconds)
    )


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_hour_of_day(timestamp: Column | str) -> Column:
    return floor(pmod(unix_seconds(timestamp), DAY) / HOUR).cast("int")


def year_month(date: Column | str) -> Column:
    """Return the year and month as a YYYYMM integer, e.g. 202411."""
    return year(date) * 100 + F.month(date)


def utc_month(timestamp: Column | str) -> Column:
    return year_month(utc_date(timestamp))


def months_in_range(start_micros: int, end_micros: int) -> list[int]:
    """Return all UTC months that overlap the inclusive time range, as YYYYMM integers."""
    bounds = np.array([start_micros, end_micros], "datetime64[us]").astype(
        "datetime64[M]"
    )
    first, last = bounds.astype(np.int64).tolist()
    return [
        (1970 + month // 12) * 100 + month % 12 + 1 for month in range(first, last + 1)
    ]


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC, e.g. 2024-11-05T08:30:00.000000Z."""
    epoch_secs = unix_seconds(timestamp)

    def zero_pad(number: Column, width: int = 2) -> Column:
        return lpad(number.cast("string"), width, "0")

    time_of_day = concat_ws(
        ":",
        zero_pad(utc_hour_of_day(timestamp)),
        zero_pad(floor(pmod(epoch_secs, HOUR) / MINUTE)),
        zero_pad(pmod(epoch_secs, MINUTE)),
    )
    micros = zero_pad(pmod(unix_micros(timestamp), MICROS_PER_SECOND), 6)
    date = utc_date(timestamp).cast("string")
    return concat(date, lit("T"), time_of_day, lit("."), micros, lit("Z"))
