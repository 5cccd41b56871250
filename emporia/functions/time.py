"""Epoch-millisecond time helpers that do not depend on the session time zone.

All event times in the topics are epoch milliseconds.  Business dates and
clock times are rendered in one explicit zone (``tz``), never in the JVM or
session default, so a job gives the same answer on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The business time zone of the shop (UTC+8, no daylight saving).
BUSINESS_TZ = "+08:00"

DAY_MS = 86_400_000

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_ntz(ms) -> Column:
    """Epoch ms as a zone-less timestamp holding the UTC wall clock."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(_EPOCH_NTZ))


def local_ntz(ms, tz: str = BUSINESS_TZ) -> Column:
    """Epoch ms as a zone-less timestamp holding the wall clock in ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz(ms))


def ntz_to_ms(ntz, tz: str = BUSINESS_TZ) -> Column:
    """Inverse of :func:`local_ntz`: a wall clock in ``tz`` back to epoch ms."""
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(ntz))
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), utc)


def format_ms(ms, fmt: str = "yyyy-MM-dd HH:mm:ss", tz: str = BUSINESS_TZ) -> Column:
    """Epoch ms rendered with a datetime pattern in ``tz``."""
    return F.date_format(local_ntz(ms, tz), fmt)


def local_date(ms, tz: str = BUSINESS_TZ) -> Column:
    """The calendar date of epoch ms in ``tz`` (a ``DATE``)."""
    return F.to_date(local_ntz(ms, tz))


def epoch_formats(ms, tz: str = BUSINESS_TZ) -> dict[str, Column]:
    """The three renderings the warehouse uses: date, date-time and day key."""
    return {
        "date": format_ms(ms, "yyyy-MM-dd", tz),
        "date_time": format_ms(ms, "yyyy-MM-dd HH:mm:ss", tz),
        "day_key": format_ms(ms, "yyyyMMdd", tz),
    }


def parse_to_ms(text, fmt: str = "yyyy-MM-dd HH:mm:ss", tz: str = BUSINESS_TZ) -> Column:
    """A local date or date-time string back to epoch ms (null if unparsable)."""
    return ntz_to_ms(F.try_to_timestamp(_col(text), F.lit(fmt)).cast("timestamp_ntz"), tz)


def size_ms(size: str | int) -> int:
    """Window size as milliseconds: an int, or text like ``'10 seconds'``."""
    if isinstance(size, int):
        return size
    amount, unit = size.split()
    unit = unit.lower().rstrip("s")
    factor = {"millisecond": 1, "ms": 1, "second": 1000, "minute": 60_000,
              "hour": 3_600_000, "day": DAY_MS}[unit]
    return int(float(amount) * factor)


def window_start(ms, size: str | int) -> Column:
    """Start (epoch ms) of the epoch-aligned tumbling window holding ``ms``."""
    step = size_ms(size)
    m = _col(ms)
    return m - F.pmod(m, F.lit(step))


def local_day_start(ms, tz: str = BUSINESS_TZ) -> Column:
    """Epoch ms of local midnight that starts the ``tz`` day holding ``ms``."""
    return ntz_to_ms(F.date_trunc("DAY", local_ntz(ms, tz)), tz)


def window_labels(start_ms, end_ms, tz: str = BUSINESS_TZ) -> list[Column]:
    """``stt``, ``edt`` and ``cur_date`` columns of a summary window."""
    return [
        format_ms(start_ms, "yyyy-MM-dd HH:mm:ss", tz).alias("stt"),
        format_ms(end_ms, "yyyy-MM-dd HH:mm:ss", tz).alias("edt"),
        format_ms(start_ms, "yyyy-MM-dd", tz).alias("cur_date"),
    ]


def time_slot(ms, tz: str = BUSINESS_TZ) -> Column:
    """Part of the day by local hour, as the profiling weights name it."""
    h = F.hour(local_ntz(ms, tz))
    # Hour ranges and the slot names used as weight-file keys.
    return (F.when(h.between(0, 5), "凌晨")
            .when(h.between(6, 8), "早晨")
            .when(h.between(9, 11), "上午")
            .when(h.between(12, 13), "中午")
            .when(h.between(14, 17), "下午")
            .when(h.between(18, 21), "晚上")
            .when(h.between(22, 23), "夜间"))
