"""Timezone-naive timestamp helpers. None use zoned timestamps, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400

_TIMESTAMP_PATTERN = (
    r"\A *+(?!0000)\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:[+-]\d\d:\d\d|Z|) *+\z"
)
_DATETIME_LENGTH = len("YYYY-MM-DD HH:MM:SS")


def wall_clock(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` as ``timestamp_ntz``, discarding any UTC offset. Return null if invalid."""
    datetime_text = F.substring(F.ltrim(text), 1, _DATETIME_LENGTH)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), datetime_text.try_cast("timestamp_ntz")
    )


def time_text(ts: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, truncating fractional seconds."""
    return F.substring(ts.cast("string"), 1, _DATETIME_LENGTH)


def period_index(ts: Column, days: int) -> Column:
    """Return the index of the ``days``-day period containing ``ts``, counted from the Unix epoch."""
    return F.floor(F.unix_date(ts.cast("date")) / days)


def to_seconds(ts: Column) -> Column:
    """Convert ``ts`` to whole seconds since 1970-01-01 00:00:00 in wall-clock time."""
    midnight_s = F.unix_date(ts.cast("date")).cast("long") * DAY_S
    return midnight_s + F.hour(ts) * HOUR_S + F.minute(ts) * MINUTE_S + F.second(ts)


def add_seconds(ts: Column, seconds: Column) -> Column:
    """Add ``seconds`` to ``ts`` in wall-clock time."""
    return ts + F.expr("INTERVAL '1' SECOND") * seconds


def time_bucket_index(ts: Column, step_s: int | Column) -> Column:
    """Return the index of the ``step_s``-second bucket containing ``ts``, counted from the Unix epoch."""
    return F.floor(to_seconds(ts) / step_s)


def time_bucket_start(bucket_index: Column, step_s: int | Column) -> Column:
    """Return the start timestamp of the given time bucket."""
    return add_seconds(
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
        bucket_index.cast("long") * step_s,
    )


def floor_time(ts: Column, step_s: int) -> Column:
    """Round ``ts`` down to a multiple of ``step_s`` seconds."""
    return time_bucket_start(time_bucket_index(ts, step_s), step_s)
