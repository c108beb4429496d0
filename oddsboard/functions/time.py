"""Time-zone helpers.  Timestamps are UTC instants; calendar days are local."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EASTERN = "America/New_York"

# ISO-8601 instant with an explicit zone: '...Z' or '...+00:00'.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$"


def parse_iso_instant(text: Column) -> Column:
    """Parse ISO-8601 text that carries a zone; anything else (no zone, 'TBD', a date) is null."""
    return F.when(text.rlike(ISO_WITH_ZONE), F.try_to_timestamp(text))


def local_date(ts: Column, tz: str) -> Column:
    """Calendar date of the instant ``ts`` in zone ``tz``."""
    return F.to_date(F.from_utc_timestamp(ts, tz))


def local_time_to_utc(date: Column, hms: str, tz: str) -> Column:
    """The UTC instant of wall-clock time ``hms`` on ``date`` in zone ``tz``."""
    wall = F.to_timestamp(F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" " + hms)))
    return F.to_utc_timestamp(wall, tz)


def eastern_label(ts: Column, pattern: str = "yyyy-MM-dd HH:mm") -> Column:
    """Eastern wall-clock text of ``ts`` followed by ' ET'."""
    return F.concat(F.date_format(F.from_utc_timestamp(ts, EASTERN), pattern), F.lit(" ET"))
