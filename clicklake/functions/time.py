"""Event-time expressions that do not depend on the session time zone.

Event times arrive as ISO-8601 text in UTC or with an explicit offset. Parsing rewrites every accepted
form into one canonical text with an explicit zone before the cast, and the calendar date and hour are
taken from the epoch value, so the results are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, optional time (T or space, HH:MM, optional :SS and fraction),
# optional Z or +HH:MM / -HH:MM offset. Anything else is unreadable,
# a trailing line break included (``\z`` is the very end, where ``$`` allows one).
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?\z"
)

# The complete form (date, T, seconds, explicit zone) that Spark's cast reads as is; most event
# times have it, so they skip the rewrite below.
COMPLETE_EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: str | Column) -> Column:
    """Timestamp of an ISO-8601 event time, or NULL when the text is not one.

    Missing time parts default to midnight and zero seconds, a missing zone means UTC, and
    impossible calendar values (such as September 31) give NULL.
    """
    s = _col(text)
    return F.when(s.rlike(COMPLETE_EVENT_TIME_PATTERN), s.try_cast("timestamp")).otherwise(_parse_other_forms(s))


def _parse_other_forms(s: Column) -> Column:
    """Rewrite a shorter accepted form into the complete one, then cast."""
    date = F.regexp_extract(s, EVENT_TIME_PATTERN, 1)
    hm = F.regexp_extract(s, EVENT_TIME_PATTERN, 2)
    secs = F.regexp_extract(s, EVENT_TIME_PATTERN, 3)
    zone = F.regexp_extract(s, EVENT_TIME_PATTERN, 4)
    canonical = F.concat(
        date,
        F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(secs == "", F.lit(":00")).otherwise(secs),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(s.rlike(EVENT_TIME_PATTERN), canonical.try_cast("timestamp"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day, 0 to 23, of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def landing_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """Landing day as a date, from its zero-padded text parts; NULL when they do not name a date."""
    return F.try_to_date(F.concat_ws("-", F.col(year), F.col(month), F.col(day)), "yyyy-MM-dd")


def is_iso_date_text(text: str | Column) -> Column:
    """True when the text is exactly YYYY-MM-DD and names a real calendar date."""
    s = _col(text)
    parsed = F.try_to_date(s, "yyyy-MM-dd")
    return F.coalesce(
        s.rlike(r"^\d{4}-\d{2}-\d{2}$") & parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == s),
        F.lit(False),
    )
