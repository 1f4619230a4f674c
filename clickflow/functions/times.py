"""Event-time parsing and the replay's time check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes an event time may take once ' UTC' is removed: a date, optionally a
# space or 'T' and hour:minute with optional seconds and fraction, then an
# optional 'Z' or numeric offset. Fields after the year take 1 or 2 digits.
EVENT_TIME_SHAPE = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r"([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z"
)

# A time given to the minute, then a zone or nothing: seconds are missing.
MINUTES_THEN_ZONE = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2})(Z|[+-][0-9]{2}:?[0-9]{2})?\z"

# The replay checks the first 19 characters against year-month-day
# hour:minute:second, as a strict strptime of '%Y-%m-%d %H:%M:%S' would.
REPLAY_TIME_CHARS = 19
REPLAY_TIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
REPLAY_TIME_FORMAT = "yyyy-M-d H:m:s"

UTC_SUFFIX = " UTC"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str) -> Column:
    """Raw event-time text to a timestamp: every ' UTC' removed, the rest read
    as a UTC date-time; NULL (never an error) for anything that is not one.

    Requires the session time zone to be UTC (see ``session.use_utc``)."""
    text = F.replace(_col(c), F.lit(UTC_SUFFIX), F.lit(""))
    # Spark's cast wants seconds before a zone: '01:02Z' reads as
    # '01:02:00Z'. The rewrite only runs for the rare text the plain cast
    # refuses.
    timed = F.regexp_replace(text, MINUTES_THEN_ZONE, "$1:00$2")
    parsed = F.coalesce(text.try_cast("timestamp"), timed.try_cast("timestamp"))
    return F.when(text.rlike(EVENT_TIME_SHAPE), parsed)


def replay_time(c: Column | str) -> Column:
    """The time in the first 19 characters, read exactly as year-month-day
    hour:minute:second with no zone shift; NULL when they are not one.

    The shape check pins the text to that form, so Spark's own string to
    timestamp cast, which rejects impossible dates and times, reads it as
    the pattern ``REPLAY_TIME_FORMAT`` would. Requires a UTC session."""
    prefix = F.substring(_col(c), 1, REPLAY_TIME_CHARS)
    return F.when(prefix.rlike(REPLAY_TIME_SHAPE), prefix.try_cast("timestamp"))


def valid_event_time(c: Column | str) -> Column:
    """True when the event time is present, not empty, and its first 19
    characters name a real date and time; never NULL."""
    col = _col(c)
    return F.coalesce(col.isNotNull() & (col != "") & replay_time(col).isNotNull(), F.lit(False))
