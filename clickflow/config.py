"""Defaults of the scoring model and the serving store.

Every operator takes these as parameters; the values here are the defaults
the live and daily jobs use.
"""

from __future__ import annotations

import datetime as _dt

# Weight of each event type; any other type, including NULL, weighs 0.
EVENT_WEIGHTS: dict[str, int] = {
    "view": 1,
    "cart": 3,
    "purchase": 10,
    "remove_from_cart": -3,
}

# Decay of a daily history weight by age in days before the run date,
# as exact tenths: age 1 -> 1.0, age 2 -> 0.7, age 3 -> 0.4.
DECAY_TENTHS: dict[int, int] = {1: 10, 2: 7, 3: 4}

# Root category given to events without a category path.
DEFAULT_CATEGORY = "accessories"

# Category list offered when no category has a live ranking, in this order.
FALLBACK_CATEGORIES: tuple[str, ...] = ("electronics", "appliances")

# Lateness the streaming jobs allow before the watermark drops a row.
WATERMARK_DELAY = "10 minutes"

# A day closes once the latest event is this far into the next day.
CLOSE_GRACE_MINUTES = 10

# Archive replay keeps hours [0, SAMPLE_BEFORE_HOUR) of each day.
SAMPLE_BEFORE_HOUR = 3

# Dedup key of the refined table.
DEDUP_KEYS: tuple[str, ...] = ("user_id", "event_time", "product_id", "event_type")

# Partition columns of the refined table.
PARTITION_COLUMNS: tuple[str, ...] = ("year", "month", "day")

# Top-k sizes of the serving answers.
TOP_CATEGORIES_K = 3
TOP_PRODUCTS_K = 5

# Time-to-live of serving keys, seconds.
LIVE_TTL_SECONDS = 86400
HISTORY_TTL_SECONDS = 172800

# Serving key patterns.
LIVE_PREFERENCE_KEY = "pref:user:{owner}:today"
HISTORY_PREFERENCE_KEY = "pref:user:{owner}:history"
LIVE_RANKING_KEY = "cat:rank:{owner}:today"
YESTERDAY_RANKING_KEY = "cat:rank:{owner}:yesterday"

# Day marker object written per closed date, relative to the marker root.
MARKER_KEY = "status/streaming_done_{date}.done"
MARKER_PREFIX = "status/streaming_done_"
MARKER_SUFFIX = ".done"

# Event topic of the live engine.
EVENT_TOPIC = "user_clickstream"

# Trigger cadence and intake cap of the streaming jobs.
REFINE_TRIGGER = "30 seconds"
SCORES_TRIGGER = "1 minute"
MAX_OFFSETS_PER_TRIGGER = 2000
# Intake cap where the topic is stored as files, however small they are.
MAX_BYTES_PER_TRIGGER = 128 << 20

# Parameters of the stock daily and serving reports.
DEFAULT_RUN_DATE = _dt.date(2019, 11, 29)
DEFAULT_AS_OF = _dt.datetime(2019, 12, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)
BACKFILL_FIRST_RUN = _dt.date(2019, 10, 1)
BACKFILL_LAST_RUN = _dt.date(2019, 12, 1)
REFINED_READ_FIRST = _dt.date(2019, 11, 1)
REFINED_READ_LAST = _dt.date(2019, 11, 30)
LOOKUP_OWNERS: tuple[str, ...] = ("500000007", "520000000", "None", "123")
