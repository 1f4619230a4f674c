"""DuckDB SQL building blocks for the statements of what the plans return.

Each block is a CTE list over the stored tables (registered as views under
their names). They restate the semantics independently of Spark's functions:
times are rebuilt from regex parts, dedup keeps the least copy by
(category_code, category_id, user_session), nulls first.
"""

from __future__ import annotations

# Shape of an event time once ' UTC' is removed, with capture groups:
# year, month, day, hour, minute, second, fraction, zone.
TIME_PARTS = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"(?:[ T]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
)

REPLAY_SHAPE = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"


def _part(i: int, default: str = "0") -> str:
    return f"coalesce(nullif(regexp_extract(_s, '{TIME_PARTS}', {i}), ''), '{default}')"


VALID_TIME = (
    "(event_time IS NOT NULL AND event_time <> '' "
    f"AND regexp_full_match(substr(event_time, 1, 19), '{REPLAY_SHAPE}') "
    "AND try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)

_ZONE = f"regexp_extract(_s, '{TIME_PARTS}', 8)"
_OFFSET_MINUTES = (
    f"(CASE WHEN {_ZONE} IN ('', 'Z') THEN 0 ELSE "
    f"(CASE WHEN substr({_ZONE}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
    f"(CAST(substr({_ZONE}, 2, 2) AS INTEGER) * 60 + CAST(right(replace({_ZONE}, ':', ''), 2) AS INTEGER)) END)"
)

PARSED_TIME = (
    f"(CASE WHEN regexp_full_match(_s, '{TIME_PARTS}') "
    f"AND CAST({_part(4)} AS INTEGER) < 24 AND CAST({_part(5)} AS INTEGER) < 60 AND CAST({_part(6)} AS INTEGER) < 60 "
    f"THEN try(make_timestamp(CAST({_part(1)} AS BIGINT), CAST({_part(2)} AS BIGINT), CAST({_part(3)} AS BIGINT), "
    f"CAST({_part(4)} AS BIGINT), CAST({_part(5)} AS BIGINT), "
    f"CAST({_part(6)} AS DOUBLE) + CAST('0' || {_part(7, '')} AS DOUBLE)) - to_minutes({_OFFSET_MINUTES})) END)"
)

ROOT_CATEGORY = (
    "(CASE WHEN category_code IS NULL OR category_code = '' THEN 'accessories' "
    "ELSE split_part(category_code, '.', 1) END)"
)

EVENT_WEIGHT = (
    "(CASE WHEN event_type = 'view' THEN 1 WHEN event_type = 'cart' THEN 3 "
    "WHEN event_type = 'purchase' THEN 10 WHEN event_type = 'remove_from_cart' THEN -3 ELSE 0 END)"
)

ENRICHED_COLUMNS = (
    "event_time, event_type, product_id, category_id, category_code, user_id, user_session, "
    "year, month, day, event_weight"
)


def enriched_from(source: str) -> str:
    """CTEs ``_timed`` and ``enriched`` over the rows of ``source``."""
    return f"""
_timed AS (
  SELECT *, {PARSED_TIME.replace('_s', "replace(event_time, ' UTC', '')")} AS _t FROM {source}
),
enriched AS (
  SELECT _t AS event_time, event_type, product_id, category_id, {ROOT_CATEGORY} AS category_code,
         user_id, user_session,
         CAST(year(_t) AS INTEGER) AS year, CAST(month(_t) AS INTEGER) AS month, CAST(day(_t) AS INTEGER) AS day,
         CAST({EVENT_WEIGHT} AS INTEGER) AS event_weight
  FROM _timed
)"""


VALID_CTE = f"valid AS (SELECT * FROM shop_events WHERE {VALID_TIME})"

LIVE_EVENTS = f"""WITH {VALID_CTE},{enriched_from('valid')}"""

REFINED = f"""WITH {VALID_CTE},{enriched_from('valid')},
refined AS (
  SELECT {ENRICHED_COLUMNS} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, event_time, product_id, event_type
      ORDER BY category_code ASC NULLS FIRST, category_id ASC NULLS FIRST, user_session ASC NULLS FIRST) AS _rn
    FROM enriched) WHERE _rn = 1
)"""

AS_OF = "TIMESTAMP '2019-12-01 00:00:00'"

STORE_STATE = f"""WITH _w AS (
  SELECT key, member, score, write_id, CAST(written_at AS TIMESTAMP) AS written_at,
         CAST(written_at AS TIMESTAMP) + to_seconds(ttl_seconds) AS _expiry
  FROM score_writes WHERE CAST(written_at AS TIMESTAMP) <= {AS_OF}
),
_o AS (
  SELECT *, lag(_expiry) OVER (PARTITION BY key ORDER BY written_at, write_id) AS _prev,
         row_number() OVER (PARTITION BY key ORDER BY written_at DESC, write_id DESC) AS _rev
  FROM _w
),
_restart AS (
  SELECT key, max((written_at, write_id)) AS _r FROM _o WHERE _prev IS NULL OR written_at >= _prev GROUP BY key
),
_alive AS (SELECT key FROM _o WHERE _rev = 1 AND {AS_OF} < _expiry),
_members AS (
  SELECT key, member, score, written_at, write_id,
         row_number() OVER (PARTITION BY key, member ORDER BY written_at DESC, write_id DESC) AS _m
  FROM _w
),
state AS (
  SELECT m.key, m.member, m.score, m.written_at
  FROM _members m JOIN _alive a USING (key) JOIN _restart r USING (key)
  WHERE m._m = 1 AND (m.written_at, m.write_id) >= r._r
)"""
