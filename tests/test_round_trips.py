"""Jobs without a SQL statement of their result, checked against a
brute-force Python version or an exact round trip."""

import collections
import csv
import datetime as dt
import gzip
import json
import os
import re

import pytest

from clickflow.plans import events, live, messages, replay
from clickflow.schema import ARCHIVE_FIELDS

REPLAY_SHAPE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", re.ASCII)


def roots(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    if os.path.isdir(os.path.join(data_dir, "odd")):
        out.append(os.path.join(data_dir, "odd"))
    return out


def table_rows(spark, root, name, cols):
    return [tuple(r) for r in spark.read.parquet(f"{root}/{name}.parquet").select(*cols).collect()]


def replay_hour(text):
    """The replay's check in plain Python: strict shape, then strptime."""
    if not text or not REPLAY_SHAPE.fullmatch(text[:19]):
        return None
    try:
        return dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S").hour
    except ValueError:
        return None


def test_json_encode_round_trips(spark, data_dir):
    for root in roots(data_dir):
        got = collections.Counter(
            tuple(json.loads(r.value)[c] for c in ARCHIVE_FIELDS) for r in events.event_json_encode(spark, root).collect()
        )
        for r in events.event_json_encode(spark, root).limit(50).collect():
            assert sorted(json.loads(r.value)) == sorted(ARCHIVE_FIELDS)
        want = collections.Counter(
            tuple("" if v is None else v for v in row) for row in table_rows(spark, root, "shop_events", ARCHIVE_FIELDS)
        )
        assert got == want


def test_replay_sends_the_sampled_rows(spark, data_dir):
    for root in roots(data_dir):
        sent = collections.Counter(
            tuple(json.loads(r.value)[c] for c in ARCHIVE_FIELDS) for r in replay.archive_replay(spark, root).collect()
        )
        want = collections.Counter(
            tuple("" if v is None else v for v in row)
            for row in table_rows(spark, root, "shop_events", ARCHIVE_FIELDS)
            if (h := replay_hour(row[0])) is not None and h < 3
        )
        assert sent == want


def test_valid_times_match_python(spark, data_dir):
    for root in roots(data_dir):
        got = collections.Counter(tuple(r) for r in events.valid_event_times(spark, root).collect())
        want = collections.Counter(
            row for row in table_rows(spark, root, "shop_events", ARCHIVE_FIELDS) if replay_hour(row[0]) is not None
        )
        assert got == want


def test_maps_and_arrays_match_product_scores(spark, data_dir):
    for root in roots(data_dir):
        users = collections.defaultdict(dict)
        for r in events.user_category_scores(spark, root).collect():
            users[r.user_id][r.category_code] = r.total_score
        assert {r.user_id: dict(r.scores) for r in events.preference_maps(spark, root).collect()} == dict(users)
        cats = collections.defaultdict(list)
        for r in events.product_scores(spark, root).collect():
            cats[r.category_code].append((r.product_id, r.pop_score))
        want = {
            c: sorted(v, key=lambda p: (p[1], p[0].encode("utf-8")), reverse=True) for c, v in cats.items()
        }
        got = {r.category_code: [tuple(p) for p in r.products] for r in events.ranking_arrays(spark, root).collect()}
        assert got == want


def decoded_keys(spark, root):
    rows = messages.decoded_events(spark, root).select("user_id", "event_time", "product_id", "event_type").collect()
    return {tuple(r) for r in rows}


def test_stream_refine_keeps_one_row_per_key(spark, data_dir):
    for root in roots(data_dir):
        rows = live.stream_refine(spark, root).select("user_id", "event_time", "product_id", "event_type").collect()
        keys = [tuple(r) for r in rows]
        assert len(keys) == len(set(keys))
        assert set(keys) == decoded_keys(spark, root)


def test_dedup_live_totals_match_brute_force(spark, data_dir):
    weights = {"view": 1, "cart": 3, "purchase": 10, "remove_from_cart": -3}
    for root in roots(data_dir):
        per_user = collections.Counter()
        per_day = collections.Counter()
        for user, when, _, kind in decoded_keys(spark, root):
            per_user[user] += weights.get(kind, 0)
            if when is not None:
                per_day[(user, when.date())] += weights.get(kind, 0)
        got = collections.Counter()
        for r in live.live_scores_dedup(spark, root).collect():
            got[r.user_id] += r.total_score
        assert dict(got) == dict(per_user)
        daily = collections.Counter()
        for r in live.live_scores_daily(spark, root).collect():
            daily[(r.user_id, r.event_date)] += r.total_score
        assert dict(daily) == dict(per_day)


# Made-up archive values for the test: embedded commas, quotes, tabs, blanks,
# non-Latin text and a long value.
TRICKY = [
    {"event_time": "2019-10-01 00:00:05 UTC", "event_type": "view", "product_id": "1", "category_id": "7",
     "category_code": 'a,b "quoted"', "brand": "x\ty", "price": "1.5", "user_id": "u1", "user_session": " lead"},
    {"event_time": "2019-10-01 00:00:06 UTC", "event_type": "cart", "product_id": "2", "category_id": "7",
     "category_code": "家电." + "z" * 600, "brand": "", "price": "", "user_id": "u2", "user_session": "trail "},
]


@pytest.mark.parametrize("name", ["high_water_mark"])
def test_high_water_is_the_latest_time(spark, data_dir, name):
    for root in roots(data_dir):
        times = [t for _, t, _, _ in decoded_keys(spark, root) if t is not None]
        got = getattr(messages, name)(spark, root).first().high_water
        assert got == (max(times) if times else None)
