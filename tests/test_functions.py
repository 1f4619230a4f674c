import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickflow.functions import (
    decode_value,
    event_weight,
    is_json_object,
    key_third_field,
    parse_event_time,
    preference_owner,
    ranking_category,
    replay_time,
    root_category,
    valid_event_time,
    whole_score,
)


def one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


PARSE_CASES = [
    ("2019-10-01 00:00:05 UTC", dt.datetime(2019, 10, 1, 0, 0, 5)),
    ("2019-10-2 7:08:27 UTC", dt.datetime(2019, 10, 2, 7, 8, 27)),
    ("2019-10-03 01:02:03.250 UTC", dt.datetime(2019, 10, 3, 1, 2, 3, 250000)),
    ("2019-10-03T01:02:03Z", dt.datetime(2019, 10, 3, 1, 2, 3)),
    ("2019-10-03 01:02:03+01:00", dt.datetime(2019, 10, 3, 0, 2, 3)),
    ("2019-10-03", dt.datetime(2019, 10, 3)),
    ("2019-10-03 01:02", dt.datetime(2019, 10, 3, 1, 2)),
    ("2019-11-01 16:51:46", dt.datetime(2019, 11, 1, 16, 51, 46)),
    ("nope", None),
    ("", None),
    (None, None),
    ("N/A", None),
    ("2019-10-32 25:61:00", None),
    ("2019-1O-03 01:00:00 UTC", None),
    ("2019", None),
    ("2019-10", None),
    ("2019-10-03 01:02:03 PST", None),
    (" 2019-10-03 01:02:03", None),
    ("2019-10-03 01:02:03xyz", None),
]


def test_parse_event_time(spark):
    got = one_column(spark, [c for c, _ in PARSE_CASES], parse_event_time)
    assert got == [e for _, e in PARSE_CASES]


VALID_CASES = [
    ("2019-10-03 01:02:03 UTC", True),
    ("2019-10-03 01:02:03", True),
    ("2019-10-03 01:02:03.250 UTC", True),
    ("2019-1-03 01:02:03", True),
    ("2020-02-29 00:00:00 UTC", True),
    ("2019-10-03T01:02:03Z", False),
    ("2019-10-2 7:08:27 UTC", False),
    ("N/A", False),
    ("2019-10-32 25:61:00 UTC", False),
    ("2019-02-29 00:00:00 UTC", False),
    ("2019-11-31 00:00:00 UTC", False),
    ("2019-10-03 24:00:00 UTC", False),
    ("2019-10-03 01:02:60 UTC", False),
    ("2019-10-03  01:02:03", False),
    ("", False),
    (None, False),
]


def test_valid_event_time(spark):
    got = one_column(spark, [c for c, _ in VALID_CASES], valid_event_time)
    assert got == [e for _, e in VALID_CASES]


def test_replay_time_hour_is_as_written(spark):
    got = one_column(spark, ["2019-10-03 02:59:59 UTC", "2019-10-03 03:00:00 UTC", "bad"], lambda c: F.hour(replay_time(c)))
    assert got == [2, 3, None]


def test_root_category(spark):
    values = ["a.b.c", "a", ".x", " ", "", None, "appliances.", "kids..toys", "ELECTRONICS", " electronics.smartphone", "家电.冰箱"]
    expected = ["a", "a", "", " ", "accessories", "accessories", "appliances", "kids", "ELECTRONICS", " electronics", "家电"]
    assert one_column(spark, values, root_category) == expected


def test_event_weight(spark):
    values = ["view", "cart", "purchase", "remove_from_cart", "VIEW", "Cart", " view", "view ", "purchase\t", "remove", "wishlist", "", None]
    expected = [1, 3, 10, -3, 0, 0, 0, 0, 0, 0, 0, 0, 0]
    assert one_column(spark, values, event_weight) == expected


def test_decode_value(spark):
    values = [
        '{"event_time": "2019-10-01 00:00:05 UTC", "product_id": 2000123, "extra": "x", "user_id": null}',
        "{bad",
        "null",
        "[]",
        "",
        '"text"',
        '{"event_type": true, "category_code": "électroménager.x"}',
    ]
    # The last value is made-up binary junk, not UTF-8, for the test.
    df = spark.createDataFrame([(v.encode("utf-8"),) for v in values] + [(b"\xff\xfe\x00",)], "v binary")
    rows = df.select(decode_value("v").alias("d"), is_json_object("v").alias("o")).collect()
    first = rows[0].d
    assert first.event_time == "2019-10-01 00:00:05 UTC"
    assert first.product_id == "2000123"
    assert first.user_id is None and first.category_code is None
    for row in rows[1:6] + rows[7:]:
        assert row.d is None or all(v is None for v in row.d)
    assert rows[6].d.event_type == "true" and rows[6].d.category_code == "électroménager.x"
    assert [r.o for r in rows] == [True, False, False, False, False, False, True, False]


def test_whole_score(spark):
    values = ["21.799999999999997", "-2.1", "5", "-0.8999999999999999", "0", "abc"]
    assert one_column(spark, values, whole_score) == [21, -2, 5, 0, 0, None]


@pytest.mark.parametrize(
    ("key", "owner", "category", "third"),
    [
        ("pref:user:None:today", "None", "", "None"),
        ("pref:user:500000007:history", "500000007", "", "500000007"),
        ("cat:rank:tools:pro:today", "", "tools:pro", "tools"),
        ("cat:rank::today", "", "", ""),
    ],
)
def test_key_parsing(spark, key, owner, category, third):
    df = spark.createDataFrame([(key,)], "k string")
    row = df.select(
        preference_owner(F.col("k")), ranking_category(F.col("k")), key_third_field(F.col("k"))
    ).first()
    assert tuple(row) == (owner, category, third)


def test_only_one_strict_json_object_is_valid(spark):
    # Made-up records: text after the object, two objects, single quotes, a number that JSON lacks.
    bad = ['{"user_id":"u"}] trailing', '{"user_id":"u"}] {"user_id":"v"}', '{"user_id":"u"}}', '{"user_id":"u"},{"_checksum":"1"}]', '{"user_id":"u"} trailing', '{"user_id":"u"}{"user_id":"v"}', "{'user_id':'u'}", '{"user_id":NaN}', "null", "[]", ""]
    rows = spark.createDataFrame([(v,) for v in bad], "v string").select(decode_value("v")["user_id"].alias("u"), is_json_object("v").alias("o")).collect()
    assert [tuple(r) for r in rows] == [(None, False)] * len(bad)


def test_times_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("2019-10-02 7:08:27\n",)], "t string").select(parse_event_time("t").alias("p"), valid_event_time("t").alias("v")).first()
    assert (row.p, row.v) == (None, False)
