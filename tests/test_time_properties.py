"""Event-time parsing and the replay check against plain-Python versions,
over generated time texts."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickflow.functions import parse_event_time, valid_event_time

SHAPE = re.compile(
    r"(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?",
    re.ASCII,
)
REPLAY = re.compile(r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}", re.ASCII)


def python_parse(text):
    if text is None:
        return None
    m = SHAPE.fullmatch(text.replace(" UTC", ""))
    if not m:
        return None
    y, mo, d = int(m[1]), int(m[2]), int(m[3])
    h, mi, s = int(m[4] or 0), int(m[5] or 0), int(m[6] or 0)
    micro = int((m[7] or ".0")[1:7].ljust(6, "0"))
    try:
        t = dt.datetime(y, mo, d, h, mi, s, micro)
    except ValueError:
        return None
    zone = m[8]
    if zone and zone != "Z":
        digits = zone[1:].replace(":", "")
        sign = -1 if zone[0] == "-" else 1
        t -= sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
    return t


def python_valid(text):
    if not text or not REPLAY.fullmatch(text[:19]):
        return False
    try:
        dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False
    return True


def field(lo, hi):
    return st.integers(lo, hi).flatmap(lambda v: st.sampled_from([str(v), f"{v:02d}"]))


texts = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y:04d}-{mo}-{d}{sep}{h}:{mi}{s}{frac}{zone}",
    st.integers(1900, 2100),
    field(0, 13),
    field(0, 32),
    st.sampled_from([" ", "T", "  ", "_"]),
    field(0, 25),
    field(0, 61),
    st.one_of(st.just(""), field(0, 61).map(lambda v: ":" + v)),
    st.sampled_from(["", ".25", ".123456", ".1234567"]),
    st.sampled_from(["", " UTC", "Z", "+01:00", "-0530", " PST", "xyz", " UTC UTC"]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(texts, st.sampled_from(["", "N/A", "2019-10-03", "2019"])), min_size=1, max_size=40))
def test_parse_and_check_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(parse_event_time(F.col("v")).alias("t"), valid_event_time(F.col("v")).alias("ok")).collect()
    assert [r.t for r in rows] == [python_parse(v) for v in values]
    assert [r.ok for r in rows] == [python_valid(v) for v in values]
