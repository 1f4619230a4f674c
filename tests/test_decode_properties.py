"""Message decoding against Python's json module, over generated objects
(all values made up for the test)."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.functions import decode_value, is_json_object
from clickflow.operators.ingest import decode_messages
from clickflow.schema import RAW_FIELDS

scalars = st.one_of(
    st.text(max_size=12),
    st.integers(-(10**12), 10**12),
    st.booleans(),
    st.none(),
)
values = st.one_of(scalars, st.dictionaries(st.sampled_from("ab"), st.integers(0, 9), max_size=2))
objects = st.dictionaries(st.sampled_from(list(RAW_FIELDS) + ["brand", "price", "Event_Time"]), values, max_size=9)


def python_field(obj, name):
    if name not in obj or obj[name] is None:
        return None
    v = obj[name]
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(objects, st.booleans()), min_size=1, max_size=40))
def test_decode_matches_python_json(spark, cases):
    encoded = [json.dumps(obj, ensure_ascii=ascii).encode("utf-8") for obj, ascii in cases]
    junk = [b"", b"null", b"[1]", b'"x"', b"{cut", b"\xff\xfe"]
    df = spark.createDataFrame([(v,) for v in encoded + junk], "value binary")
    rows = df.select(decode_value("value").alias("d"), is_json_object("value").alias("o")).collect()
    for (obj, _), row in zip(cases, rows):
        assert row.o is True
        assert tuple(row.d) == tuple(python_field(obj, name) for name in RAW_FIELDS)
    for row in rows[len(cases):]:
        assert row.o is False
        assert row.d is None or all(v is None for v in row.d)


def test_each_record_is_parsed_once(spark, capsys):
    decode_messages(spark.createDataFrame([(b"{}",)], "value binary")).explain()
    assert capsys.readouterr().out.count("from_json(") == 1
