"""Decoding topic records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from clickflow.schema import RAW_SCHEMA


_CHECK = "_checksum"
_LISTED = ArrayType(StructType([*RAW_SCHEMA.fields, StructField(_CHECK, StringType())]))
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def message_text(value: Column | str) -> Column:
    """Record bytes as UTF-8 text; NULL when they are not valid UTF-8."""
    col = F.col(value) if isinstance(value, str) else value
    return F.try_validate_utf8(col.cast("string"))


def _only_object(value: Column | str) -> Column:
    """The record read as the first of two elements of a JSON array, the second
    being a checksum of the record. Where anything stands after the object, be it
    text, a bracket or another object, the checksum isn't second. The one-element
    ``transform`` names the parsed array, so it is parsed once. The checksum is dropped
    in there as well, as dropping a field repeats its struct for each field left."""
    text = message_text(value)
    check = F.xxhash64(text).cast("string")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_CHECK}":"'), check, F.lit('"}]')), _LISTED, _STRICT_JSON)
    whole = F.transform(F.array(listed), lambda x: F.when((F.size(x) == 2) & (F.get(x, F.lit(1))[_CHECK] == check), F.get(x, F.lit(0)).dropFields(_CHECK)))
    return F.get(whole, F.lit(0))


def decode_value(value: Column | str) -> Column:
    """Struct of the seven raw text fields parsed from a JSON object.

    Members are matched by exact name; numbers and booleans come back as
    their JSON text; missing or null members and anything that is not a
    JSON object give NULL fields."""
    return _only_object(value)


def is_json_object(value: Column | str) -> Column:
    """True when the record is valid UTF-8 holding one JSON object."""
    return F.coalesce(_only_object(value).isNotNull(), F.lit(False))
