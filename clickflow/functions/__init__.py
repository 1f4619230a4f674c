"""Column expressions shared by the operators, all built-in Spark functions."""

from clickflow.functions.categories import root_category
from clickflow.functions.keys import (
    format_key,
    key_kind,
    key_third_field,
    preference_owner,
    ranking_category,
)
from clickflow.functions.messages import decode_value, is_json_object, message_text
from clickflow.functions.scores import decimal_score, whole_score
from clickflow.functions.times import (
    parse_event_time,
    replay_time,
    valid_event_time,
)
from clickflow.functions.weights import decay_tenths, event_weight

__all__ = [
    "decay_tenths",
    "decimal_score",
    "decode_value",
    "event_weight",
    "format_key",
    "is_json_object",
    "key_kind",
    "key_third_field",
    "message_text",
    "parse_event_time",
    "preference_owner",
    "ranking_category",
    "replay_time",
    "root_category",
    "valid_event_time",
    "whole_score",
]
