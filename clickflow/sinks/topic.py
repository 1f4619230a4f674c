"""Publishing encoded events to the event topic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from clickflow import config


def publish_events(
    messages: DataFrame,
    fmt: str = "kafka",
    path: str | None = None,
    topic: str = config.EVENT_TOPIC,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write one unkeyed message per row of ``value``.

    ``kafka`` sends to ``topic`` (connector required, servers in
    ``options``); ``text`` appends the values as lines to ``path``, the
    offline stand-in for the topic."""
    if fmt == "kafka":
        writer = messages.select("value").write.format("kafka").option("topic", topic)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
    elif fmt == "text":
        if path is None:
            raise ValueError("text publishing needs a path")
        messages.select("value").write.mode("append").text(path)
    else:
        raise ValueError(f"unknown topic format {fmt!r}")
