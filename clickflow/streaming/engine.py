"""The live engine: refine, user scores and product scores started on one
enriched stream, each with its own checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickflow import config
from clickflow.sinks.export import ScoreStore
from clickflow.streaming.live_scores import PREFERENCE, RANKING, live_score_updates, start_live_scores
from clickflow.streaming.refine import enriched_stream, refine_stream, start_refine


@dataclass(frozen=True)
class EngineLayout:
    """Where the engine keeps its outputs and checkpoints."""

    refined: str
    preference_changelog: str
    ranking_changelog: str
    markers_root: str
    checkpoints: str

    @classmethod
    def under(cls, root: str) -> EngineLayout:
        root = root.rstrip("/")
        return cls(
            refined=f"{root}/refined",
            preference_changelog=f"{root}/changelog/preference",
            ranking_changelog=f"{root}/changelog/ranking",
            markers_root=root,
            checkpoints=f"{root}/_checkpoints",
        )


def start_live_engine(
    messages: DataFrame,
    layout: EngineLayout,
    refine_trigger: Mapping[str, object] | None = None,
    scores_trigger: Mapping[str, object] | None = None,
    store: ScoreStore | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the three queries; each reads the source on its own."""
    events = enriched_stream(messages)
    refine_trigger = refine_trigger or {"processingTime": config.REFINE_TRIGGER}
    scores_trigger = scores_trigger or {"processingTime": config.SCORES_TRIGGER}
    return [
        start_refine(
            refine_stream(events),
            layout.refined,
            f"{layout.checkpoints}/refined",
            refine_trigger,
            "refine",
            state_partitions=state_partitions,
        ),
        start_live_scores(
            live_score_updates(events, PREFERENCE),
            PREFERENCE,
            layout.preference_changelog,
            f"{layout.checkpoints}/preference",
            scores_trigger,
            store,
            query_name="user_scores",
            state_partitions=state_partitions,
        ),
        start_live_scores(
            live_score_updates(events, RANKING),
            RANKING,
            layout.ranking_changelog,
            f"{layout.checkpoints}/ranking",
            scores_trigger,
            store,
            markers_root=layout.markers_root,
            query_name="product_scores",
            state_partitions=state_partitions,
        ),
    ]


def _wait(queries: list[StreamingQuery], enough: Callable[[list[bool]], bool]) -> None:
    try:
        while not enough([q.awaitTermination(0.2) for q in queries]):
            pass
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_until_any_stops(queries: list[StreamingQuery]) -> None:
    """Block until one of the engine's queries ends, then stop the others.
    The error of a failed query is raised."""
    _wait(queries, any)


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Block until every query has read its stream to the end. If one fails,
    the others are stopped and its error is raised."""
    _wait(queries, all)
