"""The live engine's streaming jobs run over the stored topic records.

``event_messages`` is read as a file stream (the Kafka record schema) in
micro-batches of a bounded size, so a small table arrives as one; each job
runs with an ``availableNow`` trigger into a fresh folder under the checkpoint
root and its result is read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import config
from clickflow.operators import gating, serving
from clickflow.operators.audit import late_dropped_events
from clickflow.operators.enrich import enrich
from clickflow.operators.ingest import decode_messages
from clickflow.plans import messages as message_plans
from clickflow.plans.daily import run_daily_batch
from clickflow.session import use_utc, work_dir
from clickflow.sinks import files
from clickflow.sinks.changelog import fold_changelog
from clickflow.sinks.export import ScoreStore
from clickflow.sinks.markers import list_markers, write_day_markers as write_markers
from clickflow.schema import MESSAGE_SCHEMA
from clickflow.sources.messages import read_message_files, read_text_stream
from clickflow.sources.refined import read_refined
from clickflow.streaming.engine import EngineLayout, run_to_end, start_live_engine
from clickflow.streaming.live_scores import PREFERENCE, RANKING, carry_totals, live_score_updates, start_live_scores
from clickflow.streaming.refine import enriched_stream, refine_stream, start_refine

AVAILABLE_NOW = {"availableNow": True}

_PREFERENCE_SCHEMA = (
    "user_id string, category_code string, total_score bigint, event_time timestamp, first_event_time timestamp, "
    "written_at timestamp, batch_id bigint"
)
_DAILY_SCHEMA = (
    "user_id string, category_code string, total_score bigint, event_time timestamp, first_event_time timestamp, "
    "event_date date, written_at timestamp, batch_id bigint"
)
_RANKING_SCHEMA = (
    "category_code string, product_id string, pop_score bigint, event_time timestamp, first_event_time timestamp, "
    "written_at timestamp, batch_id bigint"
)


def state_size(spark: SparkSession) -> int:
    """State partitions for a fresh streaming run: one per core."""
    return spark.sparkContext.defaultParallelism


def topic_stream(spark: SparkSession, root: str, max_bytes_per_trigger: int | None = config.MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """The stored topic records of ``root`` as a stream, whether the table is one file or a folder of them.

    Each micro-batch has a fixed cost, so their number follows the size of the table, not its number of files.
    One task reads a whole row group, and few of them make a micro-batch. Decoding is most of the work, so the
    records are dealt to all cores before it."""
    use_utc(spark)
    path = f"{root.rstrip('/')}/event_messages.parquet*"
    records = read_message_files(spark, path, max_files_per_trigger=None, max_bytes_per_trigger=max_bytes_per_trigger)
    return records.repartition(state_size(spark), "partition", "offset")


def _changelog(spark: SparkSession, path: str, schema: str) -> DataFrame:
    files.mkdirs(spark, path)
    return spark.read.schema(schema).parquet(path)


def run_refine(spark: SparkSession, messages: DataFrame, folder: str) -> DataFrame:
    """Run the refine job to the end of the stream; the refined table."""
    table = f"{folder}/refined"
    query = start_refine(
        refine_stream(enriched_stream(messages)),
        table,
        f"{folder}/_checkpoints/refine",
        AVAILABLE_NOW,
        state_partitions=state_size(spark),
    )
    query.awaitTermination()
    files.mkdirs(spark, table)
    return read_refined(spark, table)


def stream_refine(spark: SparkSession, root: str) -> DataFrame:
    """Refined table written by the streaming refine job."""
    return run_refine(spark, topic_stream(spark, root), work_dir(spark, "stream-refine"))


def run_live_scores(
    spark: SparkSession,
    messages: DataFrame,
    folder: str,
    kind: str,
    dedup: bool = False,
    period: str | None = None,
    markers_root: str | None = None,
    store: ScoreStore | None = None,
    carried: DataFrame | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Run one live score job to the end of the stream, its changed totals
    going to ``store`` too; its final state, folded from the changelog. The
    checkpoint is that of ``name``, by default the kind."""
    changelog = f"{folder}/changelog"
    updates = live_score_updates(enriched_stream(messages), kind, dedup=dedup, period=period, carried=carried)
    query = start_live_scores(
        updates,
        kind,
        changelog,
        f"{folder}/_checkpoints/{name or kind}",
        AVAILABLE_NOW,
        store=store,
        markers_root=markers_root,
        state_partitions=state_partitions or state_size(spark),
    )
    query.awaitTermination()
    if kind == RANKING:
        return fold_changelog(
            _changelog(spark, changelog, _RANKING_SCHEMA), ["category_code", "product_id"], ["pop_score", "event_time"]
        )
    if period == "day":
        return fold_changelog(
            _changelog(spark, changelog, _DAILY_SCHEMA),
            ["user_id", "category_code", "event_date"],
            ["total_score", "event_time"],
        )
    return fold_changelog(
        _changelog(spark, changelog, _PREFERENCE_SCHEMA), ["user_id", "category_code"], ["total_score", "event_time"]
    )


def stream_user_scores(spark: SparkSession, root: str) -> DataFrame:
    """Final live preference totals of the streaming job."""
    folder = work_dir(spark, "stream-user-scores")
    return run_live_scores(spark, topic_stream(spark, root), folder, PREFERENCE, store=ScoreStore(f"{folder}/store"))


STREAM_USER_SCORES_SQL = f"""{message_plans.DECODED_ENRICHED}
SELECT user_id, category_code, CAST(sum(event_weight) AS BIGINT) AS total_score, max(event_time) AS event_time
FROM enriched GROUP BY user_id, category_code"""


def stream_product_scores(spark: SparkSession, root: str) -> DataFrame:
    """Final live ranking totals of the streaming job, which also closes
    days and writes their markers."""
    folder = work_dir(spark, "stream-product-scores")
    store = ScoreStore(f"{folder}/store")
    return run_live_scores(spark, topic_stream(spark, root), folder, RANKING, markers_root=folder, store=store)


STREAM_PRODUCT_SCORES_SQL = f"""{message_plans.DECODED_ENRICHED}
SELECT category_code, product_id, CAST(sum(event_weight) AS BIGINT) AS pop_score, max(event_time) AS event_time
FROM enriched GROUP BY category_code, product_id"""


def live_scores_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Live preference totals over deduplicated records."""
    return run_live_scores(
        spark, topic_stream(spark, root), work_dir(spark, "live-scores-dedup"), PREFERENCE, dedup=True
    )


def live_scores_daily(spark: SparkSession, root: str) -> DataFrame:
    """Live preference totals per UTC day over deduplicated records."""
    state = run_live_scores(
        spark, topic_stream(spark, root), work_dir(spark, "live-scores-daily"), PREFERENCE, dedup=True, period="day"
    )
    return state.select("user_id", "category_code", "event_date", "total_score", "event_time")


#: Broker time from which new score jobs take over in ``live_state_migration``.
TAKEOVER = dt.datetime(2026, 11, 12, tzinfo=dt.timezone.utc)


def live_state_migration(spark: SparkSession, root: str) -> DataFrame:
    """Final live totals after new score jobs, with half the state partitions, took over from the old ones.

    The old jobs read the records before TAKEOVER and stop; the new ones start
    from their totals (``carried_score``) and read the others. Both write to the
    same changelog and store."""
    folder, before = work_dir(spark, "live-migration"), F.col("timestamp") < F.lit(TAKEOVER)
    topic, store = topic_stream(spark, root), ScoreStore(f"{folder}/store")
    results = []
    for kind, owner, member, total in ((PREFERENCE, "user_id", "category_code", "total_score"), (RANKING, "category_code", "product_id", "pop_score")):
        own = f"{folder}/{kind}"
        run_live_scores(spark, topic.where(before), own, kind, store=store, name="old")
        carried = carry_totals(spark, f"{own}/_checkpoints/old", kind, f"{own}/carried")
        final = run_live_scores(spark, topic.where(~before), own, kind, store=store, carried=carried, name="new", state_partitions=state_size(spark) // 2 + 1)
        keys = [F.lit(kind).alias("kind"), F.col(owner).alias("owner"), F.col(member).alias("member")]
        nothing, old = F.lit(None).cast("bigint"), spark.read.parquet(f"{own}/carried")
        results.append(final.select(*keys, nothing.alias("carried_score"), F.col(total).alias("total_score"), "event_time"))
        results.append(old.select(*keys, F.col("event_weight").alias("carried_score"), nothing.alias("total_score"), F.lit(None).cast("timestamp").alias("event_time")))
    return reduce(DataFrame.unionByName, results).groupBy("kind", "owner", "member").agg(*[F.max(c).alias(c) for c in ("carried_score", "total_score", "event_time")])


_CARRIED = f"CAST(sum(event_weight) FILTER (CAST(timestamp AS TIMESTAMP) < TIMESTAMP '{TAKEOVER:%Y-%m-%d %H:%M:%S}') AS BIGINT)"
_TIMED_RECORDS = message_plans.DECODED_ENRICHED.replace("_t AS event_time,", "timestamp, _t AS event_time,").replace(
    'SELECT partition, "offset",', 'SELECT timestamp, partition, "offset",'
)

LIVE_STATE_MIGRATION_SQL = f"""{_TIMED_RECORDS}
SELECT 'preference' AS kind, user_id AS owner, category_code AS member, {_CARRIED} AS carried_score,
       CAST(sum(event_weight) AS BIGINT) AS total_score, max(event_time) AS event_time
FROM enriched GROUP BY 2, 3
UNION ALL
SELECT 'ranking', category_code, product_id, {_CARRIED}, CAST(sum(event_weight) AS BIGINT), max(event_time) FROM enriched GROUP BY 2, 3"""


def write_day_markers(spark: SparkSession, root: str) -> DataFrame:
    """Markers written for every closed date of the records, listed back."""
    folder = work_dir(spark, "day-markers")
    closed = gating.closed_days_fill_gaps(gating.closing_bounds(message_plans.decoded_events(spark, root)))
    write_markers(closed, folder)
    return list_markers(spark, folder)


WRITE_DAY_MARKERS_SQL = (
    f"SELECT marker_key AS key, CAST(0 AS BIGINT) AS size FROM ({message_plans.CLOSED_DAYS_FILL_GAPS_SQL})"
)


def live_engine(spark: SparkSession, root: str) -> DataFrame:
    """Start the three live queries on the stored topic, run them to the end
    of the stream, and return the live ranking they left."""
    folder = work_dir(spark, "live-engine")
    layout = EngineLayout.under(folder)
    queries = start_live_engine(
        topic_stream(spark, root),
        layout,
        AVAILABLE_NOW,
        AVAILABLE_NOW,
        store=ScoreStore(f"{folder}/store"),
        state_partitions=state_size(spark),
    )
    run_to_end(queries)
    ranking = fold_changelog(
        _changelog(spark, layout.ranking_changelog, _RANKING_SCHEMA),
        ["category_code", "product_id"],
        ["pop_score", "event_time"],
    )
    return ranking.select("category_code", "product_id", "pop_score", "event_time")


# The engine's live ranking equals the product-score job's final state.
LIVE_ENGINE_SQL = STREAM_PRODUCT_SCORES_SQL


def topic_to_answers(spark: SparkSession, root: str) -> DataFrame:
    """From topic records to the dashboard's answers, through one store.

    The live engine reads the whole topic as one micro-batch, so no record is
    late. The daily job then runs for the day that the engine closed, if any.
    The answers are each user's best categories and each category's best
    products, read from the store that these jobs wrote."""
    folder = work_dir(spark, "topic-to-answers")
    layout, score_store = EngineLayout.under(folder), ScoreStore(f"{folder}/store")
    run_to_end(
        start_live_engine(
            topic_stream(spark, root, max_bytes_per_trigger=None),
            layout,
            AVAILABLE_NOW,
            AVAILABLE_NOW,
            store=score_store,
            state_partitions=state_size(spark),
        )
    )
    markers = list_markers(spark, layout.markers_root)
    for marker in sorted(r.key for r in markers.collect()):  # one per closed day
        day = marker.removeprefix(config.MARKER_PREFIX).removesuffix(config.MARKER_SUFFIX)
        run_daily_batch(spark, layout.refined, markers, dt.date.fromisoformat(day), score_store)
    state = score_store.state(spark)
    preferences = serving.serving_user_preference(state)
    rankings = serving.serving_top_products(state)
    return preferences.select(
        F.lit("preference").alias("answer"), F.col("user_id").alias("owner"), "rank", F.col("category_code").alias("item"), "score"
    ).unionByName(
        rankings.select(F.lit("ranking").alias("answer"), F.col("category_code").alias("owner"), "rank", F.col("product_id").alias("item"), "score")
    )


# Where copies of an event differ in category, the jobs may keep another one than this statement.
TOPIC_TO_ANSWERS_SQL = f"""{message_plans.DECODED_ENRICHED},
refined AS (
  SELECT * FROM enriched QUALIFY row_number() OVER (
    PARTITION BY user_id, event_time, product_id, event_type ORDER BY category_code, category_id, user_session) = 1
),
history AS (
  SELECT user_id, category_code, CAST(trunc(sum(event_weight * a.tenths) / 10.0) AS BIGINT) AS score
  FROM refined r, ({message_plans.CLOSED_DAYS_SQL}) c, (VALUES (1, 10), (2, 7), (3, 4)) a(age, tenths)
  WHERE c.closed_date - CAST(r.event_time AS DATE) = a.age GROUP BY 1, 2
),
live AS (SELECT user_id, category_code, product_id, sum(event_weight) AS score FROM enriched GROUP BY 1, 2, 3),
scores AS (
  SELECT 'preference' AS answer, user_id AS owner, category_code AS item, sum(score) AS score
  FROM (SELECT user_id, category_code, score FROM live UNION ALL SELECT * FROM history) WHERE user_id IS NOT NULL GROUP BY 2, 3
  UNION ALL
  SELECT 'ranking', category_code, product_id, sum(score) FROM live WHERE product_id IS NOT NULL GROUP BY 2, 3
),
preferences AS (SELECT *, row_number() OVER (PARTITION BY owner ORDER BY score DESC, item) AS rank FROM scores WHERE answer = 'preference'),
rankings AS (SELECT *, row_number() OVER (PARTITION BY owner ORDER BY score DESC, item DESC) AS rank FROM scores WHERE answer = 'ranking')
SELECT answer, owner, CAST(rank AS INTEGER) AS rank, item, CAST(score AS BIGINT) AS score FROM preferences WHERE rank <= 3
UNION ALL SELECT answer, owner, CAST(rank AS INTEGER), item, CAST(score AS BIGINT) FROM rankings WHERE rank <= 5"""


def decode_text_topic(spark: SparkSession, topic_folder: str, folder: str, max_files_per_trigger: int = 2) -> DataFrame:
    """Read a text-file topic (one message per line) as a stream to its end,
    a bounded number of files per trigger, decode each line with the fixed
    schema, and return the decoded rows. The checkpoint under ``folder``
    makes a restart read no file twice."""
    decoded = decode_messages(read_text_stream(spark, topic_folder, max_files_per_trigger=max_files_per_trigger))
    query = (
        decoded.writeStream.format("parquet")
        .option("checkpointLocation", f"{folder}/_checkpoints/decode")
        .trigger(availableNow=True)
        .start(f"{folder}/decoded")
    )
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/decoded")


def late_drop_audit(spark: SparkSession, topic_folder: str, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Run the refine job over a folder of topic files (so many per micro-batch)
    and return the records it dropped as late, with their ids."""
    use_utc(spark)
    refined = run_refine(spark, read_message_files(spark, topic_folder, max_files_per_trigger=max_files_per_trigger), folder)
    keep = ("partition", "offset")
    records = enrich(decode_messages(spark.read.schema(MESSAGE_SCHEMA).parquet(topic_folder), keep=keep), keep=keep)
    return late_dropped_events(records, refined)
