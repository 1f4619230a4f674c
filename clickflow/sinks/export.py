"""The serving store: a log of score writes, and a key-value server behind it.

The live, daily and catch-up jobs all write to one ``ScoreStore``, and the
serving answers are folds of its log. A store may also have a client, which
sends the same writes to a key-value server: one connection per task, in
bounded chunks. A client offers ``write_records(records)``, taking a list of
``(key, member, score, ttl_seconds)``, and ``close()``.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import serving
from clickflow.schema import SCORE_WRITE_SCHEMA
from clickflow.session import ship_package
from clickflow.sinks import files

Record = tuple[str, str, float, int]
_RECORD_FIELDS = ("key", "member", "score", "ttl_seconds")


class StoreClient(Protocol):
    def write_records(self, records: list[Record]) -> None: ...

    def close(self) -> None: ...


def export_scores(records: DataFrame, client_factory: Callable[[], StoreClient], chunk_size: int = 1000) -> DataFrame:
    """``records``, each passed on once a client has written it.

    The records are sent while the result is computed, so write the result
    once. ``client_factory`` is called once per task; the client gets
    ``chunk_size`` records at a time, whatever a task holds. A task that is
    run again repeats its writes, which sets the same scores again."""
    ship_package(records.sparkSession)

    def push(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        try:
            for batch in batches:
                for at in range(0, batch.num_rows, chunk_size):
                    chunk = batch.slice(at, chunk_size)
                    fields = [chunk.column(name).to_pylist() for name in _RECORD_FIELDS]
                    client.write_records(list(zip(*fields)))
                yield batch
        finally:
            client.close()

    return records.mapInArrow(push, records.schema)


def _score_text() -> Column:
    """Whole totals as whole numbers ('35', not '35.0')."""
    score = F.col("score")
    return F.when(score == F.floor(score), F.floor(score).cast("string")).otherwise(score.cast("string"))


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_SNAPSHOT_SCHEMA = "key string, member string, score string, written_at timestamp, write_id bigint, expires_at timestamp"


def _aware(instant: dt.datetime | None) -> dt.datetime:
    """``instant`` with its zone, UTC where it has none; now for None."""
    if instant is None:
        return dt.datetime.now(dt.timezone.utc)
    return instant if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class ScoreStore:
    """The write log under the folder ``log`` and, with ``client``, a
    key-value server that gets every write before the log does."""

    log: str
    client: Callable[[], StoreClient] | None = None
    chunk_size: int = 1000

    def _epochs(self, spark: SparkSession) -> list[int]:
        """Numbers of the log's epochs; a snapshot begins a new one."""
        return sorted(int(e.name.removeprefix("epoch=")) for e in files.list_dir(spark, self.log) if e.name.startswith("epoch="))

    def _snapshots(self, spark: SparkSession) -> list[tuple[int, dt.datetime, str]]:
        """Epoch, instant and folder of every finished snapshot."""
        found = []
        for e in files.list_dir(spark, f"{self.log.rstrip('/')}/_snapshots"):
            if files.exists(spark, f"{e.path}/_SUCCESS"):
                epoch, micros = map(int, e.name.split("-"))
                found.append((epoch, _EPOCH + dt.timedelta(microseconds=micros), e.path))
        return sorted(found)

    def write(self, records: DataFrame, job: str, batch_id: int | Column, written_at: Column | None = None) -> None:
        """Upsert a job's records (key, member, score, ttl_seconds).

        Each job has a folder of its own in the log's present epoch, partitioned
        by ``batch_id``: jobs can write at the same time, and a repeated batch
        replaces its own writes only. Repeated after a snapshot, it sets the same
        scores again."""
        timed = records.select(
            "key",
            "member",
            "score",
            "ttl_seconds",
            (F.current_timestamp() if written_at is None else written_at).alias("written_at"),
            (F.lit(batch_id) if isinstance(batch_id, int) else batch_id).cast("bigint").alias("batch_id"),
        )
        if self.client is not None:
            timed = export_scores(timed, self.client, self.chunk_size)
        (
            timed.withColumn("score", _score_text())
            .withColumn("write_id", F.monotonically_increasing_id())
            .select(*SCORE_WRITE_SCHEMA.names)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.log.rstrip('/')}/epoch={max(self._epochs(records.sparkSession), default=0)}/job={job}")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """All writes of all jobs; none before the first."""
        files.mkdirs(spark, self.log)
        return spark.read.schema(SCORE_WRITE_SCHEMA).parquet(self.log).select(*SCORE_WRITE_SCHEMA.names)

    def _since_snapshot(self, spark: SparkSession, as_of: dt.datetime) -> DataFrame:
        """The latest snapshot up to ``as_of`` and the writes after it, as writes.

        A write that was under way during a snapshot lands in the epoch before
        it, so that one is read as well; older epochs are not even listed."""
        taken = [s for s in self._snapshots(spark) if s[1] <= as_of]
        if not taken:
            return self.read(spark).drop("batch_id").withColumn("expires_at", F.lit(None).cast("timestamp"))
        epoch, _, folder = taken[-1]
        columns = ["write_id", "key", "member", "score", "ttl_seconds", "written_at", "expires_at"]
        later = [f"{self.log.rstrip('/')}/epoch={e}" for e in self._epochs(spark) if e >= epoch - 1]
        writes = spark.read.option("basePath", self.log).schema(SCORE_WRITE_SCHEMA).parquet(*later).withColumn("expires_at", F.lit(None).cast("timestamp"))
        held = spark.read.schema(_SNAPSHOT_SCHEMA).parquet(folder).withColumn("ttl_seconds", F.lit(None).cast("int"))
        return held.select(*columns).unionByName(writes.select(*columns))

    def state(self, spark: SparkSession, as_of: dt.datetime | None = None) -> DataFrame:
        """What the store holds at ``as_of``, by default now (``serving.store_state``)."""
        as_of = _aware(as_of)
        return serving.store_state(self._since_snapshot(spark, as_of), as_of)

    def snapshot(self, spark: SparkSession) -> None:
        """Save what the store holds now, so that later answers need no older writes.

        Take snapshots one at a time. Writers may go on meanwhile, as long as none
        takes longer than the time between two snapshots."""
        epoch = max(self._epochs(spark), default=0) + 1
        files.mkdirs(spark, f"{self.log.rstrip('/')}/epoch={epoch}")
        now = _aware(None)
        held = serving.store_snapshot(self._since_snapshot(spark, now), now)
        micros = (now - _EPOCH) // dt.timedelta(microseconds=1)
        held.write.mode("errorifexists").parquet(f"{self.log.rstrip('/')}/_snapshots/{epoch}-{micros}")


class RedisStyleClient:
    """Adapter for a redis-py style connection: ``pref:`` keys are hashes
    (HSET), ``cat:`` keys sorted sets (ZADD); every write renews the whole
    key's expiry. One pipeline per chunk."""

    def __init__(self, connection: Any):
        self._conn = connection

    def write_records(self, records: list[Record]) -> None:
        pipe = self._conn.pipeline()
        for key, member, score, ttl in records:
            # Whole totals are stored as whole numbers ('35', not '35.0').
            value = int(score) if score is not None and float(score).is_integer() else score
            if key.startswith("pref:"):
                pipe.hset(key, member, value)
            else:
                pipe.zadd(key, {member: value})
            pipe.expire(key, ttl)
        pipe.execute()

    def read_records(self, members: list[tuple[str, str]]) -> list[float | None]:
        """Scores of (key, member) pairs, None for those that the server lacks."""
        pipe = self._conn.pipeline()
        for key, member in members:
            (pipe.hget if key.startswith("pref:") else pipe.zscore)(key, member)
        return [None if value is None else float(value) for value in pipe.execute()]

    def close(self) -> None:
        close = getattr(self._conn, "close", None)
        if close is not None:
            close()


class FolderClient:
    """A key-value store in a shared folder, for deployments without a server.

    Every call adds a Parquet file, so clients in many tasks can write at once;
    the last write of a member holds. ``read_folder`` reads the store."""

    def __init__(self, folder: str):
        uri = re.sub("^file:/+", "file:///", folder)
        self._system, self._folder = pa.fs.FileSystem.from_uri(uri)
        self._system.create_dir(self._folder)

    def write_records(self, records: list[Record]) -> None:
        if not records:
            return
        table = pa.Table.from_arrays([*map(pa.array, zip(*records)), pa.array([time.time_ns()] * len(records))], [*_RECORD_FIELDS, "sent_at"])
        pq.write_table(table, f"{self._folder}/{time.time_ns()}-{uuid.uuid4().hex}.parquet", filesystem=self._system)

    def close(self) -> None:
        return None


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """What the ``FolderClient``s of a folder have stored: key, member, score, ttl_seconds."""
    files.mkdirs(spark, folder)
    written = spark.read.schema("key string, member string, score double, ttl_seconds bigint, sent_at bigint").parquet(folder)
    last = F.max(F.struct("sent_at", "score", "ttl_seconds")).alias("_last")
    return written.groupBy("key", "member").agg(last).select("key", "member", "_last.score", F.col("_last.ttl_seconds").cast("int").alias("ttl_seconds"))


def read_back(records: DataFrame, client_factory: Callable[[], Any], chunk_size: int = 1000) -> DataFrame:
    """The members of ``records`` (key, member) as a server holds them: key, member, score, null where it has none.

    The client's ``read_records`` takes a list of (key, member) and returns their scores."""
    ship_package(records.sparkSession)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        try:
            for batch in batches:
                for at in range(0, batch.num_rows, chunk_size):
                    chunk = batch.slice(at, chunk_size)
                    scores = client.read_records(list(zip(*(c.to_pylist() for c in chunk.columns))))
                    yield pa.RecordBatch.from_arrays([*chunk.columns, pa.array(scores, pa.float64())], ["key", "member", "score"])
        finally:
            client.close()

    return records.select("key", "member").mapInArrow(ask, "key string, member string, score double")


def confirm_delivery(sent: DataFrame, held: DataFrame) -> DataFrame:
    """``sent`` (key, member, score and more), if a store that ``held`` describes has every
    record with its score. Otherwise reading the result fails and names a lost one."""
    there = held.select("key", "member", F.col("score").cast("double").alias("_held"))
    same = F.col("_held").eqNullSafe(F.col("score").cast("double"))
    lost = F.concat(F.lit("the store did not keep "), "key", F.lit(" "), "member")
    confirmed = F.when(same, F.col("key")).otherwise(F.raise_error(lost).cast("string"))
    return sent.join(there, ["key", "member"], "left").withColumn("key", confirmed).drop("_held")
