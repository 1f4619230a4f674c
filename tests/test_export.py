"""Store export through a client per partition, in bounded chunks."""

import datetime as dt
import json
import os
import uuid

import pytest

from clickflow.operators import serving
from clickflow.plans.store import store_restore
from clickflow.sinks.export import FolderClient, RedisStyleClient, ScoreStore, confirm_delivery, read_back
from tests.helpers import multiset


class RecordingPipeline:
    def __init__(self, log):
        self.log = log
        self.pending = []

    def hset(self, key, member, score):
        self.pending.append(("hset", key, member, score))

    def zadd(self, key, mapping):
        self.pending.append(("zadd", key, mapping))

    def expire(self, key, ttl):
        self.pending.append(("expire", key, ttl))

    def execute(self):
        self.log.append(list(self.pending))
        self.pending = []


class RecordingConnection:
    def __init__(self):
        self.log = []

    def pipeline(self):
        return RecordingPipeline(self.log)


def test_redis_style_client_uses_hashes_and_sorted_sets():
    conn = RecordingConnection()
    client = RedisStyleClient(conn)
    client.write_records(
        [
            ("pref:user:u:today", "a", 3.0, 86400),
            ("cat:rank:x:today", "9", 4.0, 86400),
            ("pref:user:u:history", "b", 11.9, 172800),
        ]
    )
    assert conn.log == [
        [
            ("hset", "pref:user:u:today", "a", 3),
            ("expire", "pref:user:u:today", 86400),
            ("zadd", "cat:rank:x:today", {"9": 4}),
            ("expire", "cat:rank:x:today", 86400),
            ("hset", "pref:user:u:history", "b", 11.9),
            ("expire", "pref:user:u:history", 172800),
        ]
    ]
    assert isinstance(conn.log[0][0][3], int)


def test_export_in_chunks(spark, scratch):
    rows = [(f"pref:user:{i % 7}:today", f"c{i}", i / 2, 86400) for i in range(103)]
    records = spark.createDataFrame(rows, "key string, member string, score double, ttl_seconds int").repartition(3)
    folder = os.path.join(scratch, "server")
    os.makedirs(folder)

    class Server:
        """Keeps each call in a file of its own."""

        def write_records(self, records):
            with open(os.path.join(folder, f"{uuid.uuid4().hex}.json"), "w") as out:
                json.dump(records, out)

        def close(self):
            pass

    store = ScoreStore(f"{scratch}/log", Server, chunk_size=10)
    store.write(records, "test", 1)
    calls = [json.load(open(os.path.join(folder, name))) for name in os.listdir(folder)]
    assert sorted(tuple(r) for call in calls for r in call) == sorted(rows)
    assert max(map(len, calls)) <= 10
    logged = store.read(spark).collect()
    assert sorted((r.key, r.member, float(r.score), r.ttl_seconds) for r in logged) == sorted(rows)
    assert {r.score for r in logged if r.member in ("c2", "c3")} == {"1", "1.5"}


def test_repeated_batch_replaces_its_own_writes(spark, scratch):
    store = ScoreStore(f"{scratch}/log")
    assert store.read(spark).count() == 0

    def write(job, batch, score):
        rows = [("pref:user:u:today", "a", score, 86400)]
        store.write(spark.createDataFrame(rows, "key string, member string, score double, ttl_seconds int"), job, batch)

    write("one", 1, 1.0)
    write("one", 2, 2.0)
    write("two", 1, 3.0)
    write("one", 1, 4.0)
    assert sorted((r.batch_id, r.score) for r in store.read(spark).collect()) == [(1, "3"), (1, "4"), (2, "2")]


def test_a_lost_record_fails_the_restore(spark, data_dir):
    class Forgetful(FolderClient):
        """Loses the first record of every call."""

        def write_records(self, records):
            FolderClient.write_records(self, records[1:])

    with pytest.raises(Exception, match="the store did not keep"):
        store_restore(spark, os.path.join(data_dir, "sf0.001"), Forgetful).collect()


def test_read_back_through_the_client(spark):
    class Connection:
        """Holds one made-up score."""

        def pipeline(self):
            self.found = []
            return self

        def hget(self, key, member):
            self.found.append(b"2.5" if (key, member) == ("pref:user:u:today", "a") else None)

        zscore = hget

        def execute(self):
            return self.found

    rows = [("pref:user:u:today", "a", 2.5), ("cat:rank:x:today", "9", 1.0)]
    sent = spark.createDataFrame(rows, "key string, member string, score double")
    held = read_back(sent, lambda: RedisStyleClient(Connection()))
    assert sorted((r.member, r.score) for r in held.collect()) == [("9", None), ("a", 2.5)]
    assert confirm_delivery(sent.limit(1), held).count() == 1
    with pytest.raises(Exception, match="did not keep cat:rank:x:today 9"):
        confirm_delivery(sent, held).collect()


def test_snapshots_stand_for_older_writes(spark, scratch):
    store = ScoreStore(f"{scratch}/log")

    def write(batch, rows):
        store.write(spark.createDataFrame([(*r, 3600) for r in rows], "key string, member string, score double, ttl_seconds int"), "live", batch)

    write(0, [("k", "a", 1.0), ("k", "b", 2.0)])
    store.snapshot(spark)
    write(1, [("k", "b", 3.0)])
    store.snapshot(spark)
    write(2, [("k", "c", 4.0), ("other", "a", 5.0)])
    got = store.state(spark)
    assert sorted((r.key, r.member, r.score) for r in got.collect()) == [("k", "a", "1"), ("k", "b", "3"), ("k", "c", "4"), ("other", "a", "5")]
    assert not any("epoch=0/" in f for f in got.inputFiles()) and any("_snapshots" in f for f in got.inputFiles())
    now = dt.datetime.now(dt.timezone.utc)
    assert multiset(got.collect()) == multiset(serving.store_state(store.read(spark), now).collect())
    assert store.state(spark, now + dt.timedelta(hours=2)).count() == 0
