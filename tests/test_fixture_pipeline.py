"""The hand-sized pipeline fixture: 15 archive rows run through the replay
checks, enrichment, dedup, live scores, daily history and the rankings."""

import datetime as dt

import pytest

from clickflow.operators import dedup, enrich, history, ingest, ranking, scores
from tests.helpers import archive_rows, multiset

RUN_DATE = dt.date(2019, 10, 4)

# Made-up shop events for the test.
ROWS = [
    ("2019-09-30 01:00:00 UTC", "purchase", "10", "electronics.phone", "u1"),
    ("2019-10-01 00:00:05 UTC", "cart", "10", "electronics.phone", "u1"),
    ("2019-10-02 00:09:59 UTC", "view", "9", "electronics.audio.headphone", "u1"),
    ("2019-10-02 01:00:00 UTC", "remove_from_cart", "21", None, "u2"),
    ("2019-10-03 00:10:00 UTC", "purchase", "9", "electronics.audio.headphone", "u1"),
    ("2019-10-03 00:10:00 UTC", "purchase", "9", "electronics.audio.headphone", "u1"),
    ("2019-10-03 01:00:00 UTC", "remove_from_cart", "20", "", "u1"),
    ("2019-10-03 02:59:59 UTC", "wishlist", "30", "appliances", "u2"),
    ("2019-10-04 00:01:00 UTC", "view", "10", "electronics.phone", "u1"),
    ("2019-10-04 00:02:00 UTC", "view", "9", "electronics.audio.headphone", "u2"),
    ("2019-10-04 00:03:00 UTC", "cart", "40", "furniture.bed", "u1"),
    ("2019-10-04 00:09:59 UTC", "view", "50", "apparel.shoes", "u1"),
    ("2019-10-04 03:00:00 UTC", "purchase", "10", "electronics.phone", "u2"),
    ("", "view", "10", "electronics.phone", "u2"),
    ("not a time", "view", "10", "electronics.phone", "u2"),
]


@pytest.fixture(scope="module")
def sent(spark):
    raw = archive_rows(
        spark,
        [
            {
                "event_time": t,
                "event_type": e,
                "product_id": p,
                "category_id": "1",
                "category_code": c,
                "user_id": u,
                "user_session": "s2" if i == 5 else "s1",
            }
            for i, (t, e, p, c, u) in enumerate(ROWS)
        ],
    )
    kept = ingest.sample_hours(ingest.valid_event_times(ingest.drop_missing_time(raw)))
    return enrich.enrich(kept).cache()


@pytest.fixture(scope="module")
def refined(sent):
    return dedup.deduplicate(sent).cache()


def test_row_counts(sent, refined):
    assert sent.count() == 12
    assert refined.count() == 11


def test_live_preferences(sent):
    got = {(r.user_id, r.category_code): r.total_score for r in scores.user_category_scores(sent).collect()}
    assert got == {
        ("u1", "electronics"): 35,
        ("u1", "furniture"): 3,
        ("u1", "apparel"): 1,
        ("u1", "accessories"): -3,
        ("u2", "electronics"): 1,
        ("u2", "appliances"): 0,
        ("u2", "accessories"): -3,
    }


def test_decayed_preferences(refined):
    got = {(r.user_id, r.category_code): r.final_score for r in history.decayed_preferences(refined, RUN_DATE).collect()}
    assert got == {
        ("u1", "electronics"): 11.9,
        ("u1", "accessories"): -3.0,
        ("u2", "appliances"): 0.0,
        ("u2", "accessories"): -2.1,
    }


def test_daily_product_scores(refined):
    got = {(r.category_code, r.product_id): r.daily_score for r in history.daily_product_scores(refined, RUN_DATE).collect()}
    assert got == {("electronics", "9"): 10, ("appliances", "30"): 0, ("accessories", "20"): -3}


def test_top_categories(sent, refined):
    blended = ranking.blend_preferences(sent, refined, RUN_DATE)
    got = sorted((r.user_id, r.rank, r.category_code, r.score) for r in ranking.top_categories(blended).collect())
    assert got == [
        ("u1", 1, "electronics", 46),
        ("u1", 2, "furniture", 3),
        ("u1", 3, "apparel", 1),
        ("u2", 1, "electronics", 1),
        ("u2", 2, "appliances", 0),
        ("u2", 3, "accessories", -5),
    ]


def test_blend_matches_blend_of_score_tables(sent, refined):
    fused = ranking.blend_preferences(sent, refined, RUN_DATE)
    separate = ranking.blend_scores(history.decayed_preferences(refined, RUN_DATE), scores.user_category_scores(sent))
    assert sorted(fused.collect()) == sorted(separate.collect())


def test_top_products(sent):
    got = sorted(
        (r.category_code, r.rank, r.product_id, r.score) for r in ranking.top_products(scores.product_scores(sent)).collect()
    )
    assert got == [
        ("accessories", 1, "21", -3),
        ("accessories", 2, "20", -3),
        ("apparel", 1, "50", 1),
        ("appliances", 1, "30", 0),
        ("electronics", 1, "9", 22),
        ("electronics", 2, "10", 14),
        ("furniture", 1, "40", 3),
    ]


def test_ten_views_at_age_three_sum_exactly(spark):
    raw = archive_rows(
        spark,
        [
            {"event_time": f"2019-10-01 00:00:0{i} UTC", "event_type": "view", "product_id": "1", "user_id": "u"}
            for i in range(10)
        ],
    )
    refined = dedup.deduplicate(enrich.enrich(raw))
    row = history.decayed_preferences(refined, RUN_DATE).first()
    assert row.final_score == 4.0
    blended = ranking.blend_preferences(refined.limit(0), refined, RUN_DATE).first()
    assert blended.score == 4


def test_backfill_equals_day_by_day(refined):
    first, last = dt.date(2019, 9, 30), dt.date(2019, 10, 6)
    fanned = history.backfill_history(refined, first, last).collect()
    day = first
    while day <= last:
        one = {(r.user_id, r.category_code): r.final_score for r in history.decayed_preferences(refined, day).collect()}
        assert {(r.user_id, r.category_code): r.final_score for r in fanned if r.run_date == day} == one
        products = {
            (r.category_code, r.product_id): r.daily_score for r in history.daily_product_scores(refined, day).collect()
        }
        backfilled = history.backfill_product_scores(refined, day, day).collect()
        assert {(r.category_code, r.product_id): r.daily_score for r in backfilled} == products
        day += dt.timedelta(days=1)


def test_batch_counts(refined):
    row = history.batch_counts(
        history.decayed_preferences(refined, RUN_DATE), history.daily_product_scores(refined, RUN_DATE)
    ).first()
    assert (row.preference_rows, row.product_rows) == (4, 3)


def test_list_categories_fallback(spark, sent):
    empty = scores.product_scores(sent.limit(0))
    got = [tuple(r) for r in ranking.list_categories(ranking.active_categories(empty)).orderBy("position").collect()]
    assert got == [(1, "electronics"), (2, "appliances")]
    full = [tuple(r) for r in ranking.list_categories(ranking.active_categories(scores.product_scores(sent))).orderBy("position").collect()]
    assert full == [(1, "accessories"), (2, "apparel"), (3, "appliances"), (4, "electronics"), (5, "furniture")]


def test_preference_shares_sum_to_one(sent, refined):
    top = ranking.top_categories(ranking.blend_preferences(sent, refined, RUN_DATE))
    rows = ranking.preference_shares(top).collect()
    for user in ("u1", "u2"):
        shares = [r.share for r in rows if r.user_id == user and r.share is not None]
        assert abs(sum(shares) - 1.0) < 1e-12
    assert all(r.share is None for r in rows if r.score <= 0)


def test_maps_and_arrays(sent):
    maps = {r.user_id: r.scores for r in ranking.preference_maps(scores.user_category_scores(sent)).collect()}
    assert maps["u2"] == {"electronics": 1, "appliances": 0, "accessories": -3}
    arrays = {r.category_code: [tuple(p) for p in r.products] for r in ranking.ranking_arrays(scores.product_scores(sent)).collect()}
    assert arrays["electronics"] == [("9", 22), ("10", 14)]
    assert arrays["accessories"] == [("21", -3), ("20", -3)]


def test_dedup_is_idempotent(refined):
    again = dedup.deduplicate(refined)
    assert sorted(again.collect()) == sorted(refined.collect())


def test_map_view_blend_equals_row_blend(spark, sent, refined):
    from pyspark.sql import functions as F

    live = ranking.preference_maps(scores.user_category_scores(sent)).withColumnRenamed("scores", "live")
    hist = ranking.preference_maps(
        history.decayed_preferences(refined, RUN_DATE)
        .select("user_id", "category_code", F.col("final_score").cast("bigint").alias("total_score"))
    ).withColumnRenamed("scores", "hist")
    maps = live.join(hist, "user_id", "full").select(
        "user_id",
        ranking.add_maps(
            F.coalesce("live", F.create_map().cast("map<string,bigint>")),
            F.coalesce("hist", F.create_map().cast("map<string,bigint>")),
        ).alias("m"),
    )
    from_maps = {(r.user_id, k, v) for r in maps.collect() for k, v in r.m.items()}
    rows = {tuple(r) for r in ranking.blend_preferences(sent, refined, RUN_DATE).collect()}
    assert from_maps == rows


def test_ordered_positions_equal_a_window(spark):
    import random

    from pyspark.sql import functions as F

    rng = random.Random(7)
    rows = [(rng.choice(["big"] * 8 + ["small", None]), f"p{i}", rng.randrange(-3, 4)) for i in range(500)]
    df = spark.createDataFrame(rows, "category_code string, product_id string, pop_score bigint")
    order = [F.col("pop_score").desc(), F.col("product_id").desc()]
    spread = ranking.ordered_positions(df, ["category_code"], order, parts=7)
    window = ranking.with_rank(df, ["category_code"], order, name="position")
    assert multiset(spread.collect()) == multiset(window.collect())
    overall = ranking.ordered_positions(df, [], [F.col("product_id").asc()], parts=5)
    assert sorted(r.position for r in overall.collect()) == list(range(1, 501))
