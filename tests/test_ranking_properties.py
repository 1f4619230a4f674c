"""Distributed ranking numbering against a single window, over generated
rows (made up for the test)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickflow.operators import ranking
from tests.helpers import multiset

rows = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "warm", "", None]), st.integers(-5, 5)),
    min_size=1,
    max_size=300,
)


@settings(max_examples=12, deadline=None)
@given(rows, st.integers(1, 9))
def test_ordered_positions_match_a_window(spark, data, parts):
    df = spark.createDataFrame(
        [(cat, f"p{i}", score) for i, (cat, score) in enumerate(data)],
        "category_code string, product_id string, pop_score bigint",
    )
    order = [F.col("pop_score").desc(), F.col("product_id").desc()]
    spread = ranking.ordered_positions(df, ["category_code"], order, parts=parts)
    window = ranking.with_rank(df, ["category_code"], order, name="position")
    assert multiset(spread.collect()) == multiset(window.collect())


def test_positions_of_many_rows_with_another_column(spark):
    rows = spark.range(200_000).selectExpr("id % 3 as g", "cast(hash(id) as bigint) * 200000 + id as s", "md5(cast(id as string)) as other")
    placed = ranking.ordered_positions(rows, ["g"], [F.col("s")])
    plain = F.row_number().over(Window.partitionBy("g").orderBy("s"))
    wrong = placed.withColumn("want", plain).agg(F.count("*"), F.count_if(F.col("want") != F.col("position"))).first()
    assert tuple(wrong) == (200_000, 0)
