"""The sliced neighbour computation equals a plain window over the whole key."""
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shiftwatch.operators.sequence import ordered_neighbours


def test_matches_unsliced_window(spark):
    rnd = random.Random(7)
    rows = []
    for key in range(5):
        n = 400 if key == 0 else rnd.randint(0, 30)  # key 0 is a hot key
        for i in range(n):
            rows.append((key, rnd.randint(0, 200), i + key * 1000, rnd.choice("ab")))
    df = spark.createDataFrame(rows, "k long, t long, id long, v string")
    got = ordered_neighbours(
        df, ["k"], ["t", "id"], F.floor(F.col("t") / 7), ["id", "v"], prev=True, next=True, ordinal=True
    )
    w = Window.partitionBy("k").orderBy("t", "id")
    exp = df.select(
        "k", "t", "id", "v",
        F.lag("id").over(w).alias("prev_id"), F.lag("v").over(w).alias("prev_v"),
        F.lead("id").over(w).alias("next_id"), F.lead("v").over(w).alias("next_v"),
        F.row_number().over(w).cast("long").alias("ordinal"),
        F.count(F.lit(1)).over(Window.partitionBy("k")).alias("key_rows"),
    )
    cols = ["k", "t", "id", "v", "prev_id", "prev_v", "next_id", "next_v", "ordinal", "key_rows"]
    assert sorted(got.select(*cols).collect()) == sorted(exp.select(*cols).collect())


def test_dedupe_inside_the_shuffle(spark):
    rows = [(1, 5, 10, "a"), (1, 5, 10, "a"), (1, 9, 11, "b"), (2, 1, 12, "a")]
    df = spark.createDataFrame(rows, "k long, t long, id long, v string")
    got = ordered_neighbours(df, ["k"], ["t", "id"], F.col("t"), ["id"], dedupe_on=["id"]).orderBy("id").collect()
    assert [(r.id, r.prev_id) for r in got] == [(10, None), (11, 10), (12, None)]
