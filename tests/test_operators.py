"""Dense ids and the skew-splitting ordered operators against brute-force versions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.functions import int_div
from playmart.operators.ids import assign_dense_ids
from playmart.operators.sequence import number_in_group, previous_in_group


def _rows(n=600, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # one heavy group ("hot") with half the rows, repeats, and a few NULL values
        g = "hot" if i % 2 == 0 else (None if i % 11 == 1 else f"u{rnd.randint(0, 20)}")
        ts = rnd.randint(0, 20) * 1_800_000 + rnd.choice([0, 0, 1])
        v = None if i % 37 == 0 else rnd.choice(["a", "b", "c"])
        out.append((g, ts, v, i))
    out.extend(out[:10])
    return out


def test_dense_ids_are_positions_under_any_partitioning(spark):
    df = spark.createDataFrame(_rows(), "g string, ts long, v string, i long")
    order = ["ts", "g", "v", "i"]
    def nulls_first(x):
        return (x is not None, x if x is not None else "")

    expected = sorted(df.collect(), key=lambda r: (r.ts, nulls_first(r.g), nulls_first(r.v), r.i))
    for parts in (1, 3, 7):
        got = assign_dense_ids(df.repartition(parts), order, "id", start=5,
                               num_partitions=parts + 1).orderBy("id").collect()
        assert [r.id for r in got] == list(range(5, 5 + len(expected)))
        assert [tuple(r)[1:] for r in got] == [tuple(r) for r in expected]


def test_previous_in_group_matches_a_plain_window(spark):
    df = spark.createDataFrame(_rows(), "g string, ts long, v string, i long")
    got = previous_in_group(df, ["g"], ["ts", "i"], ["v", "ts"],
                            int_div(F.col("ts"), 3_600_000)).collect()
    w = Window.partitionBy("g").orderBy("ts", "i")
    brute = df.select("*", F.lag("v").over(w).alias("prev_v"),
                      F.lag("ts").over(w).alias("prev_ts")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, brute), key=str)


def test_number_in_group_matches_row_number(spark):
    df = spark.createDataFrame(_rows(), "g string, ts long, v string, i long")
    got = number_in_group(df, ["g"], ["ts", "i"], int_div(F.col("ts"), 3_600_000), "rn").collect()
    w = Window.partitionBy("g").orderBy("ts", "i")
    brute = df.select("*", F.row_number().over(w).cast("bigint").alias("rn")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, brute), key=str)


def test_salted_play_join_equals_the_plain_join(spark, data_root):
    from playmart.operators import star
    from playmart.sources import tables

    for folder in ("sf0.001", "odd"):
        d = f"{data_root}/{folder}"
        events, catalog = tables.listen_log(spark, d), tables.song_catalog(spark, d)
        plain = star.songplay_rows(events, catalog, salt=False)
        salted = star.songplay_rows(events, catalog, salt=True)
        assert sorted(map(tuple, salted.collect()), key=repr) == \
            sorted(map(tuple, plain.collect()), key=repr)


def test_ordered_rows_are_stored_compressed(spark):
    numbered = assign_dense_ids(spark.range(50).selectExpr("id % 7 AS a", "id AS b"), ["a", "b"], "n")
    assert any("ordered_rows" in file for file in numbered.inputFiles())
    assert [r.n for r in numbered.orderBy("a", "b").collect()] == list(range(50))
