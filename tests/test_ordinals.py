"""Distributed positions and occurrences against plain enumeration, including a hot key."""

from pyspark.sql import functions as F

from tidemark.operators.ordinals import occurrences, positions
from tidemark.operators.skew import hot_keys


def test_positions_follow_order(spark):
    df = spark.range(0, 5000).select(F.concat(F.lit("f"), (F.col("id") % 7).cast("string")).alias("f"),
                                     (F.col("id") * 13 % 5000).alias("r"))
    got = positions(df, ["f", "r"]).collect()
    expected = {(r.f, r.r): i for i, r in enumerate(sorted(df.collect(), key=lambda r: (r.f, r.r)))}
    assert {(r.f, r.r): r._pos for r in got} == expected


def test_occurrences_with_a_hot_and_a_null_key(spark):
    # A third of the rows share one key; NULL keys form one group.
    data = [("hot" if i % 3 == 0 else (None if i % 11 == 0 else f"k{i % 50}"), i) for i in range(3000)]
    df = spark.createDataFrame(data, "k string, o long")
    got = {r.o: r._occ for r in occurrences(df, ["k"], ["o"]).collect()}
    seen = {}
    for k, o in sorted(data, key=lambda x: x[1]):
        seen[k] = seen.get(k, 0) + 1
        assert got[o] == seen[k]


def test_positions_are_a_permutation_at_scale(spark):
    # Enough rows and partitions that range bounds come from real sampling.
    df = spark.range(0, 300_000, numPartitions=12).select(
        (F.col("id") % 97).alias("k"), (F.col("id") * 7919 % 300_000).alias("o"))
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        got = positions(df, ["k", "o"]).agg(
            F.min("_pos").alias("lo"), F.max("_pos").alias("hi"), F.countDistinct("_pos").alias("n")).first()
        firsts = occurrences(df, ["k"], ["o"]).where(F.col("_occ") == 1).count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert (got.lo, got.hi, got.n) == (0, 299_999, 300_000)
    assert firsts == 97


def test_salted_join_equals_plain_join(spark):
    from tidemark.operators.skew import salted_join

    # A third of the rows carry one key, some carry NULL.
    big = spark.range(0, 20_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 17 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 400).cast("string"))).alias("k"), "id")
    side = spark.createDataFrame([("hot", 1), ("k1", 2), ("k2", 3), ("absent", 4)], "sk string, v int")
    assert ("hot",) in hot_keys(big, ["k"])
    plain = sorted((tuple(r) for r in big.join(side, big.k == side.sk, "left").collect()), key=repr)
    salted = sorted((tuple(r) for r in salted_join(big, side, ["k"], ["sk"], "left").collect()), key=repr)
    assert plain == salted and len(salted) == 20_000


def test_salted_join_without_broadcast(spark):
    from tidemark.operators.skew import salted_join

    big = spark.range(0, 5000).select(F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"), "id")
    side = spark.createDataFrame([("hot", 1), ("3", 2)], "sk string, v int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = sorted((tuple(r) for r in salted_join(big, side, ["k"], ["sk"], "left").collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plain = sorted((tuple(r) for r in big.join(side, big.k == side.sk, "left").collect()), key=repr)
    assert salted == plain


def test_numbered_rows_are_stored_by_column(spark):
    numbered = positions(spark.createDataFrame([("b",), ("a",), ("c",)], "k string"), ["k"])
    assert sorted((r["_pos"], r["k"]) for r in numbered.collect()) == [(0, "a"), (1, "b"), (2, "c")]
    assert numbered.inputFiles()


def test_small_side_is_broadcast_below_a_low_threshold(spark):
    from tidemark.operators.skew import salted_join

    big = spark.range(0, 5000).select((F.col("id") % 50).cast("string").alias("k"), "id")
    side = spark.range(0, 40).select(F.col("id").cast("string").alias("sk"), F.col("id").alias("v"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1b")
    try:
        joined = salted_join(big, side, ["k"], ["sk"], "left")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert joined.where("v is not null").count() == 4000 and joined.count() == 5000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_frequent_keys_are_hot(spark):
    rows = spark.range(4000).selectExpr("if(id % 10 = 0, 'often', if(id % 10 = 1, null, concat('k', id))) as k")
    assert sorted(map(str, hot_keys(rows, ["k"]))) == ["('often',)", "(None,)"]
    assert hot_keys(rows.where("k like 'k%'"), ["k"], min_share=0.005) == []
    assert hot_keys(rows.limit(0), ["k"]) == []
