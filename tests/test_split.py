import hashlib

from pyspark.sql import functions as F

from tidewise.functions.split import key_fraction
from tidewise.operators.split import keyed_split, random_split, with_keyed_split, with_random_split


def expected_u(key, seed=42):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32


def test_key_fraction_matches_md5_rule(spark):
    keys = [1, 2, 3, 889, 10 ** 12, -5]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = [r["u"] for r in df.select(key_fraction("k").alias("u")).collect()]
    assert got == [expected_u(k) for k in keys]


def test_keyed_split_independent_of_partitioning(spark):
    df = spark.range(1, 3001).withColumnRenamed("id", "k")
    sides = []
    for n in (1, 7):
        train, test = keyed_split(df.repartition(n), "k")
        sides.append((sorted(r.k for r in train.collect()), sorted(r.k for r in test.collect())))
    assert sides[0] == sides[1]
    train, test = sides[0]
    assert not set(train) & set(test) and len(train) + len(test) == 3000
    assert abs(len(test) / 3000 - 0.2) < 0.03


def test_repeated_keys_fall_on_one_side(spark):
    df = spark.createDataFrame([(k,) for k in [5, 5, 5, 6, 6]], "k bigint")
    flags = {r.k: set() for r in df.collect()}
    for r in with_keyed_split(df, "k").collect():
        flags[r.k].add(r.held_out)
    assert all(len(v) == 1 for v in flags.values())


def test_random_split_covers_every_row_once(spark):
    df = spark.range(0, 2000)
    train, test = random_split(df)
    assert train.count() + test.count() == 2000
    assert train.join(test, "id").count() == 0
    assert df.select(F.count("*")).first()[0] == 2000


def test_random_side_is_drawn_for_each_row(spark):
    rows = with_random_split(spark.range(0, 20_000, 1, 3).select((F.col("id") % 5000).alias("k"))).collect()
    assert len(rows) == 20_000
    assert abs(sum(r["held_out"] for r in rows) / 20_000 - 0.2) <= 4 * (0.16 / 20_000) ** 0.5
