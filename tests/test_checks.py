import random

from pyspark.sql import types as T

from tidewise.operators import checks
from tidewise.plans import quality

NAN = float("nan")


def _rows(df):
    return {(r["rule"], r["column_name"]): (r["violations"], r["passed"]) for r in df.collect()}


def passengers(spark, rows):
    schema = T.StructType([
        T.StructField("PassengerId", T.LongType()), T.StructField("Survived", T.IntegerType()),
        T.StructField("Pclass", T.IntegerType()), T.StructField("Name", T.StringType()),
        T.StructField("Sex", T.StringType()), T.StructField("Age", T.DoubleType()),
        T.StructField("SibSp", T.IntegerType()), T.StructField("Parch", T.IntegerType()),
        T.StructField("Fare", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)


def test_allowed_values_count_nulls_nan_and_case_variants(spark):
    df = passengers(spark, [
        (1, 0, 3, "A, Mr. B", "male", 22.0, 1, 0, 7.25),
        (2, 1, 1, "C, Mrs. D", "Male", 38.0, 1, 0, 71.28),
        (3, None, 4, "E, Miss. F", " female", None, 0, 0, 7.9),
        (4, 2, None, "G, Mr. H", None, 30.0, 0, 0, 8.0),
    ])
    got = _rows(checks.run_rules(df, checks.allowed_rules(quality.ALLOWED)))
    assert got[("allowed", "Survived")] == (2, False)
    assert got[("allowed", "Pclass")] == (2, False)
    assert got[("allowed", "Sex")] == (3, False)


def test_text_rules_substring_and_null(spark):
    df = passengers(spark, [
        (1, 0, 3, "A, Mr. B", "male", 1.0, 0, 0, 1.0),
        (2, 0, 3, "Mrkel, Dr. B", "male", 1.0, 0, 0, 1.0),   # 'Mr' as a substring counts
        (3, 0, 3, "No punctuation", "male", 1.0, 0, 0, 1.0),
        (4, 0, 3, None, "male", 1.0, 0, 0, 1.0),
    ])
    got = _rows(checks.run_rules(df, checks.text_rules("Name", (",", "."), ("Mr", "Mrs", "Miss"))))
    assert got[("punctuation", "Name")] == (2, False)
    assert got[("known_title", "Name")] == (2, False)


def test_range_rules_nan_always_violates(spark):
    df = passengers(spark, [
        (1, 0, 3, "A, Mr. B", "male", None, 0, 0, 0.0),
        (2, 0, 3, "A, Mr. B", "male", NAN, -1, 0, NAN),
        (3, 0, 3, "A, Mr. B", "male", 150.0, 0, None, -2.0),
        (4, 0, 3, "A, Mr. B", "male", 100.0, 0, 0, None),
    ])
    got = _rows(checks.run_rules(df, checks.range_rules(quality.RANGES)))
    assert got[("range", "Age")] == (2, False)
    assert got[("range", "Fare")] == (3, False)
    assert got[("range", "SibSp")] == (1, False)
    assert got[("range", "Parch")] == (1, False)


def test_null_profile_counts_only_nulls(spark):
    df = passengers(spark, [(1, 0, 3, "", "male", NAN, 0, 0, 1.0), (2, 0, 3, None, " ", None, 0, 0, 1.0)])
    got = {r["column_name"]: (r["nulls"], r["has_nulls"]) for r in checks.null_profile(df).collect()}
    assert got["Name"] == (1, True)
    assert got["Age"] == (1, True)
    assert got["Sex"] == (0, False)


def test_key_sequence_gaps_repeats_and_empty(spark):
    df = passengers(spark, [(k, 0, 3, "A, Mr. B", "male", 1.0, 0, 0, 1.0) for k in (3, 1, 2, 2, 5)])
    r = checks.key_sequence_stats(df, "PassengerId").first()
    assert (r["rows"], r["distinct_keys"], r["min_key"], r["max_key"]) == (5, 4, 1, 5)
    assert (r["repeated_rows"], r["missing_keys"], r["passed"]) == (1, 1, False)
    ok = checks.key_sequence_stats(df.where("PassengerId <= 3").dropDuplicates(), "PassengerId").first()
    assert ok["passed"] is True
    empty = checks.key_sequence_stats(df.limit(0), "PassengerId").first()
    assert empty["rows"] == 0 and empty["passed"] is True


def test_key_sequence_equals_plain_counts(spark):
    rnd = random.Random(7)
    for low, high in ((1, 40), (-70_000, 70_000), (32_760, 32_775), (-5, 0), (1, 3)):
        keys = [rnd.randint(low, high) for _ in range(300)] + [None] * (low % 3)
        r = checks.key_sequence_stats(spark.createDataFrame([(k,) for k in keys], "k bigint"), "k").first()
        known = {k for k in keys if k is not None}
        missing = len(set(range(1, max(known) + 1)) - known)
        assert tuple(r)[:6] == (len(keys), len(known), min(known), max(known), len(keys) - len(known), missing)
        assert r["passed"] is (sorted(keys, key=lambda k: k or 0) == [*range(1, len(keys) + 1)])


def test_check_shape_reports_extra_column(spark):
    df = passengers(spark, [(1, 0, 3, "A, Mr. B", "male", 1.0, 0, 0, 1.0)])
    rows = checks.check_shape(df, ["PassengerId", "Survived", "Pclass", "name"]).orderBy("position").collect()
    assert [r["matches"] for r in rows] == [True, True, True, False, False, False, False, False, False]
    assert rows[3]["actual_name"] == "Name" and rows[4]["expected_name"] is None
    assert all(r["table_rows"] == 1 for r in rows)


def test_quarantine_failures_in_rule_order(spark):
    df = passengers(spark, [(1, 2, 3, "Nobody", "m", NAN, 0, 0, 1.0), (2, 0, 3, "A, Mr. B", "male", 1.0, 0, 0, 1.0)])
    flagged = df.withColumn("f", checks.failures(quality.manifest_row_rules(), quality.QUARANTINE_RULES))
    got = {r["PassengerId"]: r["f"] for r in flagged.collect()}
    assert got[1] == ["allowed_Survived", "allowed_Sex", "punctuation", "known_title", "range_Age"]
    assert got[2] == []
