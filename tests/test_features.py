from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewise.functions.labels import cast_label
from tidewise.functions.text import extract_title
from tidewise.operators import categories, cleaning, features


def test_title_first_ascii_run_before_dot(spark):
    # Made-up names covering the extraction rules.
    names = ["Lane, Mr. Tom", "St. Lane, Mr. Tom", "X, the Countess. of Y", "none", None,
             "Brönte, Mé. Anne", "Ab, Jöhn. K"]
    df = spark.createDataFrame([(n,) for n in names], "Name string")
    got = [r["t"] for r in df.select(extract_title("Name").alias("t")).collect()]
    assert got == ["Mr", "St", "Countess", "", None, "", "hn"]


def test_fill_constant_keeps_non_null_values(spark):
    df = spark.createDataFrame([(None,), ("s",), (" S",), ("",), ("B",)], "Embarked string")
    got = [r[0] for r in cleaning.fill_constant(df, {"Embarked": "S"}).collect()]
    assert got == ["S", "s", " S", "", "B"]


def test_mean_fill_skips_nan_and_integers_are_not_truncated(spark):
    df = spark.createDataFrame([(1.0, 1), (float("nan"), 2), (None, None)], "a double, b int")
    assert cleaning.fit_means(df, ["a", "b"]) == {"a": 1.0, "b": 1.5}
    filled = cleaning.impute_mean(df, ["a", "b"]).collect()
    assert [r["a"] for r in filled] == [1.0, 1.0, 1.0]
    assert [r["b"] for r in filled] == [1.0, 2.0, 1.5]


def test_mean_fill_of_empty_column_names_it(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "Age double, Fare double")
    with pytest.raises(ValueError, match="Age"):
        cleaning.fit_means(df, ["Age", "Fare"])


def test_column_means_counts_used_and_skipped(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (3.0,)], "x double")
    r = cleaning.column_means(df, ["x"]).first()
    assert (r["mean"], r["values_used"], r["values_skipped"]) == (2.0, 2, 2)


def test_cast_label_fails_on_text(spark):
    df = spark.createDataFrame([("1",), ("0",), (None,)], "Survived string")
    assert [r[0] for r in df.select(cast_label("Survived")).collect()] == [1.0, 0.0, None]
    bad = spark.createDataFrame([("1",), ("x",)], "Survived string")
    with pytest.raises(Exception, match="not a number"):
        bad.select(cast_label("Survived")).collect()


def test_dictionary_order_ties_and_unseen(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c", "", None]], "v string")
    new = spark.createDataFrame(list(enumerate(["c", "", "a", "b", None, "zz"])), "i int, v string")
    got = [r["v_Index"] for r in categories.index_categories(new, df, ["v"]).orderBy("i").collect()]
    assert got == [0.0, 1.0, 2.0, 3.0, 4.0, 4.0]


def test_dictionary_is_exact_text_and_binary_order(spark):
    df = spark.createDataFrame([(v,) for v in ["male", "Male", " male", "male", "Z", "a"]], "v string")
    d = categories.category_dictionary(df, ["v"]).orderBy("idx").collect()
    assert [r["value"] for r in d] == ["male", " male", "Male", "Z", "a"]
    assert [r["n"] for r in d] == [2, 1, 1, 1, 1]


def test_assembly_is_dense_and_fails_on_nan(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0, 5.0)], "k int, a double, b double, c double")
    got = features.assemble_features(df, ["a", "b", "c"], "k").first()["features"]
    assert got == [0.0, 0.0, 5.0]
    bad = spark.createDataFrame([(1, 0.0, float("nan"), 5.0)], "k int, a double, b double, c double")
    with pytest.raises(Exception, match="'b'"):
        features.assemble_features(bad, ["a", "b", "c"], "k").collect()
    nulls = spark.createDataFrame([(1, None, 1.0, 5.0)], T.StructType([
        T.StructField("k", T.IntegerType()), T.StructField("a", T.DoubleType()),
        T.StructField("b", T.DoubleType()), T.StructField("c", T.DoubleType())]))
    with pytest.raises(Exception, match="'a'"):
        features.assemble_features(nulls, ["a", "b", "c"], "k").collect()


def test_reject_missing_splits_rows(spark):
    df = spark.createDataFrame([(1, 1), (None, 2), (3, None)], "a int, b int")
    ok, rejected = features.reject_missing(df, ["a", "b"])
    assert ok.count() == 1 and rejected.count() == 2
    assert ok.select(F.col("a")).first()[0] == 1


def test_dictionary_ranks_follow_counts_then_values(spark):
    rows = [f"v{i % 97}" for i in range(2000)] + [f"w{i}" for i in range(300)] + [None]
    df = spark.createDataFrame([(v,) for v in rows], "v string").withColumn("u", F.concat(F.col("v"), F.lit("x")))
    ranked = categories.category_dictionary(df, ["v", "u"]).orderBy("column_name", "idx").collect()
    counts = Counter(v for v in rows if v)
    want = sorted(counts, key=lambda v: (-counts[v], v))
    assert [(r["value"], r["idx"]) for r in ranked if r["column_name"] == "v"] == [
        (v, float(i)) for i, v in enumerate(want)]
    model = categories.fit_category_index(df, {"v": "i"})
    assert model.sizes == {"v": len(want)}
