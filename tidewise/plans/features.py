"""Single-operator jobs over the manifest: fills, titles, dictionaries, indexes, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import extract_title as title_of
from ..operators import categories, cleaning, features, split
from ..sources.tables import read_table
from ..spec import PASSENGER
from . import survival

SEED = survival.SEED
TEST_SIZE = survival.TEST_SIZE


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (null or NaN) Age and Fare replaced by each column's whole-table mean."""
    filled = cleaning.impute_mean(_manifest(spark, data_dir), ["Age", "Fare"])
    return filled.select("PassengerId", "Age", "Fare", "Name")


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null Embarked replaced by the port code 'S'; other values kept exactly."""
    filled = cleaning.fill_constant(_manifest(spark, data_dir), {"Embarked": "S"})
    return filled.select("PassengerId", "Embarked")


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of Age, Fare, SibSp and Parch over usable values, in one pass."""
    return cleaning.column_means(_manifest(spark, data_dir), ["Age", "Fare", "SibSp", "Parch"])


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """The honorific title of every manifest name."""
    m = _manifest(spark, data_dir)
    return m.select("PassengerId", "Name", title_of("Name").alias("Title"))


def _categorical_source(df: DataFrame) -> DataFrame:
    """Sex, Embarked with null filled as 'S', and the title, as the dictionaries see them."""
    return cleaning.fill_constant(df, {"Embarked": "S"}).withColumn("Title", title_of("Name"))


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionaries of Sex, filled Embarked and Title: value, row count and index."""
    source = _categorical_source(_manifest(spark, data_dir))
    return categories.category_dictionary(source, list(PASSENGER.categoricals)).select(
        "column_name", "value", "n", "idx")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest dictionaries applied to the manifest and the booking feed alike."""
    manifest = _categorical_source(_manifest(spark, data_dir))
    cols = list(PASSENGER.categoricals)
    model = categories.fit_category_index(manifest, {c: f"{c}_Index" for c in cols})
    out = []
    for name, key, table in (("manifest", "PassengerId", manifest),
                             ("bookings", "BookingId",
                              _categorical_source(read_table(spark, data_dir, "bookings")))):
        indexed = model.transform(table)
        out.append(indexed.select(F.lit(name).alias("source"), F.col(key).alias("row_id"),
                                  *[f"{c}_Index" for c in cols]))
    return out[0].unionByName(out[1])


def unseen_categories_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking category values the manifest dictionaries lack, with their row counts.

    Such values, like nulls, share the unseen index K when bookings are scored.
    Both sides are grouped counts first, so the anti-join meets distinct values only.
    """
    cols = list(PASSENGER.categoricals)
    known = categories.category_counts(_categorical_source(_manifest(spark, data_dir)), cols)
    bookings = _categorical_source(read_table(spark, data_dir, "bookings"))
    seen = categories.category_counts(bookings, cols)
    unseen = seen.join(known.select("column_name", "value"), ["column_name", "value"], "left_anti")
    return unseen.select("column_name", "value", F.col("n").alias("rows"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readable table's eight inputs packed into one dense array per row."""
    readable = survival.readable_output(survival.preprocess(_manifest(spark, data_dir)))
    return features.assemble_features(readable, PASSENGER.features, "PassengerId")


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest row with its key fraction u and its side of the 80/20 split."""
    m = _manifest(spark, data_dir)
    return split.with_keyed_split(m, "PassengerId", SEED, TEST_SIZE).select(
        "PassengerId", "u", "held_out")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest row with its side of a seeded random 80/20 split."""
    return split.with_random_split(_manifest(spark, data_dir).select("PassengerId"), TEST_SIZE, SEED)


def customer_segment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary and index operators applied unchanged to customer market segments."""
    customer = read_table(spark, data_dir, "customer").select("c_custkey", "c_mktsegment")
    return categories.index_categories(customer, customer, ["c_mktsegment"]).select(
        "c_custkey", "c_mktsegment", F.col("c_mktsegment_Index").alias("segment_index"))


# Equivalent SQL (DuckDB).
KEYED_SPLIT_SQL = (
    "SELECT PassengerId, u, u >= 0.8 AS held_out FROM (SELECT PassengerId, "
    + survival.KEY_FRACTION_SQL.format(key="PassengerId") + " AS u FROM manifest)"
)
EXTRACT_TITLE_SQL = (
    r"SELECT PassengerId, Name, regexp_extract(Name, '([A-Za-z]+)\.', 1) AS Title FROM manifest"
)
FILL_CONSTANT_SQL = "SELECT PassengerId, coalesce(Embarked, 'S') AS Embarked FROM manifest"
IMPUTE_MEAN_SQL = """
WITH m AS (SELECT avg(CASE WHEN NOT isnan(Age) THEN Age END) AS a,
                  avg(CASE WHEN NOT isnan(Fare) THEN Fare END) AS f FROM manifest)
SELECT PassengerId,
       CASE WHEN Age IS NULL OR isnan(Age) THEN m.a ELSE Age END AS Age,
       CASE WHEN Fare IS NULL OR isnan(Fare) THEN m.f ELSE Fare END AS Fare, Name
FROM manifest CROSS JOIN m
"""
COLUMN_MEANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS mean, "
    f"CAST(count(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN 1 END) AS BIGINT) AS values_used, "
    f"CAST(count(*) - count(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN 1 END) AS BIGINT) AS values_skipped "
    "FROM manifest"
    for c in ("Age", "Fare", "SibSp", "Parch"))
CATEGORY_DICTIONARY_SQL = survival.PREPROCESSED_SQL + (
    "SELECT col AS column_name, value, CAST(n AS BIGINT) AS n, idx FROM dict")
INDEX_CATEGORIES_SQL = survival.PREPROCESSED_SQL + r"""
, b AS (
  SELECT BookingId, Sex, coalesce(Embarked, 'S') AS emb,
         regexp_extract(Name, '([A-Za-z]+)\.', 1) AS title FROM bookings),
rows AS (
  SELECT 'manifest' AS source, PassengerId AS row_id, Sex, emb, title FROM d
  UNION ALL SELECT 'bookings', BookingId, Sex, emb, title FROM b)
SELECT source, row_id,
       coalesce(ds.idx, (SELECT k FROM k WHERE col = 'Sex')) AS Sex_Index,
       coalesce(de.idx, (SELECT k FROM k WHERE col = 'Embarked')) AS Embarked_Index,
       coalesce(dt.idx, (SELECT k FROM k WHERE col = 'Title')) AS Title_Index
FROM rows
LEFT JOIN dict ds ON ds.col = 'Sex' AND ds.value = rows.Sex
LEFT JOIN dict de ON de.col = 'Embarked' AND de.value = rows.emb
LEFT JOIN dict dt ON dt.col = 'Title' AND dt.value = rows.title
"""
UNSEEN_CATEGORIES_REPORT_SQL = survival.PREPROCESSED_SQL + r"""
, b AS (
  SELECT Sex, coalesce(Embarked, 'S') AS emb, regexp_extract(Name, '([A-Za-z]+)\.', 1) AS title
  FROM bookings),
bc AS (
  SELECT 'Sex' AS col, Sex AS value, count(*) AS n FROM b WHERE Sex IS NOT NULL GROUP BY Sex
  UNION ALL SELECT 'Embarked', emb, count(*) FROM b GROUP BY emb
  UNION ALL SELECT 'Title', title, count(*) FROM b WHERE title IS NOT NULL GROUP BY title)
SELECT bc.col AS column_name, bc.value, CAST(bc.n AS BIGINT) AS rows
FROM bc
WHERE NOT EXISTS (SELECT 1 FROM dict WHERE dict.col = bc.col AND dict.value = bc.value)
"""
ASSEMBLE_FEATURES_SQL = survival.PREPROCESSED_SQL + "SELECT PassengerId, features FROM pre"
CUSTOMER_SEGMENT_INDEX_SQL = """
WITH c AS (SELECT c_mktsegment AS value, count(*) AS n FROM customer
           WHERE c_mktsegment IS NOT NULL GROUP BY 1),
d AS (SELECT value, CAST(row_number() OVER (ORDER BY n DESC, value) - 1 AS DOUBLE) AS idx FROM c)
SELECT c_custkey, c_mktsegment, coalesce(d.idx, (SELECT CAST(count(*) AS DOUBLE) FROM d)) AS segment_index
FROM customer LEFT JOIN d ON d.value = customer.c_mktsegment
"""
