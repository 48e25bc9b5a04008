"""Data checks, profiles and simple views of the passenger tables.

The manifest rules are assertions about a passenger table, run as checks over a
whole table: allowed values of the target, class and sex; a name shaped like
``Surname, Title. Given`` with a common title; numbers in range; keys running
1..n.  Each job is one or two aggregates over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import checks
from ..operators.dedupe import distinct_rows, duplicate_keys
from ..session import work_dir
from ..sources.tables import read_table
from ..spec import PASSENGER_COLUMNS

# Allowed values of the target, the fare class and the recorded sex.
ALLOWED = {"Survived": (0, 1), "Pclass": (1, 2, 3), "Sex": ("male", "female")}
# A name must contain every one of these characters ...
NAME_PUNCTUATION = (",", ".")
# ... and one of these titles as a substring.
COMMON_TITLES = ("Mr", "Mrs", "Miss")
# Inclusive bounds (low, high, null allowed).
RANGES = {"Age": (0, 100, True), "Fare": (0, None, False),
          "SibSp": (0, None, False), "Parch": (0, None, False)}


def manifest_row_rules() -> list[checks.Rule]:
    return (checks.allowed_rules(ALLOWED)
            + checks.text_rules("Name", NAME_PUNCTUATION, COMMON_TITLES)
            + checks.range_rules(RANGES))


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest")


def check_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest's column names against the twelve expected ones, position by position."""
    return checks.check_shape(_manifest(spark, data_dir), PASSENGER_COLUMNS)


def check_key_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether PassengerId runs 1..n with no gaps and no repeats."""
    return checks.key_sequence_stats(_manifest(spark, data_dir), "PassengerId")


def check_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the allowed sets of Survived, Pclass and Sex."""
    return checks.run_rules(_manifest(spark, data_dir), checks.allowed_rules(ALLOWED))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every manifest column."""
    return checks.null_profile(_manifest(spark, data_dir))


def check_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names lacking the comma and dot, or lacking a common title."""
    return checks.run_rules(_manifest(spark, data_dir),
                            checks.text_rules("Name", NAME_PUNCTUATION, COMMON_TITLES))


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages outside 0..100, and negative or missing fares and family counts."""
    return checks.run_rules(_manifest(spark, data_dir), checks.range_rules(RANGES))


def _key_sequence_rule(df: DataFrame, key: str) -> DataFrame:
    stats = checks.key_sequence_stats(df, key)
    violations = F.col("repeated_rows") + F.col("missing_keys")
    return stats.select(F.lit("key_sequence").alias("rule"), F.lit(key).alias("column_name"),
                        violations.alias("violations"), (violations == 0).alias("passed"))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest rule in one table: allowed, text, range, key sequence and nulls."""
    df = _manifest(spark, data_dir)
    rules = manifest_row_rules() + checks.null_rules(df.columns)
    return checks.run_rules(df, rules).unionByName(_key_sequence_rule(df, "PassengerId"))


QUARANTINE_RULES = ("allowed_Survived", "allowed_Pclass", "allowed_Sex", "punctuation",
                    "known_title", "range_Age", "range_Fare", "range_SibSp", "range_Parch")


def manifest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each manifest row with the rules it breaks; write clean and quarantined rows.

    The flagged table is written once and both outputs are filtered from it, so
    the rules run a single time per row.
    """
    df = _manifest(spark, data_dir)
    flagged = df.withColumn("failures", checks.failures(manifest_row_rules(), QUARANTINE_RULES))
    out = work_dir(spark, "manifest_quarantine")
    flagged.write.mode("overwrite").parquet(f"{out}/flagged")
    written = spark.read.parquet(f"{out}/flagged")
    written.where(F.size("failures") == 0).drop("failures") \
        .write.mode("overwrite").parquet(f"{out}/clean")
    written.where(F.size("failures") > 0).write.mode("overwrite").parquet(f"{out}/quarantined")
    return written.select("PassengerId", "VoyageId", "failures")


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """PassengerIds with several rows: exact repeats versus conflicting versions."""
    return duplicate_keys(_manifest(spark, data_dir), "PassengerId")


def manifest_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct manifest record, with its number of copies."""
    return distinct_rows(_manifest(spark, data_dir), "copies")


# The booking feed has no target; its other passenger columns follow the manifest's rules.
BOOKING_ALLOWED = {"Pclass": (1, 2, 3), "Sex": ("male", "female")}


def bookings_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest's value, text, range and null rules over every booking row."""
    df = read_table(spark, data_dir, "bookings")
    rules = (checks.allowed_rules(BOOKING_ALLOWED)
             + checks.text_rules("Name", NAME_PUNCTUATION, COMMON_TITLES)
             + checks.range_rules(RANGES) + checks.null_rules(df.columns))
    return checks.run_rules(df, rules)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the twelve passenger columns the manifest and the booking feed carry."""
    schema = T.StructType([T.StructField("table_name", T.StringType(), False),
                           T.StructField("column_name", T.StringType(), False),
                           T.StructField("present", T.BooleanType(), False)])
    rows = []
    for name in ("manifest", "bookings"):
        table = read_table(spark, data_dir, name)
        rows += [(name, c, ok) for c, ok in checks.require_columns(table, PASSENGER_COLUMNS)]
    return spark.createDataFrame(rows, schema)


def group_survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate by fare class and recorded sex, null being its own group."""
    df = _manifest(spark, data_dir)
    return df.groupBy("Pclass", "Sex").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("Survived") == 1, 1)).alias("survivors"),
    ).withColumn("rate", F.col("survivors") / F.col("rows"))


def voyage_manifest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sailing: departure port name, passenger rows, survivors and mean known age.

    Sailings without passengers are there with 0 rows. The manifest is
    aggregated first, so only one row per sailing meets the dimension tables;
    port codes match after trimming and upper-casing.
    """
    age = F.col("Age")
    per_voyage = _manifest(spark, data_dir).groupBy("VoyageId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("Survived") == 1, 1)).alias("survivors"),
        F.avg(F.when(~F.isnan(age), age)).alias("mean_age"),
    )
    voyages = read_table(spark, data_dir, "voyages").select(
        "VoyageId", "ship_name", F.upper(F.trim("departure_port")).alias("port_code"))
    ports = read_table(spark, data_dir, "ports").select("port_code", "port_name")
    return (voyages.join(per_voyage, "VoyageId", "left").join(ports, "port_code", "left")
            .select("VoyageId", "ship_name", "port_name", F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.coalesce("survivors", F.lit(0)).alias("survivors"), "mean_age"))


def _rule_sql(table: str, rules: list[tuple[str, str, str]], always: bool = False) -> str:
    parts = [
        f"SELECT '{rule}' AS rule, '{col}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS violations, "
        + ("true" if always else f"count(*) FILTER (WHERE {cond}) = 0") + " AS passed "
        f"FROM {table}"
        for rule, col, cond in rules
    ]
    return "\nUNION ALL\n".join(parts)


_ALLOWED_SQL = [
    ("allowed", "Survived", "NOT coalesce(Survived IN (0, 1), false)"),
    ("allowed", "Pclass", "NOT coalesce(Pclass IN (1, 2, 3), false)"),
    ("allowed", "Sex", "NOT coalesce(Sex IN ('male', 'female'), false)"),
]
_TEXT_SQL = [
    ("punctuation", "Name", "NOT coalesce(contains(Name, ',') AND contains(Name, '.'), false)"),
    ("known_title", "Name", "NOT coalesce(contains(Name, 'Mr') OR contains(Name, 'Mrs') "
                            "OR contains(Name, 'Miss'), false)"),
]
_RANGE_SQL = [
    ("range", "Age", "isnan(Age) OR coalesce(Age < 0 OR Age > 100, false)"),
    ("range", "Fare", "Fare IS NULL OR isnan(Fare) OR Fare < 0"),
    ("range", "SibSp", "SibSp IS NULL OR SibSp < 0"),
    ("range", "Parch", "Parch IS NULL OR Parch < 0"),
]
MANIFEST_COLUMN_LIST = list(PASSENGER_COLUMNS) + ["VoyageId"]
BOOKING_COLUMN_LIST = ["BookingId", "VoyageId", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch",
                       "Ticket", "Fare", "Cabin", "Embarked", "booked_at", "received_at", "channel"]

# Equivalent SQL (DuckDB) for the checks above, over views named as the tables.
CHECK_ALLOWED_SQL = _rule_sql("manifest", _ALLOWED_SQL)
CHECK_TEXT_SQL = _rule_sql("manifest", _TEXT_SQL)
CHECK_RANGE_SQL = _rule_sql("manifest", _RANGE_SQL)
NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS nulls, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) > 0 AS has_nulls FROM manifest"
    for c in MANIFEST_COLUMN_LIST)
CHECK_KEY_SEQUENCE_SQL = """
WITH s AS (
  SELECT count(*) AS rows, count(DISTINCT PassengerId) AS distinct_keys,
         min(PassengerId) AS min_key, max(PassengerId) AS max_key,
         count(DISTINCT PassengerId) FILTER (WHERE PassengerId >= 1) AS in_range
  FROM manifest)
SELECT CAST(rows AS BIGINT) AS rows, CAST(distinct_keys AS BIGINT) AS distinct_keys,
       CAST(min_key AS BIGINT) AS min_key, CAST(max_key AS BIGINT) AS max_key,
       CAST(rows - distinct_keys AS BIGINT) AS repeated_rows,
       CAST(CASE WHEN max_key >= 1 THEN max_key - in_range ELSE 0 END AS BIGINT) AS missing_keys,
       coalesce(rows = 0 OR (min_key = 1 AND max_key = rows AND rows = distinct_keys
                AND max_key - in_range = 0), false) AS passed
FROM s
"""
DATA_QUALITY_REPORT_SQL = (
    _rule_sql("manifest", _ALLOWED_SQL + _TEXT_SQL + _RANGE_SQL)
    + "\nUNION ALL\n"
    + _rule_sql("manifest", [("nulls", c, f'"{c}" IS NULL') for c in MANIFEST_COLUMN_LIST], True)
    + "\nUNION ALL\n"
    + "SELECT 'key_sequence', 'PassengerId', repeated_rows + missing_keys, "
      "repeated_rows + missing_keys = 0 FROM (" + CHECK_KEY_SEQUENCE_SQL + ")"
)
BOOKINGS_DATA_QUALITY_SQL = (
    _rule_sql("bookings", _ALLOWED_SQL[1:] + _TEXT_SQL + _RANGE_SQL)
    + "\nUNION ALL\n"
    + _rule_sql("bookings", [("nulls", c, f'"{c}" IS NULL') for c in BOOKING_COLUMN_LIST], True)
)
MANIFEST_QUARANTINE_SQL = """
SELECT PassengerId, VoyageId, list_filter([
  CASE WHEN NOT coalesce(Survived IN (0, 1), false) THEN 'allowed_Survived' END,
  CASE WHEN NOT coalesce(Pclass IN (1, 2, 3), false) THEN 'allowed_Pclass' END,
  CASE WHEN NOT coalesce(Sex IN ('male', 'female'), false) THEN 'allowed_Sex' END,
  CASE WHEN NOT coalesce(contains(Name, ',') AND contains(Name, '.'), false) THEN 'punctuation' END,
  CASE WHEN NOT coalesce(contains(Name, 'Mr') OR contains(Name, 'Mrs') OR contains(Name, 'Miss'), false)
       THEN 'known_title' END,
  CASE WHEN isnan(Age) OR coalesce(Age < 0 OR Age > 100, false) THEN 'range_Age' END,
  CASE WHEN Fare IS NULL OR isnan(Fare) OR Fare < 0 THEN 'range_Fare' END,
  CASE WHEN SibSp IS NULL OR SibSp < 0 THEN 'range_SibSp' END,
  CASE WHEN Parch IS NULL OR Parch < 0 THEN 'range_Parch' END], lambda x: x IS NOT NULL) AS failures
FROM manifest
"""
MANIFEST_DEDUPE_SQL = (
    "SELECT " + ", ".join(f'"{c}"' for c in MANIFEST_COLUMN_LIST)
    + ", CAST(count(*) AS BIGINT) AS copies FROM manifest GROUP BY ALL"
)
GROUP_SURVIVAL_RATES_SQL = """
SELECT Pclass, Sex, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE Survived = 1) AS BIGINT) AS survivors,
       count(*) FILTER (WHERE Survived = 1) / count(*) AS rate
FROM manifest GROUP BY Pclass, Sex
"""
DUPLICATE_KEY_REPORT_SQL = (
    "SELECT PassengerId, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ("
    + ", ".join(f'"{c}"' for c in MANIFEST_COLUMN_LIST) + ")) AS BIGINT) AS distinct_versions, "
    "list_filter([" + ", ".join(
        f"CASE WHEN count(DISTINCT \"{c}\") + max(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) > 1 "
        f"THEN '{c}' END" for c in MANIFEST_COLUMN_LIST if c != "PassengerId")
    + "], lambda x: x IS NOT NULL) AS differing FROM manifest GROUP BY PassengerId HAVING count(*) > 1"
)
REQUIRE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, EXISTS (SELECT 1 FROM information_schema.columns "
    f"WHERE table_name = '{t}' AND column_name = '{c}') AS present"
    for t in ("manifest", "bookings") for c in PASSENGER_COLUMNS)
VOYAGE_MANIFEST_SUMMARY_SQL = """
SELECT y.VoyageId, y.ship_name, (SELECT port_name FROM ports WHERE port_code = upper(trim(y.departure_port))) AS port_name,
       CAST(count(m.PassengerId) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE m.Survived = 1) AS BIGINT) AS survivors,
       avg(CASE WHEN NOT isnan(m.Age) THEN m.Age END) AS mean_age
FROM voyages y LEFT JOIN manifest m ON m.VoyageId = y.VoyageId
GROUP BY y.VoyageId, y.ship_name, y.departure_port
"""
CHECK_SHAPE_SQL = """
WITH e AS (SELECT * FROM (VALUES
  (1, 'PassengerId'), (2, 'Survived'), (3, 'Pclass'), (4, 'Name'), (5, 'Sex'), (6, 'Age'),
  (7, 'SibSp'), (8, 'Parch'), (9, 'Ticket'), (10, 'Fare'), (11, 'Cabin'), (12, 'Embarked')) t(position, name)),
a AS (SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS name
      FROM information_schema.columns WHERE table_name = 'manifest')
SELECT CAST(coalesce(e.position, a.position) AS INTEGER) AS position, e.name AS expected_name,
       a.name AS actual_name, coalesce(e.name = a.name, false) AS matches,
       (SELECT CAST(count(*) AS BIGINT) FROM manifest) AS table_rows
FROM e FULL OUTER JOIN a ON e.position = a.position
"""
