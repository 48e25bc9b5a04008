"""Whether the survival model still fits the passengers it scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import extract_title
from ..operators.drift import drift
from ..sources.tables import read_table
from .bookings import current_state

NUMBERS = ("Pclass", "Age", "SibSp", "Parch", "Fare")
TEXTS = ("Sex", "Embarked")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model input, as recorded, compared between the labelled manifest and current bookings."""
    texts = {c: F.col(c) for c in TEXTS} | {"Title": extract_title("Name")}
    found = drift(read_table(spark, data_dir, "manifest"), current_state(read_table(spark, data_dir, "bookings")),
                  {c: F.col(c) for c in NUMBERS}, texts)
    return found.withColumnsRenamed({"first_missing": "manifest_missing", "second_missing": "bookings_missing"})


# Equivalent SQL (DuckDB).
_SIDE = " UNION ALL ".join(
    [f"SELECT side, '{c}' AS feature, CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS x, "
     "NULL AS t FROM sides" for c in NUMBERS]
    + [f"SELECT side, '{c}', NULL, {c} FROM sides" for c in TEXTS]
    + [r"SELECT side, 'Title', NULL, regexp_extract(Name, '([A-Za-z]+)\.', 1) FROM sides"])
_COLUMNS = "Name, " + ", ".join(NUMBERS + TEXTS)
FEATURE_DRIFT_REPORT_SQL = f"""
WITH cur AS (SELECT * FROM bookings
             QUALIFY row_number() OVER (PARTITION BY BookingId ORDER BY booked_at DESC) = 1),
sides AS (SELECT 'm' AS side, {_COLUMNS} FROM manifest UNION ALL SELECT 'b', {_COLUMNS} FROM cur),
vals AS ({_SIDE}),
n AS (SELECT feature, count(*) FILTER (side = 'm') AS m, count(*) FILTER (side = 'b') AS b,
             count(coalesce(CAST(x AS VARCHAR), t)) FILTER (side = 'm') AS fm,
             count(coalesce(CAST(x AS VARCHAR), t)) FILTER (side = 'b') AS fb FROM vals GROUP BY feature),
c AS (SELECT feature, x, t, count(*) FILTER (side = 'm') AS m, count(*) FILTER (side = 'b') AS b
      FROM vals WHERE x IS NOT NULL OR t IS NOT NULL GROUP BY feature, x, t),
r AS (SELECT feature, t, m, b, sum(m) OVER w AS cm, sum(b) OVER w AS cb
      FROM c WINDOW w AS (PARTITION BY feature ORDER BY x)),
d AS (SELECT r.feature, CASE WHEN any_value(t) IS NULL THEN max(abs(cm / nullif(fm, 0) - cb / nullif(fb, 0)))
                             ELSE sum(abs(r.m / nullif(fm, 0) - r.b / nullif(fb, 0))) / 2 END AS distance
      FROM r JOIN n ON n.feature = r.feature GROUP BY r.feature)
SELECT n.feature, 1 - fm / nullif(m, 0) AS manifest_missing, 1 - fb / nullif(b, 0) AS bookings_missing, distance
FROM n LEFT JOIN d ON d.feature = n.feature
"""
