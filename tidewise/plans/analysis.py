"""Views of who survived and how full each sailing is booked.

Each is a grouped aggregate over one fact table, combined map-side, joined to
the small dimension tables only after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import extract_title
from ..sources.tables import read_table
from .bookings import current_state


def _survival(rows: DataFrame, *keys) -> DataFrame:
    age = F.col("Age")
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("Survived") == 1, 1)).alias("survivors"),
        F.avg(F.when(~F.isnan(age), age)).alias("mean_age"),
    ).withColumn("rate", F.col("survivors") / F.col("rows"))


def survival_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, survivors, survival rate and mean known age per extracted title ('' when none)."""
    manifest = read_table(spark, data_dir, "manifest")
    return _survival(manifest.withColumn("Title", extract_title("Name")), "Title") \
        .select("Title", "rows", "survivors", "rate", "mean_age")


def survival_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival per embarkation port, codes trimmed and upper-cased, with the port's name.

    Null codes stay their own group; codes no port has keep a null name.
    """
    manifest = read_table(spark, data_dir, "manifest")
    per_port = _survival(manifest.withColumn("port_code", F.upper(F.trim("Embarked"))), "port_code")
    ports = read_table(spark, data_dir, "ports").select("port_code", "port_name")
    return per_port.join(ports, "port_code", "left").select(
        "port_code", "port_name", "rows", "survivors", "rate", "mean_age")


def voyage_booking_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sailing: current bookings, berths and their ratio, with the departure port's name.

    Bookings are counted in their current state (latest booked_at per
    BookingId); sailings without bookings are not listed; a sailing without
    berths has a null load factor.
    """
    current = current_state(read_table(spark, data_dir, "bookings"))
    per_voyage = current.groupBy("VoyageId").agg(F.count(F.lit(1)).alias("current_bookings"))
    voyages = read_table(spark, data_dir, "voyages").select(
        "VoyageId", "ship_name", "capacity", F.upper(F.trim("departure_port")).alias("port_code"))
    ports = read_table(spark, data_dir, "ports").select("port_code", "port_name")
    return (per_voyage.join(voyages, "VoyageId", "left").join(ports, "port_code", "left")
            .select("VoyageId", "ship_name", F.col("port_name").alias("departure_port_name"),
                    "current_bookings", "capacity",
                    F.try_divide(F.col("current_bookings"), F.col("capacity")).alias("load_factor")))


def survival_by_family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival by family size aboard, SibSp + Parch + 1; null when either count is missing."""
    manifest = read_table(spark, data_dir, "manifest")
    size = (F.col("SibSp") + F.col("Parch") + F.lit(1)).alias("family_size")
    return _survival(manifest.withColumn("family_size", size), "family_size") \
        .select("family_size", "rows", "survivors", "rate", "mean_age")


def survival_by_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival by cabin deck: the letter of the first listed cabin, null without a cabin."""
    manifest = read_table(spark, data_dir, "manifest")
    deck = F.regexp_extract(F.trim("Cabin"), r"^([A-Za-z])", 1)
    deck = F.when(deck == "", F.lit(None).cast("string")).otherwise(F.upper(deck))
    return _survival(manifest.withColumn("deck", deck), "deck") \
        .select("deck", "rows", "survivors", "rate", "mean_age")


def survival_by_ticket_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival by how many manifest rows share a ticket; rows without a ticket are left out.

    Two aggregates and no join: per ticket its rows and survivors, then per
    group size the sums, so a ticket shared by many rows is one partial row per task.
    """
    manifest = read_table(spark, data_dir, "manifest").where(F.col("Ticket").isNotNull())
    per_ticket = manifest.groupBy("Ticket").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.count(F.when(F.col("Survived") == 1, 1)).alias("survivors"))
    return per_ticket.groupBy("group_size").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("group_size").alias("rows"),
        F.sum("survivors").alias("survivors"),
    ).withColumn("rate", F.col("survivors") / F.col("rows"))


# Equivalent SQL (DuckDB).
SURVIVAL_BY_TITLE_SQL = r"""
SELECT regexp_extract(Name, '([A-Za-z]+)\.', 1) AS Title, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE Survived = 1) AS BIGINT) AS survivors,
       count(*) FILTER (WHERE Survived = 1) / count(*) AS rate,
       avg(CASE WHEN NOT isnan(Age) THEN Age END) AS mean_age
FROM manifest GROUP BY 1
"""
SURVIVAL_BY_PORT_SQL = """
WITH s AS (
  SELECT upper(trim(Embarked)) AS port_code, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(*) FILTER (WHERE Survived = 1) AS BIGINT) AS survivors,
         count(*) FILTER (WHERE Survived = 1) / count(*) AS rate,
         avg(CASE WHEN NOT isnan(Age) THEN Age END) AS mean_age
  FROM manifest GROUP BY 1)
SELECT s.port_code, p.port_name, rows, survivors, rate, mean_age
FROM s LEFT JOIN ports p ON p.port_code = s.port_code
"""
VOYAGE_BOOKING_LOAD_SQL = """
WITH v AS (SELECT VoyageId, CAST(count(*) AS BIGINT) AS current_bookings
           FROM (SELECT * FROM bookings
                 QUALIFY row_number() OVER (PARTITION BY BookingId ORDER BY booked_at DESC) = 1)
           GROUP BY VoyageId)
SELECT v.VoyageId, y.ship_name, p.port_name AS departure_port_name, current_bookings, y.capacity,
       current_bookings / y.capacity AS load_factor
FROM v LEFT JOIN voyages y ON y.VoyageId = v.VoyageId
LEFT JOIN ports p ON p.port_code = upper(trim(y.departure_port))
"""
SURVIVAL_BY_FAMILY_SIZE_SQL = """
SELECT SibSp + Parch + 1 AS family_size, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE Survived = 1) AS BIGINT) AS survivors,
       count(*) FILTER (WHERE Survived = 1) / count(*) AS rate,
       avg(CASE WHEN NOT isnan(Age) THEN Age END) AS mean_age
FROM manifest GROUP BY 1
"""
SURVIVAL_BY_DECK_SQL = """
SELECT upper(nullif(regexp_extract(trim(Cabin), '^([A-Za-z])', 1), '')) AS deck,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE Survived = 1) AS BIGINT) AS survivors,
       count(*) FILTER (WHERE Survived = 1) / count(*) AS rate,
       avg(CASE WHEN NOT isnan(Age) THEN Age END) AS mean_age
FROM manifest GROUP BY 1
"""
SURVIVAL_BY_TICKET_GROUP_SQL = """
WITH t AS (SELECT Ticket, count(*) AS group_size, count(*) FILTER (WHERE Survived = 1) AS survivors
           FROM manifest WHERE Ticket IS NOT NULL GROUP BY Ticket)
SELECT CAST(group_size AS BIGINT) AS group_size, CAST(count(*) AS BIGINT) AS tickets,
       CAST(sum(group_size) AS BIGINT) AS rows, CAST(sum(survivors) AS BIGINT) AS survivors,
       sum(survivors) / sum(group_size) AS rate
FROM t GROUP BY group_size
"""
