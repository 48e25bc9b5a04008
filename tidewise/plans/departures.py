"""How sailings fill up, and how well the received passenger list matched who was aboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..sources.tables import read_table


def _versions(feed: DataFrame, *columns: str) -> DataFrame:
    """Each version of a booking once, and when the next one was booked (``until``, null for the last)."""
    in_time = Window.partitionBy("BookingId").orderBy("booked_at")
    return (feed.select("BookingId", "booked_at", "VoyageId", *columns).dropDuplicates(["BookingId", "booked_at"])
            .withColumn("until", F.lead("booked_at").over(in_time)))


def booking_curve(feed: DataFrame, voyages: DataFrame) -> DataFrame:
    """Bookings held and berths left per sailing at the end of every UTC day, and at departure on the last.

    A version adds one booking to its sailing when it is booked and takes it
    away when the next version follows. These changes are summed by day before
    anything is ordered, so a busy sailing is as small as a quiet one.
    """
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("change"))
    changes = _versions(feed).select("VoyageId", F.inline(F.array(change("booked_at", 1), change("until", -1))))
    per_day = (changes.join(voyages.select("VoyageId", "departs_at", "capacity"), "VoyageId")
               .where(F.col("at") <= F.col("departs_at"))
               .groupBy("VoyageId", "capacity", utc_day("departs_at").alias("last"), utc_day("at").alias("from"))
               .agg(F.sum("change").alias("change")))
    by_day = Window.partitionBy("VoyageId").orderBy("from")
    held = per_day.select(
        "VoyageId", "capacity", "last", "from", F.sum("change").over(by_day).alias("bookings"),
        F.coalesce(F.date_sub(F.lead("from").over(by_day), 1), F.col("last")).alias("to"))
    return held.withColumn("day", F.explode(F.sequence("from", "to"))).select(
        "VoyageId", "day", F.datediff("last", "day").alias("days_left"), "bookings",
        (F.col("capacity") - F.col("bookings")).alias("berths_left"))


def list_gaps(feed: DataFrame, voyages: DataFrame) -> DataFrame:
    """Bookings on which the list received by departure differs from who was aboard.

    A version counts as received once both its booking time and its arrival
    have passed, and stands until a later version is received.
    """
    known = F.greatest("booked_at", "received_at")
    later = Window.partitionBy("BookingId").orderBy("booked_at").rowsBetween(1, Window.unboundedFollowing)
    versions = _versions(feed, "received_at").withColumns({"known": known, "replaced": F.min(known).over(later)})
    sailings = voyages.select("VoyageId", "departs_at")

    def stands(start: str, end: str) -> Column:
        return (F.col(start) <= F.col("departs_at")) & (F.col(end).isNull() | (F.col(end) > F.col("departs_at")))

    lists = versions.join(sailings, "VoyageId").groupBy("VoyageId", "BookingId", "departs_at").agg(
        F.max(F.when(stands("booked_at", "until"), F.col("booked_at"))).alias("true_booked_at"),
        F.max(F.when(stands("known", "replaced"), F.col("booked_at"))).alias("received_booked_at"))
    differ = lists.where(~F.col("true_booked_at").eqNullSafe(F.col("received_booked_at")))
    gap = (F.when(F.col("received_booked_at").isNull(), "missing")
           .when(F.col("true_booked_at").isNull(), "surplus").otherwise("outdated"))
    # the version that held at departure, of whichever sailing, sets the list right when it arrives
    return (differ.join(versions.select("BookingId", "booked_at", "until", "received_at"), "BookingId")
            .where(stands("booked_at", "until"))
            .select("VoyageId", "BookingId", gap.alias("gap"), "true_booked_at", "received_booked_at",
                    F.col("received_at").alias("corrected_at")))


def voyage_booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each sailing filled up, day by day until departure."""
    return booking_curve(read_table(spark, data_dir, "bookings"), read_table(spark, data_dir, "voyages"))


def departure_list_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who was aboard but missing or outdated on the received list, or on it without being aboard."""
    return list_gaps(read_table(spark, data_dir, "bookings"), read_table(spark, data_dir, "voyages"))


# Equivalent SQL (DuckDB): every day of every sailing looks up the versions that hold at its end.
VOYAGE_BOOKING_CURVE_SQL = """
WITH v AS (
  SELECT *, lead(booked_at) OVER (PARTITION BY BookingId ORDER BY booked_at) AS until
  FROM (SELECT DISTINCT BookingId, booked_at, VoyageId FROM bookings)),
s AS (
  SELECT VoyageId, departs_at, capacity, min(booked_at) AS first_at
  FROM voyages JOIN v USING (VoyageId) WHERE booked_at <= departs_at GROUP BY ALL),
d AS (
  SELECT *, CAST(unnest(generate_series(date_trunc('day', first_at), date_trunc('day', departs_at),
                                        INTERVAL 1 DAY)) AS DATE) AS day FROM s),
m AS (SELECT *, least(departs_at, day + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND) AS moment FROM d)
SELECT m.VoyageId, day, CAST(CAST(departs_at AS DATE) - day AS INTEGER) AS days_left, count(v.BookingId) AS bookings,
       capacity - count(v.BookingId) AS berths_left
FROM m LEFT JOIN v ON v.VoyageId = m.VoyageId AND booked_at <= moment AND (until IS NULL OR until > moment)
GROUP BY m.VoyageId, day, departs_at, capacity
"""
# Every booking and sailing that one of its versions names: the latest version of each list at departure.
DEPARTURE_LIST_GAPS_SQL = """
WITH v AS (SELECT DISTINCT BookingId, booked_at, VoyageId, received_at FROM bookings),
pairs AS (SELECT DISTINCT BookingId, VoyageId AS sailing, departs_at FROM v JOIN voyages USING (VoyageId)),
latest AS (
  SELECT BookingId, sailing,
         arg_max(v, booked_at) FILTER (WHERE booked_at <= departs_at) AS t,
         arg_max(v, booked_at) FILTER (WHERE booked_at <= departs_at AND received_at <= departs_at) AS r
  FROM pairs JOIN v USING (BookingId) GROUP BY BookingId, sailing),
lists AS (
  SELECT sailing, BookingId, CASE WHEN t.VoyageId = sailing THEN t.booked_at END AS a,
         CASE WHEN r.VoyageId = sailing THEN r.booked_at END AS b, t.received_at AS corrected_at
  FROM latest)
SELECT sailing AS VoyageId, BookingId,
       CASE WHEN b IS NULL THEN 'missing' WHEN a IS NULL THEN 'surplus' ELSE 'outdated' END AS gap,
       a AS true_booked_at, b AS received_booked_at, corrected_at
FROM lists WHERE a IS DISTINCT FROM b
"""
