"""Batch jobs over the booking feed: current state, scoring, expected survivors, feed delay.

The feed holds every delivered version of a booking: exact redeliveries and
amendments with a later ``booked_at``.  A booking's current state is its
version with the greatest ``booked_at``.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import learn
from ..operators.dedupe import latest_per_key
from ..operators.learn import positive_probability
from ..session import work_dir
from ..sources import keyed_table
from ..sources.models import load_model, save_model
from ..sources.tables import read_table
from ..spec import PASSENGER
from . import evaluation, survival

BOOKING_COLUMNS = ("VoyageId", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare",
                   "Cabin", "Embarked", "channel")


def latest_versions(feed: DataFrame) -> DataFrame:
    """One row per BookingId: its latest version, and when each distinct one was booked."""
    return latest_per_key(feed, "BookingId", "booked_at", list(BOOKING_COLUMNS), "versions_at")


def _counted(latest: DataFrame) -> DataFrame:
    return latest.select("BookingId", *BOOKING_COLUMNS[:-1], "booked_at", "channel",
                         F.size("versions_at").cast("bigint").alias("versions"))


def current_state(feed: DataFrame) -> DataFrame:
    """One row per BookingId: its latest version and the number of distinct versions.

    Arrival order and ``received_at`` do not decide.  Feeding the result back
    in with the feed changes nothing: its rows repeat the latest versions.
    """
    return _counted(latest_versions(feed))


def merge_bookings(path: str, feed: DataFrame, merge_id: str, buckets: int = 64) -> None:
    """Merge delivered versions into the table of current bookings at ``path``.

    The table remembers when each version was booked, so a feed that is
    delivered again, in whole or in part, changes no row.
    """
    def resolve(rows: DataFrame) -> DataFrame:  # of each booking a stored and a changed row at most
        latest = F.max(F.struct("booked_at", *BOOKING_COLUMNS)).alias("latest")
        versions_at = F.array_distinct(F.flatten(F.collect_list("versions_at")))
        return rows.groupBy("BookingId").agg(latest, F.array_sort(versions_at).alias("versions_at")).select(
            "BookingId", "latest.*", "versions_at")

    keyed_table.merge(path, latest_versions(feed), "BookingId", resolve, merge_id, buckets)


def read_bookings(spark: SparkSession, path: str) -> DataFrame:
    """The current bookings that :func:`merge_bookings` keeps, with their number of versions."""
    return _counted(keyed_table.read_keyed(spark, path))


def _bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bookings")


def bookings_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed merged into a table keyed by BookingId, the latest version winning."""
    path = f"{work_dir(spark, 'bookings_current_state')}/bookings_current"
    merge_bookings(path, _bookings(spark, data_dir), "feed")
    return read_bookings(spark, path)


def _scorable() -> F.Column:
    present = F.lit(True)
    for c in PASSENGER.required_present:
        present = present & F.col(c).isNotNull()
    return present


def bookings_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current booking with the saved preprocessing-plus-classifier model."""
    manifest = read_table(spark, data_dir, "manifest")
    t = survival.train(survival.preprocess(manifest))
    out = work_dir(spark, "bookings_batch_scoring")
    save_model(t.model, f"{out}/model")
    model = load_model(f"{out}/model")
    current = current_state(_bookings(spark, data_dir)).where(_scorable())
    scored = model.transform(current).select(
        "BookingId", "VoyageId", positive_probability().alias("p"), "prediction")
    scored.write.mode("overwrite").parquet(f"{out}/scored_bookings")
    return spark.read.parquet(f"{out}/scored_bookings")


def history(feed: DataFrame) -> DataFrame:
    """Every distinct version of every booking with the time it was valid and what it changed.

    A version is valid from its ``booked_at`` to the next one's (null: still
    valid). ``changed`` names the columns that differ from the version before,
    null equal to null and NaN to NaN.
    """
    in_time = Window.partitionBy("BookingId").orderBy("valid_from")
    versions = (feed.dropDuplicates(["BookingId", "booked_at"]).withColumnRenamed("booked_at", "valid_from")
                .select("BookingId", F.row_number().over(in_time).cast("bigint").alias("version"), "valid_from",
                        F.lead("valid_from").over(in_time).alias("valid_to"), *BOOKING_COLUMNS,
                        F.lag(F.struct(*BOOKING_COLUMNS)).over(in_time).alias("__before")))
    changed = F.array_compact(F.array(*[
        F.when((F.col("version") > 1) & ~F.col(c).eqNullSafe(F.col(f"__before.{c}")), F.lit(c))
        for c in BOOKING_COLUMNS]))
    return versions.withColumn("changed", changed).drop("__before")


def bookings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full history of every booking, one row per version."""
    return history(_bookings(spark, data_dir))


def survival_scores(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add ``p`` of the given survival model to passenger rows, its inputs prepared as for the manifest.

    One pass: rows missing Pclass, SibSp or Parch get placeholder inputs for
    the model and a null ``p``.
    """
    prep = survival.preprocess(manifest).model
    placeholder = rows.withColumn("__scorable", _scorable()).fillna({c: 0 for c in PASSENGER.required_present})
    prepared = prep.transform(placeholder).withColumn("features", vector_to_array("features"))
    scored = learn.score_fixed(prepared, evaluation.GIVEN_INTERCEPT, evaluation.GIVEN_WEIGHTS)
    return scored.withColumn("p", F.when(F.col("__scorable"), F.col("p")))


def departure_passenger_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who was booked on each sailing when it left, as the booking stood then, with survival probability.

    A booking is on the list when the version valid at departure names the sailing.
    """
    versions = history(_bookings(spark, data_dir)).drop("changed", "version")
    sailings = read_table(spark, data_dir, "voyages").select("VoyageId", "departs_at")
    aboard = versions.join(sailings, "VoyageId").where(
        (F.col("valid_from") <= F.col("departs_at"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("departs_at"))))
    raw = aboard.withColumns({"__class": F.col("Pclass"), "__fare": F.col("Fare")})
    return survival_scores(raw, read_table(spark, data_dir, "manifest")).select(
        "VoyageId", "BookingId", F.col("valid_from").alias("booked_at"), "Name", F.col("__class").alias("Pclass"),
        F.col("__fare").alias("Fare"), "p")


def bookings_expected_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected survivors per sailing: the sum of current bookings' survival probabilities.

    Bookings missing Pclass, SibSp or Parch are counted as unscored.
    """
    scored = survival_scores(current_state(_bookings(spark, data_dir)), read_table(spark, data_dir, "manifest"))
    return scored.groupBy("VoyageId").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count(F.when(~F.col("__scorable"), 1)).alias("unscored"),
        F.coalesce(F.sum("p"), F.lit(0.0)).alias("expected_survivors"),
    )


def late_bookings_by_voyage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed delay per sailing over distinct versions: late (> 1 hour), early-stamped, worst."""
    versions = _bookings(spark, data_dir).select(
        "BookingId", "booked_at", "VoyageId", "received_at").dropDuplicates(["BookingId", "booked_at"])
    delay = F.expr("(unix_micros(received_at) - unix_micros(booked_at)) div 1000000")
    return versions.withColumn("delay", delay).groupBy("VoyageId").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("delay") > 3600, 1)).alias("late_versions"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("early_stamped"),
        F.max("delay").alias("max_delay_seconds"),
    )


# Equivalent SQL (DuckDB).
BOOKINGS_CURRENT_STATE_SQL = """
WITH v AS (SELECT BookingId, CAST(count(DISTINCT booked_at) AS BIGINT) AS versions
           FROM bookings GROUP BY BookingId),
l AS (SELECT * FROM bookings
      QUALIFY row_number() OVER (PARTITION BY BookingId ORDER BY booked_at DESC) = 1)
SELECT l.BookingId, VoyageId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked,
       booked_at, channel, versions
FROM l JOIN v ON l.BookingId = v.BookingId
"""
LATE_BOOKINGS_BY_VOYAGE_SQL = """
WITH v AS (
  SELECT DISTINCT BookingId, booked_at, VoyageId,
         CAST(trunc((epoch_us(received_at) - epoch_us(booked_at)) / 1000000.0) AS BIGINT) AS delay
  FROM bookings)
SELECT VoyageId, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(*) FILTER (WHERE delay > 3600) AS BIGINT) AS late_versions,
       CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS early_stamped,
       CAST(max(delay) AS BIGINT) AS max_delay_seconds
FROM v GROUP BY VoyageId
"""


BOOKINGS_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT ON (BookingId, booked_at) * FROM bookings),
w AS (
  SELECT *, row_number() OVER t AS version, lead(booked_at) OVER t AS valid_to,
         {", ".join(f"lag({c}) OVER t AS before_{c}" for c in BOOKING_COLUMNS)}
  FROM v WINDOW t AS (PARTITION BY BookingId ORDER BY booked_at))
SELECT BookingId, version, booked_at AS valid_from, valid_to, {", ".join(BOOKING_COLUMNS)},
       list_filter([{", ".join(
           f"CASE WHEN version > 1 AND {c} IS DISTINCT FROM before_{c} THEN '{c}' END" for c in BOOKING_COLUMNS)}],
                   lambda x: x IS NOT NULL) AS changed
FROM w
"""


def _given_margin() -> str:
    margin = f"CAST({evaluation.GIVEN_INTERCEPT!r} AS DOUBLE)"
    for i, w in enumerate(evaluation.GIVEN_WEIGHTS):
        margin = f"({margin} + features[{i + 1}] * CAST({w!r} AS DOUBLE))"
    return margin


# Scores of the passenger rows in a subquery ``cur`` that has emb and title: ``bp`` with ok and p.
_SCORED_SQL = rf"""
bf AS (
  SELECT c.*, c.Pclass IS NOT NULL AND c.SibSp IS NOT NULL AND c.Parch IS NOT NULL AS ok,
         [CAST(c.Pclass AS DOUBLE), coalesce(ds.idx, (SELECT k FROM k WHERE col = 'Sex')),
          CASE WHEN c.Age IS NULL OR isnan(c.Age) THEN means.age_mean ELSE c.Age END,
          CAST(c.SibSp AS DOUBLE), CAST(c.Parch AS DOUBLE),
          CASE WHEN c.Fare IS NULL OR isnan(c.Fare) THEN means.fare_mean ELSE c.Fare END,
          coalesce(de.idx, (SELECT k FROM k WHERE col = 'Embarked')),
          coalesce(dt.idx, (SELECT k FROM k WHERE col = 'Title'))] AS features
  FROM cur c CROSS JOIN means
  LEFT JOIN dict ds ON ds.col = 'Sex' AND ds.value = c.Sex
  LEFT JOIN dict de ON de.col = 'Embarked' AND de.value = c.emb
  LEFT JOIN dict dt ON dt.col = 'Title' AND dt.value = c.title),
bp AS (SELECT *, CASE WHEN ok THEN 1.0 / (1.0 + exp(-{_given_margin()})) END AS p FROM bf)
"""
_MODEL_INPUTS = r"coalesce(Embarked, 'S') AS emb, regexp_extract(Name, '([A-Za-z]+)\.', 1) AS title"
BOOKINGS_EXPECTED_SURVIVORS_SQL = survival.PREPROCESSED_SQL + f"""
, cur AS (
  SELECT *, {_MODEL_INPUTS}
  FROM bookings QUALIFY row_number() OVER (PARTITION BY BookingId ORDER BY booked_at DESC) = 1),
{_SCORED_SQL}
SELECT VoyageId, CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS unscored,
       coalesce(sum(p), 0.0) AS expected_survivors
FROM bp GROUP BY VoyageId
"""
# Every sailing meets the last version of each booking made by its departure; those naming it stay.
DEPARTURE_PASSENGER_SCORES_SQL = survival.PREPROCESSED_SQL + f"""
, state AS (
  SELECT v.VoyageId AS sailing, b.* FROM voyages v JOIN bookings b ON b.booked_at <= v.departs_at
  WHERE b.BookingId IN (SELECT BookingId FROM bookings o WHERE o.VoyageId = v.VoyageId)
  QUALIFY row_number() OVER (PARTITION BY v.VoyageId, b.BookingId ORDER BY b.booked_at DESC) = 1),
cur AS (SELECT *, {_MODEL_INPUTS} FROM state WHERE VoyageId = sailing),
{_SCORED_SQL}
SELECT VoyageId, BookingId, booked_at, Name, Pclass, Fare, p FROM bp
"""
