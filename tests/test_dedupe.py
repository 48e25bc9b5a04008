import datetime as dt

from pyspark.sql import functions as F

from tidewise.operators.dedupe import distinct_rows, duplicate_keys
from tidewise.plans.bookings import current_state

NAN = float("nan")


def test_distinct_rows_treat_null_and_nan_as_equal(spark):
    df = spark.createDataFrame([(1, NAN, None), (1, NAN, None), (1, 2.0, None), (1, 2.0, "a")],
                               "k int, x double, s string")
    got = sorted((str(r["x"]), str(r["s"]), r["copies"]) for r in distinct_rows(df).collect())
    assert got == [("2.0", "None", 1), ("2.0", "a", 1), ("nan", "None", 2)]


def test_duplicate_keys_name_differing_columns(spark):
    df = spark.createDataFrame(
        [(1, 10.0, "S", "x"), (1, 10.0, "S", "x"), (2, NAN, "S", "y"), (2, NAN, None, "y"),
         (3, 1.0, "C", "z"), (4, 5.0, "Q", "w"), (4, 6.0, "Q", "w")],
        "k int, fare double, emb string, name string")
    got = {r["k"]: (r["rows"], r["distinct_versions"], r["differing"]) for r in duplicate_keys(df, "k").collect()}
    assert got == {1: (2, 1, []), 2: (2, 2, ["emb"]), 4: (2, 2, ["fare"])}


def bookings(spark, rows):
    return spark.createDataFrame(rows, "BookingId bigint, VoyageId bigint, Pclass int, Name string, "
                                       "Sex string, Age double, SibSp int, Parch int, Ticket string, "
                                       "Fare double, Cabin string, Embarked string, booked_at timestamp, "
                                       "received_at timestamp, channel string")


def test_current_state_latest_wins_and_is_idempotent(spark):
    t0 = dt.datetime(2026, 3, 1, 10, 0)
    base = (1, 7, 1, "A, Mr. B", "male", 30.0, 0, 0, "T", 50.0, "C1", "S")
    rows = [base + (t0, t0 + dt.timedelta(minutes=5), "web"),
            base + (t0, t0 + dt.timedelta(minutes=5), "web"),                       # redelivery
            base[:10] + (None, "S") + (t0 + dt.timedelta(hours=2), t0, "agent"),    # amendment, early stamp
            (2, 7, 3, "C, Mrs. D", "female", None, 1, 0, "T", 8.0, None, None, t0, t0, None)]
    feed = bookings(spark, rows)
    state = {r["BookingId"]: r for r in current_state(feed).collect()}
    assert state[1]["Cabin"] is None and state[1]["versions"] == 2 and state[1]["channel"] == "agent"
    assert state[2]["versions"] == 1
    again = current_state(feed.unionByName(current_state(feed).drop("versions")
                                           .withColumn("received_at", F.col("booked_at")),
                                           allowMissingColumns=True))
    assert sorted(again.collect()) == sorted(current_state(feed).collect())
