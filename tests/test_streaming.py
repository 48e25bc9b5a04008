import datetime as dt
import os

from pyspark.ml import PipelineModel

from tidewise.plans import survival
from tidewise.sources.tables import read_table
from tidewise.streaming import bookings as feed
from tidewise.streaming import uploads as upload_stream

T0 = dt.datetime(2026, 5, 1, 8, 0)


def booking(i, booked, received, voyage=7, pclass=3):
    # A made-up booking version.
    return (i, voyage, pclass, f"P{i}, Mr. Q", "male", 30.0, 0, 0, "T", 10.0, None, "S",
            booked, received, "web")


def land(spark, rows, folder):
    spark.createDataFrame(rows, feed.BOOKING_SCHEMA).coalesce(1).write.parquet(folder)


def test_dedupe_survives_restart_and_keeps_amendments(spark, scratch):
    first = [booking(1, T0, T0), booking(1, T0, T0), booking(2, T0, T0)]
    second = [booking(1, T0, T0), booking(1, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(days=9)),
              booking(3, T0, T0 + dt.timedelta(days=9))]
    for i, rows in enumerate((first, second)):
        land(spark, rows, f"{scratch}/landing/slice_{i}")
        stream = feed.booking_stream(spark, f"{scratch}/landing/*")
        feed.run_available(feed.start_dedupe(stream, f"{scratch}/out", f"{scratch}/ckpt"))
    got = sorted((r["BookingId"], r["booked_at"]) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(1, T0), (1, T0 + dt.timedelta(hours=1)), (2, T0), (3, T0)]


def test_hourly_counts_drop_late_versions(spark, scratch):
    rows = [booking(1, T0, T0 + dt.timedelta(minutes=3)),
            booking(1, T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(minutes=31)),
            booking(2, T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(hours=23)),
            booking(2, T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(hours=23)),   # redelivery
            booking(3, T0 + dt.timedelta(minutes=20), T0 + dt.timedelta(hours=30)),   # too late
            booking(4, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=1) - dt.timedelta(seconds=4))]
    land(spark, rows, f"{scratch}/landing/slice_0")
    stream = feed.booking_stream(spark, f"{scratch}/landing/*")
    feed.run_available(feed.start_hourly(stream, f"{scratch}/out", f"{scratch}/ckpt"))
    got = {r["window_start"]: (r["versions"], r["bookings"])
           for r in feed.hourly_counts(spark, f"{scratch}/out").collect()}
    assert got == {T0: (3, 2), T0 + dt.timedelta(hours=1): (1, 1)}
    assert feed.late_versions(spark, f"{scratch}/out") == 1


def test_a_booking_stamped_ahead_does_not_shut_out_later_versions(spark, scratch):
    hour, minute = dt.timedelta(hours=1), dt.timedelta(minutes=1)
    slices = [[booking(1, T0 + 48 * hour, T0), booking(2, T0 - 30 * hour, T0), booking(2, T0 - 30 * hour, T0)],
              [booking(3, T0 + hour, T0 + 2 * hour)],
              [booking(4, T0 + hour + minute, T0 + 3 * hour), booking(5, T0 - 40 * hour, T0 + 3 * hour)]]
    for i, rows in enumerate(slices):
        land(spark, rows, f"{scratch}/landing/slice_{i}")
        stream = feed.booking_stream(spark, f"{scratch}/landing/*")
        feed.run_available(feed.start_hourly(stream, f"{scratch}/out", f"{scratch}/ckpt"))
    got = {r["window_start"]: (r["versions"], r["bookings"])
           for r in feed.hourly_counts(spark, f"{scratch}/out").collect()}
    assert got == {T0 + 48 * hour: (1, 1), T0 + hour: (2, 2)}
    assert feed.late_versions(spark, f"{scratch}/out") == 2


def test_scores_merge_keeps_latest_version(spark, scratch, sf001):
    t = survival.train(survival.preprocess(read_table(spark, sf001, "manifest")))
    model = PipelineModel(stages=t.model.stages)
    later = T0 + dt.timedelta(hours=5)
    batches = [[booking(1, later, later, pclass=1), booking(2, T0, T0)],
               [booking(1, T0, later + dt.timedelta(days=1), pclass=2),   # older version, late
                booking(2, T0, T0), booking(3, T0, T0, pclass=None)]]
    for i, rows in enumerate(batches):
        land(spark, rows, f"{scratch}/landing/slice_{i}")
        stream = feed.booking_stream(spark, f"{scratch}/landing/*")
        feed.run_available(feed.start_scores_merge(stream, model, f"{scratch}/table", f"{scratch}/ckpt"))
    got = {r["BookingId"]: r for r in feed.read_merged(spark, f"{scratch}/table").collect()}
    assert got[1]["booked_at"] == later and got[1]["p"] is not None
    assert got[3]["p"] is None and got[3]["prediction"] is None
    assert len(got) == 3


def test_upload_stream_reads_each_file_once(spark, scratch):
    landing_name = "landing-x1"
    landing = f"{scratch}/{landing_name}"
    header = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    uploads = {"a.csv": [header, '1,0,3,"A, Mr. B",male,22,1,0,T,7.25,,S', ""],
               "b.csv": [header, '2,x,3,"C, Mr. D",male,22,1,0,T,7.25,,S']}
    for round_names in (["a.csv"], ["b.csv"]):
        for name in round_names:
            os.makedirs(landing, exist_ok=True)
            with open(f"{landing}/{name}", "w") as fh:
                fh.write("\n".join(uploads[name]) + "\n")
        stream = upload_stream.upload_stream(spark, landing)
        upload_stream.start_ingest(stream, landing_name, f"{scratch}/out", f"{scratch}/ckpt") \
            .awaitTermination()
    typed = spark.read.parquet(f"{scratch}/out/manifest").collect()
    bad = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert [(r["file_name"], r["PassengerId"]) for r in typed] == [("a.csv", 1)]
    assert [(r["file_name"], r["line_no"], r["reason"]) for r in bad] == [("b.csv", 2, "bad_label")]


def test_waiting_uploads_share_a_micro_batch(spark, scratch):
    landing = f"{scratch}/landing-x2"
    os.makedirs(landing)
    for n in range(3):  # made-up uploads
        with open(f"{landing}/{n}.csv", "w") as fh:
            fh.write("PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\n"
                     f'{n},0,3,"A, Mr. B",male,22,1,0,T,7.25,,S\n')
    stream = upload_stream.upload_stream(spark, landing)
    upload_stream.start_ingest(stream, "landing-x2", f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    rows = spark.read.parquet(f"{scratch}/out/manifest").collect()
    assert sorted((r["file_name"], r["PassengerId"], r["batch_id"]) for r in rows) == [
        ("0.csv", 0, 0), ("1.csv", 1, 0), ("2.csv", 2, 0)]
