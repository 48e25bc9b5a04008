"""Tables with one row per key: merges, replays and stops halfway. All rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from tidewise.operators.dedupe import latest_per_key
from tidewise.plans.bookings import current_state, merge_bookings, read_bookings
from tidewise.sources import keyed_table, releases
from tidewise.sources.tables import read_table


def latest(rows):
    return latest_per_key(rows, "k", "at")


def rows(spark, values):
    return spark.createDataFrame(values, "k bigint, at int, v string")


def content(spark, path):
    return sorted(((r["k"], r["at"], r["v"]) for r in keyed_table.read_keyed(spark, path).collect()), key=str)


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_merge_rewrites_only_touched_buckets(spark, scratch):
    path = f"{scratch}/table"
    keyed_table.merge(path, rows(spark, [(i, 1, "a") for i in range(100)] + [(None, 1, "n")]), "k", latest, "one", 8)
    before = files(path)
    keyed_table.merge(path, rows(spark, [(7, 2, "b"), (7, 0, "old")]), "k", latest, "two", 8)
    want = [(i, 1, "a") if i != 7 else (7, 2, "b") for i in range(100)] + [(None, 1, "n")]
    assert content(spark, path) == sorted(want, key=str)
    changed = set(files(path)) ^ set(before)
    assert len({os.path.dirname(f) for f in changed}) == 1
    keyed_table.merge(path, rows(spark, []), "k", latest, "three", 8)
    assert content(spark, path) == sorted(want, key=str)
    with pytest.raises(ValueError):
        keyed_table.merge(path, rows(spark, []), "k", latest, "a/b")


def test_table_that_starts_empty(spark, scratch):
    path = f"{scratch}/table"
    keyed_table.merge(path, rows(spark, []), "k", latest, "one")
    assert keyed_table.read_keyed(spark, path).columns == ["k", "at", "v"] and content(spark, path) == []
    keyed_table.merge(path, rows(spark, [(1, 1, "a")]), "k", latest, "two")
    assert content(spark, path) == [(1, 1, "a")]


def test_merge_stopped_while_swapping_is_finished(spark, scratch):
    path, change = f"{scratch}/table", rows(spark, [(i, 2, "b") for i in range(0, 100, 2)])
    keyed_table.merge(path, rows(spark, [(i, 1, "a") for i in range(100)]), "k", latest, "one", 4)
    keyed_table.merge(path, change, "k", latest, "two", 4)
    want = content(spark, path)
    # as if Spark had been stopped when one bucket was removed and its new files were not yet in place
    os.rename(f"{path}/{keyed_table.BUCKET}=1", f"{scratch}/removed")
    assert content(spark, path) != want
    keyed_table.merge(path, change, "k", latest, "two", 4)
    assert content(spark, path) == want and len(want) == 100


def test_feed_in_parts_and_again_gives_the_same_bookings(spark, odd, scratch):
    path, feed = f"{scratch}/bookings", read_table(spark, odd, "bookings")
    cut = feed.select(F.percentile_approx("received_at", 0.5)).first()[0]
    late, early = feed.where(F.col("received_at") >= F.lit(cut)), feed.where(F.col("received_at") < F.lit(cut))
    for merge_id, part in (("late", late), ("early", early), ("again", feed.where("BookingId % 3 = 0"))):
        merge_bookings(path, part, merge_id, 4)
    got, want = read_bookings(spark, path), current_state(feed)
    assert got.schema.names == want.schema.names
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_readers_follow_the_published_run(spark, scratch):
    root = f"{scratch}/daily"
    with pytest.raises(FileNotFoundError):
        releases.published_folder(spark, root)
    first, second = releases.new_run(), releases.new_run()
    seen = []
    for run in (first, second, first):
        spark.range(1).write.mode("overwrite").parquet(f"{releases.run_folder(root, run)}/t")
        seen.append(releases.published_run(spark, root))
        releases.publish(spark, root, run)
    assert seen == [None, first, second]
    assert releases.published_folder(spark, root) == f"{root}/runs/{first}"
