"""Passenger lists at departure, on bookings made up for the test."""

import datetime

from tidewise.plans import departures


def test_late_changes_make_lists_outdated_missing_or_surplus(spark):
    day = lambda n: datetime.datetime(2026, 3, n, 12, tzinfo=datetime.timezone.utc)
    feed = [(1, 1, 1, 1), (1, 5, 1, 12),   # changed in time, received late
            (2, 1, 1, 1), (2, 5, 2, 12),   # moved to the other sailing, received late
            (3, 1, 1, 1), (3, 1, 1, 1),    # a copy, no delay
            (4, 2, 1, 12), (4, 3, 1, 3)]   # the late version had been replaced before departure
    bookings = spark.createDataFrame([(b, day(at), v, day(r)) for b, at, v, r in feed],
                                     "BookingId long, booked_at timestamp, VoyageId long, received_at timestamp")
    voyages = spark.createDataFrame([(1, day(10), 2), (2, day(10), 5)], "VoyageId long, departs_at timestamp, capacity int")
    number = lambda t: t and t.day
    found = sorted((r[0], r[1], r[2], *map(number, r[3:])) for r in departures.list_gaps(bookings, voyages).collect())
    assert found == [(1, 1, "outdated", 5, 1, 12), (1, 2, "surplus", None, 1, 12), (2, 2, "missing", 5, None, 12)]
    curve = {(r["VoyageId"], r["day"].day): (r["days_left"], r["bookings"], r["berths_left"])
             for r in departures.booking_curve(bookings, voyages).collect()}
    assert curve[1, 1] == (9, 3, -1) and curve[1, 4] == (6, 4, -2) and curve[1, 10] == (0, 3, -1)
    assert curve[2, 5] == (5, 1, 4) and len(curve) == 10 + 6
