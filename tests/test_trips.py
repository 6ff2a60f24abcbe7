"""Trip versions, settled trips and the export page on literal rows."""

import datetime as dt

from fleetindex.plans import trips as tr

AS_OF = "2025-03-02 00:00:00"


def t(h, m, s, us=0):
    return dt.datetime(2025, 3, 1, h, m, s, us)


CASES = [
    (1, t(8, 0, 0), t(8, 2, 0), False),
    (2, t(9, 0, 0), t(9, 2, 1), True),
    (3, t(11, 0, 0, 900000), t(11, 2, 1, 100000), True),
    (4, t(11, 59, 59), t(12, 30, 0), True),
    (5, t(12, 0, 0), t(12, 30, 0), False),
    (6, t(7, 0, 0), None, False),
    (7, t(6, 0, 0), t(5, 0, 0), False),
]


def versions(spark, rows):
    return spark.createDataFrame(rows, "trip_id bigint, robot_serial string, pilot_name string, "
                                 "trip_started_at timestamp_ntz, trip_ended_at timestamp_ntz, "
                                 "updated_at timestamp_ntz")


def literal_trips(spark):
    upd = dt.datetime(2025, 3, 1, 23, 0, 0)
    return versions(spark, [(i, " c10001", "Pilot_A ", s, e, upd) for i, s, e, _ in CASES])


def test_settled_long_trips_literal_cases(spark):
    got = tr.settled_long_trips(tr.current_trips(literal_trips(spark)), AS_OF).collect()
    assert sorted(r["trip_id"] for r in got) == [i for i, *_, keep in CASES if keep]
    lengths = {r["trip_id"]: r["length_seconds"] for r in got}
    assert lengths[3] == 121 and lengths[2] == 121 and lengths[4] == 1801
    assert {r["device_id"] for r in got} == {"C10001"}


def test_quarantine_reasons(spark):
    got = {r["trip_id"]: r["reason"] for r in tr.trip_quarantine(tr.current_trips(literal_trips(spark)), AS_OF).collect()}
    assert got == {1: "too_short", 5: "unsettled", 6: "unfinished", 7: "reversed"}


def test_current_version_rules(spark):
    a = dt.datetime(2025, 3, 1, 10, 0, 0)
    rows = [
        (1, "C10001", "p", a, None, a),                                  # older, in progress
        (1, "C10001", "p", a, a + dt.timedelta(minutes=30), a + dt.timedelta(hours=1)),
        (1, "C10001", "p", a, a + dt.timedelta(minutes=30), a + dt.timedelta(hours=1)),  # exact repeat
        (2, "C10002", "p", a, None, a),                                  # tie on updated_at: ended wins
        (2, "C10002", "p", a, a + dt.timedelta(minutes=5), a),
        (2, "C10002", "p", a, a + dt.timedelta(minutes=9), a),           # later end wins
        (3, "C10003", "p", a, a + dt.timedelta(minutes=5), a + dt.timedelta(hours=2)),
        (3, "C10003", "p", a, None, a + dt.timedelta(hours=1)),          # late arrival, older version
    ]
    got = {r["trip_id"]: r for r in tr.current_trips(versions(spark, rows)).collect()}
    assert len(got) == 3
    assert got[1]["trip_ended_at"] == a + dt.timedelta(minutes=30)
    assert got[2]["trip_ended_at"] == a + dt.timedelta(minutes=9)
    assert got[3]["trip_ended_at"] == a + dt.timedelta(minutes=5)
    # Merging in any order, or twice, gives the same table.
    again = tr.current_trips(versions(spark, rows[::-1] + rows)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got.values()))


def test_page_order_and_offset(spark):
    base = dt.datetime(2025, 2, 1)
    rows = [(i, f"C1{i % 3:04d}", f"p{i % 2}", base + dt.timedelta(minutes=10 * (i // 2)),
             base + dt.timedelta(minutes=10 * (i // 2) + 5), base) for i in range(40)]
    page = tr.select_trips(tr.current_trips(versions(spark, rows)), AS_OF, offset=5, limit=10).collect()
    assert len(page) == 10
    keys = [(r["start_ts"], r["device_name"], r["pilot_name"]) for r in page]
    full = sorted(((base + dt.timedelta(minutes=10 * (i // 2)), f"C1{i % 3:04d}", f"p{i % 2}") for i in range(40)),
                  key=lambda k: (-k[0].timestamp(), k[1], k[2]))
    assert keys == full[5:15]


def test_serials_and_names_lose_all_white_space_around(spark):
    row = spark.createDataFrame([(" \tc10001\n", "\n Ada B\t ")], "serial string, name string").select(
        tr.normalise_serial("serial"), tr.normalise_pilot("name")
    ).first()
    assert tuple(row) == ("C10001", "ada b")
