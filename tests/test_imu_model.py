"""The IMU model flags held-out trips with injected spikes and spares clean ones."""

import datetime as dt
import random

from fleetindex.plans.imu_model import fit_imu_model, imu_messages, score_trips


def synthetic_imu(seed, trips, spiky):
    # Made-up accelerometer traces: noise around gravity, plus a few spikes.
    rng = random.Random(seed)
    rows = []
    t0 = dt.datetime(2025, 6, 1)
    for trip in trips:
        for seq in range(200):
            accel = 9.81 + rng.gauss(0, 0.6)
            if trip in spiky and seq in (50, 51):
                accel = rng.uniform(35, 90) * rng.choice([1, -1])
            rows.append((trip, "imu", seq, t0 + dt.timedelta(seconds=15 * seq), None, None, accel))
    return rows


SCHEMA = "trip_id bigint, topic string, seq bigint, ts timestamp_ntz, lat double, lon double, accel double"


def test_held_out_trips_are_classified(spark):
    train = spark.createDataFrame(synthetic_imu(1, range(0, 40), {3, 7}), SCHEMA)
    model = fit_imu_model(imu_messages(train))
    held_trips = range(100, 140)
    spiky = set(range(100, 140, 5))
    held = spark.createDataFrame(synthetic_imu(2, held_trips, spiky), SCHEMA)
    flagged = {r["trip_id"] for r in score_trips(imu_messages(held), model).filter("anomalous").collect()}
    assert flagged == spiky
