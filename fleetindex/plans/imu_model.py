"""A robust model of normal IMU acceleration, and trip scores against it.

Normal behaviour is summarised by the median and the median absolute
deviation (MAD) of the acceleration magnitude over all IMU messages. A
message's score is its robust z-score, ``(|accel| - median) / (1.4826 MAD)``;
messages scoring above ``threshold`` are egregious events. Both statistics
are approximate quantiles computed by Spark in one pass each; only the two
fitted numbers reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetindex.plans.telemetry import telemetry_dedup
from fleetindex.session import shared_root

MAD_TO_SIGMA = 1.4826
EVENT_THRESHOLD = 8.0


@dataclass(frozen=True)
class ImuModel:
    median: float
    mad: float

    @property
    def scale(self) -> float:
        return max(self.mad * MAD_TO_SIGMA, 1e-9)


def imu_messages(telemetry: DataFrame) -> DataFrame:
    return telemetry_dedup(telemetry).filter((F.col("topic") == "imu") & F.col("accel").isNotNull())


def fit_imu_model(imu: DataFrame, accuracy: int = 10_000) -> ImuModel:
    """Median and MAD of |accel| over the given IMU messages."""
    mag = F.abs("accel")
    med = imu.agg(F.percentile_approx(mag, 0.5, accuracy).alias("m")).first()["m"]
    if med is None:
        return ImuModel(0.0, 0.0)
    mad = imu.agg(F.percentile_approx(F.abs(mag - F.lit(med)), 0.5, accuracy).alias("d")).first()["d"]
    return ImuModel(float(med), float(mad or 0.0))


def score_trips(imu: DataFrame, model: ImuModel, threshold: float = EVENT_THRESHOLD) -> DataFrame:
    """Per trip: IMU messages, peak |accel|, peak score, egregious events and a flag."""
    score = (F.abs("accel") - F.lit(model.median)) / F.lit(model.scale)
    per = imu.withColumn("score", score).groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n_imu"),
        F.max(F.abs("accel")).alias("max_abs_accel"),
        F.max("score").alias("max_score"),
        F.count(F.when(F.col("score") > F.lit(threshold), F.lit(1))).alias("n_events"),
    )
    return per.withColumn("anomalous", F.col("n_events") > 0).withColumn(
        "model_median", F.lit(model.median)
    ).withColumn("model_mad", F.lit(model.mad))


def imu_anomaly_model(telemetry: DataFrame, threshold: float = EVENT_THRESHOLD) -> DataFrame:
    """Fit the model on all IMU messages and score every trip that has any.

    Fitting reads the messages twice and scoring once more, so the
    deduplicated messages (two columns) are saved once to the shared
    checkpoint folder instead of being deduplicated three times.
    """
    shared_root(telemetry.sparkSession)
    imu = imu_messages(telemetry).select("trip_id", "accel").checkpoint(eager=True)
    return score_trips(imu, fit_imu_model(imu), threshold)
