"""Interval outlier jobs: 5-minute bucket features and isolation-forest flags.

The bucket table has one row per 5 minutes of the log's time span, so its
size does not grow with traffic. It is written below the checkpoint folder
once, because fitting reads it several times: to count, to sample, and to
set the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.operators import outliers as I
from hitlens.operators.bots import any_bot_signal
from hitlens.operators.iforest import IsolationForest
from hitlens.plans.tables import hits, whole_log
from hitlens.session import materialize

FEATURE_INPUT = ["ts", "ip", "ua_is_bot"]
BUCKET_MINUTES = 5
SEED = 42


def interval_features(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, distinct addresses and declared-bot mix per 5-minute bucket."""
    return I.interval_features(hits(spark, folder, FEATURE_INPUT), BUCKET_MINUTES)


def approx_interval_features(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute bucket features with an estimated distinct-address count."""
    return I.interval_features(hits(spark, folder, FEATURE_INPUT), BUCKET_MINUTES,
                               approximate_ips=True)


def interval_features_with_hidden_bots(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute bucket features where bots include busy addresses and bot-like agents."""
    signals = any_bot_signal(hits(spark, folder, FEATURE_INPUT + ["ua_header"]))
    return I.interval_features(signals, BUCKET_MINUTES, bot=F.col("is_bot"))


def score_buckets(spark: SparkSession, features: DataFrame, seed: int = SEED,
                  contamination: float = 0.05) -> DataFrame:
    """Fit a forest on the bucket features and flag the same buckets."""
    stable = materialize(features, "bucket-features")
    forest = IsolationForest(("requests", "unique_ips"), trees=100, sample_size=256,
                             contamination=contamination, seed=seed)
    model = forest.fit(stable, key="time_interval", set_threshold=False)
    return model.flag_within(stable, contamination)


def interval_isolation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute buckets scored and flagged by an isolation forest."""
    return score_buckets(spark, interval_features(spark, folder))


def log_isolation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scored buckets over both layouts of the log."""
    features = I.interval_features(whole_log(spark, folder, FEATURE_INPUT), BUCKET_MINUTES)
    return score_buckets(spark, features)


def anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Number, mean and largest requests and mean bot ratio of the flagged buckets."""
    return I.anomaly_summary(interval_isolation_scores(spark, folder))


def top_anomalous_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The five flagged buckets with most requests."""
    return I.top_anomalies(interval_isolation_scores(spark, folder))


def anomalies_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged buckets per UTC hour of day."""
    return I.anomalies_by_hour(interval_isolation_scores(spark, folder))


def anomaly_bot_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Declared-bot and human requests inside the flagged buckets, with shares."""
    return I.anomaly_bot_mix(interval_isolation_scores(spark, folder))
