"""Helpers to measure shuffle volume when the user and movie tables are too large to broadcast."""

import re
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ratefold.models.examples import Examples
from ratefold.operators.lookup import BROADCAST_SETTING
from ratefold.operators.materialize import checkpoint, stage

N_RATINGS = 200_000


def make_dense_ratings(spark: SparkSession) -> DataFrame:
    """Generate many ratings for few users and movies, so lookup table shuffles are negligible."""
    ratings_df = spark.range(0, N_RATINGS, numPartitions=4).selectExpr(
        "id AS rating_id",
        "pmod(xxhash64(id, 1), 500) AS user_id",
        "pmod(xxhash64(id, 2), 500) AS movie_id",
        "(1 + pmod(xxhash64(id, 3), 10)) / 2 AS rating",
        "int(2000 + pmod(xxhash64(id, 4), 8)) AS rating_year",
    )
    return stage(ratings_df).rows


def make_dense_examples(spark: SparkSession) -> Examples:
    movie_features_df = spark.range(500).selectExpr(
        "id AS movie_id",
        "concat('Genre ', id % 3) AS genres",
        "int(1990 + id % 4) AS release_year",
    )
    return Examples(make_dense_ratings(spark), checkpoint(movie_features_df))


def make_dense_matrix(spark: SparkSession, value_col: str) -> DataFrame:
    """Generate N_RATINGS entries of a rank-one user-movie matrix with a small amount of noise."""
    pairs_df = spark.range(0, N_RATINGS, numPartitions=4).selectExpr(
        "id % 400 AS user_id",
        "id div 400 AS movie_id",
        "pmod(xxhash64(id), 2) / 2 AS noise",
    )
    value_expr = f"(user_id % 3) * (movie_id % 3) + noise AS {value_col}"
    return stage(pairs_df.selectExpr("user_id", "movie_id", value_expr)).rows


def measure_shuffle_bytes_per_rating(
    spark: SparkSession, job: Callable[[], object]
) -> float:
    """Run the job and return shuffle bytes written per rating, read from a temporary event log."""
    broadcast_limits = {
        BROADCAST_SETTING: "10000",
        "spark.sql.autoBroadcastJoinThreshold": "1",
    }
    jvm_context = spark.sparkContext._jsc.sc()
    with tempfile.TemporaryDirectory() as log_dir:
        listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm_context.applicationAttemptId(),
            spark._jvm.java.net.URI(Path(log_dir).as_uri()),
            jvm_context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false"),
            jvm_context.hadoopConfiguration(),
        )
        listener.start()
        jvm_context.listenerBus().waitUntilEmpty(60_000)
        jvm_context.addSparkListener(listener)
        for key, value in broadcast_limits.items():
            spark.conf.set(key, value)
        try:
            job()
            jvm_context.listenerBus().waitUntilEmpty(60_000)
        finally:
            for key in broadcast_limits:
                spark.conf.unset(key)
            jvm_context.removeSparkListener(listener)
            listener.stop()
        bytes_written = re.findall(
            rb'"Shuffle Bytes Written":(\d+)', Path(log_dir, "events").read_bytes()
        )
    assert bytes_written
    return sum(map(int, bytes_written)) / N_RATINGS
