"""Distribution drift between two sets of windows, per label and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    when,
)

from stridemill.functions.numeric import is_finite
from stridemill.schemas import CHANNELS

# Each CDF has an error of at most 1/(2 * quantiles) + 1/accuracy, which bounds the error of the
# Kolmogorov-Smirnov distance at 0.0007.
_N_QUANTILES = 2000
_QUANTILE_ACCURACY = 10_000


def compute_channel_drift(feed: DataFrame, training: DataFrame) -> DataFrame:
    """Compute counts, means and Kolmogorov-Smirnov ``distance`` over both datasets' finite values.

    A single pass reduces each dataset to a quantile sketch map-side. The distance is computed from
    those quantiles, so the raw values are never sorted or shuffled. A label and channel pair is
    omitted unless it has finite values in both datasets.
    """
    keys = ["label", "channel"]
    is_feed = col("is_feed")
    feed, training = (
        df.select("label", lit(feed_flag).alias("is_feed"), *CHANNELS)
        for df, feed_flag in ((feed, True), (training, False))
    )
    percentiles_sql = ", ".join(
        f"{(i + 0.5) / _N_QUANTILES}D" for i in range(_N_QUANTILES)
    )
    quantiles = percentile_approx(
        "value", expr(f"array({percentiles_sql})"), _QUANTILE_ACCURACY
    )
    stats = (
        feed.union(training)
        .unpivot(["label", "is_feed"], list(CHANNELS), "channel", "value")
        .filter(is_finite("value"))
        .groupBy(*keys, "is_feed")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            quantiles.alias("quantiles"),
        )
    )
    rank_diff = F.sum(when(is_feed, 1).otherwise(-1)).over(
        Window.partitionBy(keys).orderBy("at")
    )
    return (
        stats.select(*keys, "is_feed", "n", "mean", explode("quantiles").alias("at"))
        .withColumn("lead", rank_diff)
        .groupBy(keys)
        .agg(
            F.max(when(is_feed, col("n"))).alias("n_feed"),
            F.max(when(~is_feed, col("n"))).alias("n_training"),
            F.max(when(is_feed, col("mean"))).alias("feed_mean"),
            F.max(when(~is_feed, col("mean"))).alias("training_mean"),
            (F.max(F.abs("lead")) / _N_QUANTILES).alias("distance"),
        )
        .dropna(subset=["n_feed", "n_training"])
    )
