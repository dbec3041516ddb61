"""Target and one-hot encoding of return features, fitted only on the training set of a time-based split."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    log1p,
    month,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from mandilake.functions.rates import as_double, ratio
from mandilake.operators.reshape import melt, with_summary
from mandilake.sources.scratch import materialize

SPLIT_DATE = date(2025, 10, 1)
SMOOTHING = 50.0

TARGET_ENCODED = {"category_rate": "category", "brand_rate": "brand"}
ONE_HOT_ENCODED = {"payment_onehot": "payment_method", "device_onehot": "device"}


def split_and_encode(
    features: DataFrame, split_date: date = SPLIT_DATE
) -> tuple[DataFrame, DataFrame]:
    """Assign lines before ``split_date`` to 'train' and the rest to 'test', and encode both using training statistics.

    Returns the encoded lines and the ``level_counts`` needed to apply the same encoding to new data.
    """
    is_train = col("order_date") < split_date
    lines = materialize(features).withColumn(
        "split", when(is_train, "train").otherwise("test")
    )
    levels = materialize(level_counts(lines.filter(is_train)))
    return encode(lines, levels), levels


def level_counts(train: DataFrame) -> DataFrame:
    """Fit the encodings by counting ``lines`` and ``returns`` for each ``level`` of each categorical ``feature``."""
    features = {name: col(name) for name in (TARGET_ENCODED | ONE_HOT_ENCODED).values()}
    return (
        melt(train, features, "feature", "level", "is_returned")
        .groupBy("feature", "level")
        .agg(count("*").alias("lines"), F.sum("is_returned").alias("returns"))
    )


def encode(
    lines: DataFrame, levels: DataFrame, smoothing: float = SMOOTHING
) -> DataFrame:
    """Add the encoded columns to ``lines``. Returns no rows if ``levels`` is empty.

    Target encoding smooths each level's return rate towards the overall rate, using ``smoothing`` as the pseudo-count.
    Unseen levels get the overall rate when target encoded and an all-zero array when one-hot encoded.
    """

    def is_feature(name: str) -> Column:
        return col("feature") == name

    def one_hot_encode(name: str) -> Column:
        return transform(
            f"_levels_{name}", lambda level: level.eqNullSafe(col(name)).cast("int")
        )

    vocabularies = [
        sort_array(collect_list(when(is_feature(name), col("level")))).alias(
            f"_levels_{name}"
        )
        for name in ONE_HOT_ENCODED.values()
    ]
    train_stats = levels.agg(
        ratio(F.sum("returns"), F.sum("lines")).alias("_prior"), *vocabularies
    )
    encoded = with_summary(lines, train_stats).filter(col("_prior").isNotNull())

    smoothed_rate = (zeroifnull("returns") + smoothing * col("_prior")) / (
        zeroifnull("lines") + smoothing
    )
    for output_name, name in TARGET_ENCODED.items():
        counts = levels.filter(is_feature(name)).select(
            col("level").alias(name), "lines", "returns"
        )
        encoded = (
            encoded.join(counts, name, "left")
            .withColumn(output_name, smoothed_rate)
            .drop("lines", "returns")
        )
    return encoded.select(
        *lines.columns,
        *TARGET_ENCODED,
        log1p(as_double("unit_price")).alias("log_price"),
        month("order_date").alias("month"),
        *[
            one_hot_encode(name).alias(output_name)
            for output_name, name in ONE_HOT_ENCODED.items()
        ],
    )
