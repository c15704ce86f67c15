"""Pool stored feature maps and standardise the pooled ``features``."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from lesionlake.functions.expressions import (
    array,
    double,
    has_no_nulls,
    is_finite,
    named_columns,
)


def filter_valid_maps(maps_df: DataFrame, n_channels: int) -> DataFrame:
    """Drop feature maps whose ``activations`` do not match their shape or contain null or non-finite values."""
    return maps_df.filter(
        f"""height > 0 AND width > 0 AND size(activations) = {n_channels}D * height * width
        AND {has_no_nulls("activations")}
        AND {is_finite("array_min(activations)")} AND {is_finite("array_max(activations)")}"""
    )


def global_average_pool(maps_df: DataFrame, n_channels: int) -> DataFrame:
    """Reduce each map that passes ``filter_valid_maps`` to ``features``, the per-channel mean over all positions."""
    positions_expr = f"sequence(channel, size(activations) - 1, {n_channels})"
    sum_expr = f"aggregate({positions_expr}, 0D, (total, position) -> total + activations[position])"
    features_expr = f"transform(sequence(0, {n_channels - 1}), channel -> {sum_expr} / (height * width))"
    return filter_valid_maps(maps_df, n_channels).selectExpr(
        "* EXCEPT (height, width, activations)", f"{features_expr} AS features"
    )


def explode_channels(df: DataFrame, *columns: str) -> DataFrame:
    """Explode ``features`` to long format: the given columns, ``channel`` and ``value``."""
    return df.selectExpr(*columns, "posexplode_outer(features) AS (channel, value)")


class Normaliser(NamedTuple):
    """Standardises features as ``(value - mean) * scale``. The scale is 0 for a constant channel."""

    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, training_df: DataFrame, n_channels: int) -> "Normaliser":
        """Fit to the mean and sample standard deviation of the training rows."""
        scale_expr = "IF(min(value) < max(value), coalesce(try_divide(1, stddev_samp(value)), 0), 0)"
        stats_df = (
            explode_channels(training_df)
            .groupBy("channel")
            .agg(*named_columns(mean="avg(value)", scale=scale_expr))
        )
        normaliser = cls(np.zeros(n_channels), np.zeros(n_channels))
        for row in stats_df.collect():
            normaliser.mean[row.channel], normaliser.scale[row.channel] = (
                row.mean,
                row.scale,
            )
        return normaliser

    def apply(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) * self.scale

    def transform(self, df: DataFrame) -> DataFrame:
        mean_expr, scale_expr = (f"{array(map(double, values))}[i]" for values in self)
        normalised_expr = f"transform(features, (value, i) -> IF({scale_expr} = 0, 0D, (value - {mean_expr}) * {scale_expr}))"
        return df.selectExpr("* EXCEPT (features)", f"{normalised_expr} AS features")
