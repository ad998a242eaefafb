"""Detect level shifts in spend using binary segmentation of each series."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, count, inline, lag, pandas_udf

from billwright.functions import exact
from billwright.schemas import SERIES_KEY

# Treat gains within this relative tolerance as tied, to allow for floating-point error.
_TIE_TOLERANCE = 1e-12


def detect_level_shifts(
    packed: DataFrame, min_points: int = 28, min_gain: float = 0.05
) -> DataFrame:
    """Split each series' history into segments with a stable mean and return one row per segment.

    A split must leave at least ``min_points`` dates on each side and reduce the squared error by
    more than ``min_gain``, as a fraction of the whole series' squared error.
    """

    @pandas_udf("array<int>")
    def assign_segments_udf(histories: pd.Series) -> pd.Series:
        return histories.map(
            lambda spend: _assign_segments(spend, min_points, min_gain)
        )

    series_window = Window.partitionBy(*SERIES_KEY).orderBy("segment_no")
    return (
        packed.withColumn("segment_no", assign_segments_udf("history.spend"))
        .select(*SERIES_KEY, inline(arrays_zip("segment_no", "history")))
        .groupBy(*SERIES_KEY, "segment_no")
        .agg(
            F.min("history.date").alias("start_date"),
            F.max("history.date").alias("end_date"),
            count("*").alias("n_points"),
            exact.mean("history.spend").alias("mean_spend"),
        )
        .withColumn("previous_mean", lag("mean_spend").over(series_window))
    )


def _assign_segments(spend: np.ndarray, min_points: int, min_gain: float) -> np.ndarray:
    """Return the 1-based segment number of each point."""
    # Subtract the first value so that a constant series is exactly zero and yields no gain.
    values = spend - spend[0]
    gain_threshold = min_gain * values.var() * len(values)
    segment_numbers = np.ones(len(values), dtype=np.int32)
    pending = [(0, len(values))]
    while pending:
        start, end = pending.pop()
        size = end - start
        n_left = np.arange(min_points, size - min_points + 1)
        sums = values[start:end].cumsum()
        gains = (
            np.square(sums[n_left - 1] * size - sums[-1] * n_left)
            / size
            / (n_left * (size - n_left))
        )
        if gains.max(initial=0) > gain_threshold:
            split_index = (
                start + n_left[np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))]
            )
            segment_numbers[split_index:] += 1
            pending += [(start, split_index), (split_index, end)]
    return segment_numbers
