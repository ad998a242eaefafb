"""Robust scaling by median and interquartile range (IQR), so outliers don't distort the scale."""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
)

from billwright.functions.exact import round_half_even
from billwright.operators.percentiles import (
    compute_exact_percentiles,
    compute_global_percentiles,
)
from billwright.schemas import ANOMALY_FEATURES, SCALER, to_ddl

QUARTILES = (0.25, 0.5, 0.75)
SCALED_DECIMALS = 6

# Several features are means of binary flags, so their IQR is often zero.
_MIN_IQR = 1e-12


@dataclass(frozen=True)
class Scaler:
    """Each feature's median and IQR scale. Both are None for an all-null feature."""

    statistics: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, vectors: DataFrame) -> "Scaler":
        """Fit the scaler using exact quartiles over all vectors."""
        global_stats = _quartiles_to_statistics(
            compute_global_percentiles(vectors, ANOMALY_FEATURES, QUARTILES)
        ).first()
        return cls({name: tuple(global_stats[name]) for name in ANOMALY_FEATURES})

    def columns(self) -> dict[str, Column]:
        """Return the scaled column expression for each feature."""
        return {
            name: robust_scale(col(name), lit(median), lit(scale))
            for name, (median, scale) in self.statistics.items()
        }

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame."""
        return spark.createDataFrame(
            pa.Table.from_pylist(self.records()), to_ddl(SCALER)
        )

    def records(self) -> list[dict]:
        """Return the statistics as records of ``feature``, ``median`` and ``scale``."""
        return [
            {"feature": name, "median": median, "scale": scale}
            for name, (median, scale) in self.statistics.items()
        ]


def robust_scale(value: Column, median: Column, scale: Column) -> Column:
    """Return a value's signed distance from the median in IQR units."""
    return round_half_even((value - median) / scale, SCALED_DECIMALS)


def compute_group_statistics(vectors: DataFrame, key: str) -> DataFrame:
    """Compute each group's resource ``count`` and a (median, scale) struct column per feature."""
    return _quartiles_to_statistics(
        compute_exact_percentiles(vectors, [key], ANOMALY_FEATURES, QUARTILES)
    )


def compute_approx_statistics(vectors: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate each feature's quartiles in one pass, with rank error of about ``1 / accuracy``."""
    summaries = (
        struct(
            lit(name).alias("feature"),
            count(name).alias("n_values"),
            percentile_approx(name, list(QUARTILES), accuracy).alias("quartiles"),
        )
        for name in ANOMALY_FEATURES
    )
    return (
        vectors.agg(array(*summaries).alias("features"))
        .select(inline("features"))
        .select(
            "feature",
            "n_values",
            *(
                get("quartiles", i).alias(name)
                for i, name in enumerate(["p25", "p50", "p75"])
            ),
            _iqr_scale("quartiles").alias("scale"),
        )
    )


def rank_anomaly_drivers(
    vectors: DataFrame, scaler: Scaler, top_n: int = 3
) -> DataFrame:
    """Return each resource's top features by absolute scaled value, ranked without a shuffle."""
    candidates = array(
        *(
            struct(
                (-F.abs(value)).alias("closeness"),
                lit(name).alias("feature"),
                col(name).alias("feature_value"),
                value.alias("scaled_value"),
            )
            for name, value in scaler.columns().items()
        )
    )
    ranked = sort_array(
        F.filter(candidates, lambda candidate: candidate["scaled_value"] != 0)
    )
    top_drivers = vectors.select("resource_id", posexplode(F.slice(ranked, 1, top_n)))
    return top_drivers.selectExpr(
        "resource_id", "pos + 1 AS driver_rank", "col.*"
    ).drop("closeness")


def _quartiles_to_statistics(quartiles: DataFrame) -> DataFrame:
    return quartiles.withColumns(
        {
            name: struct(get(name, 1).alias("median"), _iqr_scale(name).alias("scale"))
            for name in ANOMALY_FEATURES
        }
    )


def _iqr_scale(quartiles_column: str) -> Column:
    iqr = f"{quartiles_column}[2] - {quartiles_column}[0]"
    return expr(f"if({iqr} < {_MIN_IQR}, 1, {iqr})")
