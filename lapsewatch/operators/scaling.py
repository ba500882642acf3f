"""Standardisation of numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, stddev_samp, when


def scaling_statistics(columns: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the columns' ``means`` and sample standard ``deviations``, ignoring nulls."""

    def compute_stddev(name: str) -> Column:
        # Floating-point error from merging partial aggregates can give a constant column a tiny nonzero stddev.
        return when(F.min(name) < F.max(name), stddev_samp(name)).otherwise(0.0)

    return [
        array(*[coalesce(avg(name), lit(0.0)) for name in columns]).alias("means"),
        array(*[compute_stddev(name) for name in columns]).alias("deviations"),
    ]


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score, or 0 if the standard deviation is zero. Nulls are preserved."""
    return when(stddev > 0, (value - mean) / stddev).when(value.isNotNull(), 0.0)


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding per-column means and sample standard deviations.

    It works on scalar columns rather than vectors, so a null affects only its own row and feature.
    """

    columns: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        return cls.from_statistics(
            columns, df.agg(*scaling_statistics(columns)).collect()[0]
        )

    @classmethod
    def from_statistics(cls, columns: Sequence[str], statistics: Row | dict) -> Self:
        return cls(
            tuple(columns), tuple(statistics["means"]), tuple(statistics["deviations"])
        )

    def z_scores(self) -> list[Column]:
        return [
            z_score(col(name), lit(mean), lit(stddev))
            for name, mean, stddev in zip(
                self.columns, self.means, self.deviations, strict=True
            )
        ]

    def scale(self, points: ArrayLike) -> np.ndarray:
        """Convert points from original units to z-scores."""
        stddevs = np.array(self.deviations)
        return (np.asarray(points, dtype=float) - self.means) / np.where(
            stddevs > 0, stddevs, np.inf
        )

    def unscale(self, points: ArrayLike) -> np.ndarray:
        """Convert z-scores back to original units."""
        return np.asarray(points, dtype=float) * self.deviations + self.means
