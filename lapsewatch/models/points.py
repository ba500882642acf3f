"""Customers as points in standardised RFM space, and the sufficient statistics used to fit models.

A points DataFrame has the coordinates ``z0``, ``z1``, ``z2`` and a ``sample`` ID. Each sample is a
separate training set, so multiple models can be trained in a single scan.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, from_json, lit, posexplode

from lapsewatch.frames import cached
from lapsewatch.operators.scaling import Scaler
from lapsewatch.schemas import RFM_MEASURES

SCALED_COLUMNS = ("z0", "z1", "z2")

# The constant 1, the coordinates and their pairwise products. Their sums give the count, mean and covariance.
MOMENT_TERMS = tuple(
    f"{a} * {b}" for a, b in combinations_with_replacement(("1D", *SCALED_COLUMNS), 2)
)

# Number of grid steps on each side of the mean per axis, giving at most 41^3 cells per sample.
GRID_STEPS = 20


def to_coordinates(z_scores: Sequence[Column]) -> list[Column]:
    """Alias the z-scores of complete rows as coordinates. Making them non-nullable keeps generated code short."""
    return [
        coalesce(value, lit(0.0)).alias(axis)
        for value, axis in zip(z_scores, SCALED_COLUMNS, strict=True)
    ]


def parameter_literal(values: Any, data_type: str) -> Column:
    """Encode nested lists of model parameters as a single literal.

    Spark passes the literal to generated code as an object reference. When it is indexed by the
    sample column, every training iteration reuses the same compiled code.
    """
    return from_json(lit(json.dumps(values)), data_type)


def squared_distance_sql(array: str, start: int) -> str:
    """Build SQL for the squared distance from a row's point to the point stored in ``array`` at offset ``start``."""
    return " + ".join(
        f"pow({axis} - {array}[{start + offset}], 2)"
        for offset, axis in enumerate(SCALED_COLUMNS)
    )


def moment_sums(weight: str = "1D") -> Column:
    """Return an aggregate expression for the weighted sum of each term in ``MOMENT_TERMS``."""
    return expr(
        f"array({', '.join(f'sum({weight} * {term})' for term in MOMENT_TERMS)})"
    )


def aggregate_grid_cells(points: DataFrame) -> DataFrame:
    """Aggregate points by sample and ``cell`` on a fixed grid that is finest around the mean.

    The per-cell ``moments`` are a bounded summary of the data, used for model initialisation.
    """
    bins_per_axis = 2 * GRID_STEPS + 1
    index_terms = [
        f"rint({GRID_STEPS} * {axis} / (abs({axis}) + 2)) * {bins_per_axis**dim}"
        for dim, axis in enumerate(SCALED_COLUMNS)
    ]
    cell_id = expr(" + ".join(index_terms)).cast("int")
    return points.groupBy("sample", cell_id.alias("cell")).agg(
        moment_sums().alias("moments")
    )


@dataclass(frozen=True)
class TrainingSet:
    """Standardised points for a small number of samples, and the scaler that produced them."""

    scaler: Scaler
    points: DataFrame

    @cached_property
    def _cells(self) -> list[Row]:
        return sorted(aggregate_grid_cells(self.points).collect())

    def cells(self, sample: int = 0) -> np.ndarray:
        """Return the moments of the sample's non-empty grid cells, one row per cell."""
        return np.array(
            [moments for sample_id, _, moments in self._cells if sample_id == sample]
        )


def build_training_set(
    df: DataFrame, sample_filters: Sequence[Column | str] = ()
) -> TrainingSet:
    """Build a training set of RFM measures standardised over all rows. Each training scan re-reads ``df``.

    Sample i contains the rows matching ``sample_filters[i]``. Without filters, sample 0 contains every row.
    """
    scaler = Scaler.fit(df, RFM_MEASURES)
    if sample_filters:
        sampled_df = df.select(
            "*", posexplode(F.array(*sample_filters)).alias("sample", "drawn")
        ).filter("drawn")
    else:
        sampled_df = df.withColumn("sample", lit(0))
    return TrainingSet(
        scaler, sampled_df.select("sample", *to_coordinates(scaler.z_scores()))
    )


@contextmanager
def training_set(
    df: DataFrame, sample_filters: Sequence[Column] = ()
) -> Iterator[TrainingSet]:
    """Yield the result of ``build_training_set``, caching the measures for the duration of the ``with`` block."""
    sample_flags = {
        f"drawn_{sample}": predicate for sample, predicate in enumerate(sample_filters)
    }
    with cached(
        df.withColumns(sample_flags).select(*RFM_MEASURES, *sample_flags)
    ) as measures:
        yield build_training_set(measures, list(sample_flags))
